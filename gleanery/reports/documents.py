"""Audit the document store. Content stats are computed at scan time; content is never shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery import wording
from gleanery.functions.sizes import byte_length
from gleanery.scale.joins import salted_join
from gleanery.scale.scratch import materialize

# Magic bytes for each format, as a regex over the file header decoded as Latin-1.
FORMAT_SIGNATURES = {
    "pdf": "%PDF-",
    "zip": r"PK\x03\x04",
    "jpeg": r"\xFF\xD8\xFF",
    "png": r"\x89PNG",
    "html": "(?i:<!doctype html|<html)",
    "empty": r"\z",
}
# Expected format for each file extension.
FORMAT_BY_EXTENSION = {
    ".pdf": "pdf",
    ".zip": "zip",
    ".docx": "zip",
    ".xlsx": "zip",
    ".jpg": "jpeg",
    ".jpeg": "jpeg",
    ".png": "png",
}
_SIGNATURE_BYTES = 16


def with_size(documents: DataFrame) -> DataFrame:
    """Replace ``content`` with the document's length ``n_bytes``."""
    return _with_content_stats(documents.drop("sha256"), n_bytes=byte_length("content"))


def with_size_and_digest(documents: DataFrame) -> DataFrame:
    """Replace ``content`` with the document's length ``n_bytes`` and its ``sha256`` digest."""
    return _with_content_stats(
        documents, n_bytes=byte_length("content"), sha256=F.sha2("content", 256)
    )


def _with_content_stats(documents: DataFrame, **stat_exprs: Column) -> DataFrame:
    """Replace ``content`` with the given stats, computing them only where they are missing.

    A store records these stats on write, so only externally written content has to be read.
    """
    if not set(stat_exprs) <= set(documents.columns):
        return documents.withColumns(stat_exprs).drop("content")
    is_missing_stats = F.expr(" OR ".join(f"{name} IS NULL" for name in stat_exprs))
    backfilled = documents.filter(is_missing_stats).withColumns(stat_exprs)
    return documents.filter(~is_missing_stats).union(backfilled).drop("content")


def is_document_path(path: Column) -> Column:
    """Check whether an attachment path is a document path. Failed downloads store a message there."""
    return path.startswith(f"{wording.DOCUMENT_FOLDER}/")


def explode_catalog_attachments(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per attachment with its ``item_index``, ``position`` and ``extra_cols``."""
    exploded = catalog.selectExpr("*", "posexplode(attachments) AS (position, entry)")
    return exploded.filter("entry IS NOT NULL").select(
        "item_index", *extra_cols, "position", "entry.*"
    )


def reconcile_store(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Classify each cataloged or stored path as ``missing``, ``orphan``, ``empty`` or ``ok``."""
    references = explode_catalog_attachments(catalog).filter(
        is_document_path(F.col("path"))
    )
    reference_stats = references.groupBy("path").agg(
        F.count("*").alias("n_references"),
        F.min("item_index").alias("first_index"),
        F.expr("min(nullif(url, '')) AS refetch_url"),
    )
    return reference_stats.join(with_size(documents), "path", "full").selectExpr(
        "path",
        "CASE WHEN n_bytes IS NULL THEN 'missing' WHEN n_references IS NULL THEN 'orphan'"
        " WHEN n_bytes = 0 THEN 'empty' ELSE 'ok' END AS state",
        "coalesce(n_references, 0) AS n_references",
        "first_index",
        "refetch_url",
        "n_bytes",
    )


def document_type_check(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Detect each document's ``format`` and flag mismatches with its cataloged extension."""
    extensions = (
        explode_catalog_attachments(catalog)
        .groupBy("path")
        .agg(F.min_by("ext", F.struct("item_index", "position")).alias("ext"))
    )
    expected_formats = F.create_map(
        *[F.lit(part) for pair in FORMAT_BY_EXTENSION.items() for part in pair]
    )
    mismatch = F.try_element_at(expected_formats, F.lower("ext")) != F.col("format")
    detected_formats = documents.select(
        "path", _detect_format("content").alias("format")
    )
    return detected_formats.join(extensions, "path", "left").withColumn(
        "mismatch", mismatch
    )


def _detect_format(content_col: str) -> Column:
    header = F.decode(F.substring(content_col, 1, _SIGNATURE_BYTES), "ISO-8859-1")
    matches = [
        F.when(header.rlike(rf"\A{pattern}"), name)
        for name, pattern in FORMAT_SIGNATURES.items()
    ]
    return F.coalesce(*matches, F.lit("other"))


def attachment_format_summary(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """Summarize download outcomes and stored bytes per source and lowercased extension."""
    group_cols = ["source_id", "ext"]
    attachments = explode_catalog_attachments(catalog, "source_id")
    attachments = attachments.withColumn("ext", F.expr("lower(coalesce(ext, ''))"))
    outcomes = attachments.groupBy(*group_cols).agg(
        F.count("*").alias("n_attachments"),
        F.count_if(F.col("status") == wording.DOWNLOAD_FAILED).alias("n_failed"),
        F.count_if(F.col("status") == wording.ALREADY_STORED).alias("n_existing"),
        F.count_distinct("item_index").alias("n_items"),
    )
    paths = materialize(attachments.select(*group_cols, "path").distinct())
    storage_stats = (
        salted_join(paths, with_size(documents), "path", "inner")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_stored"), F.sum("n_bytes").alias("stored_bytes"))
    )
    return outcomes.join(storage_stats, group_cols, "left").fillna(0)


def duplicate_documents(documents: DataFrame) -> DataFrame:
    """Find content stored under several paths, with the bytes used by the redundant copies."""
    copy_counts = (
        with_size_and_digest(documents)
        .filter("n_bytes > 0")
        .groupBy("sha256", "n_bytes")
        .agg(
            F.count("*").alias("n_copies"),
            F.count_distinct("item_url").alias("n_items"),
            F.min_by("path", F.struct("stored_at", "path")).alias("first_path"),
        )
    )
    return copy_counts.filter("n_copies > 1").selectExpr(
        "*", "n_bytes * (n_copies - 1) AS spare_bytes"
    )
