"""Resolve each item's file links into stored documents and the catalog's attachment list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery import wording
from gleanery.functions import sizes, urls
from gleanery.operators.captures import Crawl
from gleanery.operators.holdings import ExistingKeys
from gleanery.scale.joins import salted_join, tiled_join
from gleanery.scale.scratch import materialize, subset
from gleanery.tables import DOCUMENT_CHUNKS, DOCUMENTS, FAILED_DOWNLOADS, Table


def choose_attachments(items: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per file link, with a 1-based ``ordinal``, ``url`` and ``from_fallback``.

    Uses an item's ``primary_links`` if it has any, otherwise its ``fallback_links``; never both.
    """
    flagged = items.selectExpr(
        "*",
        "NOT coalesce(exists(primary_links, link -> link IS NOT NULL), false) AS from_fallback",
    )
    links_expr = "array_compact(if(from_fallback, fallback_links, primary_links))"
    links = flagged.selectExpr(
        *extra_columns, "from_fallback", f"posexplode({links_expr}) AS (position, url)"
    )
    return links.selectExpr(
        *extra_columns, "position + 1 AS ordinal", "url", "from_fallback"
    )


def with_storage_path(links: DataFrame) -> DataFrame:
    """Replace ``stem`` with the document's ``path``, which has no extension."""
    path = (
        f"concat('{wording.DOCUMENT_FOLDER}/', stem, '_doc_', string(ordinal)) AS path"
    )
    return links.selectExpr("* EXCEPT (stem)", path)


def plan_downloads(
    items: DataFrame, existing_keys: ExistingKeys, *extra_columns: str
) -> DataFrame:
    """Return each item's selected links with their ``path`` and an ``already_stored`` flag."""
    links = materialize(
        with_storage_path(choose_attachments(items, *extra_columns, "stem"))
    )
    stored_paths = (
        existing_keys.taken("document", links, "path").toDF("path").distinct()
    )
    planned = salted_join(
        links, stored_paths.selectExpr("path", "true AS already_stored"), "path"
    )
    return planned.selectExpr(
        *links.columns, "already_stored IS TRUE AS already_stored"
    )


def resolve_download_outcomes(
    planned: DataFrame, crawl: Crawl, order_by: Sequence[str], measured: bool = True
) -> DataFrame:
    """Add each link's response and ``outcome``: ``downloaded``, ``existing`` or ``failed``.

    When items share a path, the first link by ``order_by`` that returns HTTP 200 is downloaded.
    Earlier links are ``failed``, and later ones are ``existing`` regardless of their own response.
    A job that goes on to store the documents computes ``n_bytes`` at that point, so it can set
    ``measured`` to false here.
    """
    planned = materialize(planned)
    responses = crawl.files(subset(planned, "NOT already_stored"), "url", measured)
    with_responses = materialize(salted_join(planned, responses, "url"))
    sort_key = f"struct({', '.join(order_by)})"
    downloadable = with_responses.filter("NOT already_stored AND http_status = 200")
    first_per_path = downloadable.groupBy("path").agg(
        F.expr(f"min({sort_key}) AS owner")
    )
    return salted_join(with_responses, first_per_path, "path").selectExpr(
        "* EXCEPT (owner)",
        f"CASE WHEN already_stored OR owner < {sort_key} THEN 'existing'"
        f" WHEN owner = {sort_key} THEN 'downloaded' ELSE 'failed' END AS outcome",
    )


def with_attachments(items: DataFrame, outcomes: DataFrame, item_key: str) -> DataFrame:
    """Add ``attachments``, an array of each item's outcomes in link order; empty without links.

    The collected array is bounded by the size of the item's original link array.
    """
    message = F.when(F.col("outcome") == "existing", wording.ALREADY_STORED).otherwise(
        sizes.download_status("n_bytes", "content_length")
    )
    stored_entry = F.struct(
        "ordinal",
        "path",
        urls.extension("url").alias("ext"),
        "url",
        message.alias("status"),
    )
    failed_entry = F.expr(
        f"struct(ordinal, '{wording.DOWNLOAD_FAILED_PATH}' AS path, '' AS ext, '' AS url,"
        f" '{wording.DOWNLOAD_FAILED}' AS status)"
    )
    entry = F.when(F.col("outcome") == "failed", failed_entry).otherwise(stored_entry)
    entries = outcomes.select(item_key, entry.alias("entry"))
    attachments = entries.groupBy(item_key).agg(
        F.expr("sort_array(collect_list(entry)) AS attachments")
    )
    joined = items.join(attachments, item_key, "left")
    return joined.withColumn("attachments", F.expr("coalesce(attachments, array())"))


def get_failed_downloads(outcomes: DataFrame) -> DataFrame:
    """Return the failed links, including the URL and HTTP status that the catalog entry omits."""
    failures = outcomes.filter("outcome = 'failed'").selectExpr(
        *FAILED_DOWNLOADS.columns
    )
    return failures.distinct()


def build_document_tables(downloads: DataFrame, crawl: Crawl) -> dict[Table, DataFrame]:
    """Build output tables from materialized ``Crawl.files`` rows with ``path`` and ``item_url``."""
    documents = crawl.with_contents(downloads, "path", "item_url")
    tables = {DOCUMENTS: documents.withColumn("stored_at", F.current_timestamp())}
    if (chunks := crawl.further_chunks(downloads)) is not None:
        # Join at chunk granularity so that a large file is not processed by a single task.
        chunk_keys = chunks.select("capture_id", "chunk_no")
        targets = tiled_join(
            downloads.select("capture_id", "path"), chunk_keys, "capture_id"
        )
        tables[DOCUMENT_CHUNKS] = salted_join(
            targets, chunks.hint("merge"), chunk_keys.columns, "inner"
        )
    return tables
