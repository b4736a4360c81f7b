"""Queries that audit the document store."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.queries.common import ATTACHMENTS_SQL, load
from gleanery.reports import documents
from gleanery.tables import CATALOG, DOCUMENTS


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with the store, flagging missing, empty and orphaned documents."""
    return documents.reconcile_store(
        load(spark, data_dir, CATALOG), load(spark, data_dir, DOCUMENTS)
    )


RECONCILE_STORE_SQL = f"""
SELECT path,
       CASE WHEN count(content) = 0 THEN 'missing' WHEN count(item_index) = 0 THEN 'orphan'
            WHEN max(octet_length(content)) = 0 THEN 'empty' ELSE 'ok' END AS state,
       count(item_index) AS n_references, min(item_index) AS first_index,
       min(nullif(url, '')) AS refetch_url, max(octet_length(content)) AS n_bytes
FROM (FROM ({ATTACHMENTS_SQL}) WHERE path LIKE 'doc/%') FULL JOIN stored_assets USING (path)
GROUP BY path
"""


def document_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's detected format with its file extension in the catalog."""
    return documents.document_type_check(
        load(spark, data_dir, CATALOG), load(spark, data_dir, DOCUMENTS)
    )


DOCUMENT_TYPE_CHECK_SQL = f"""
SELECT path,
       CASE WHEN starts_with(content::VARCHAR, '%PDF-') THEN 'pdf'
            WHEN hex(content) LIKE '504B0304%' THEN 'zip'
            WHEN hex(content) LIKE 'FFD8FF%' THEN 'jpeg'
            WHEN hex(content) LIKE '89504E47%' THEN 'png'
            WHEN regexp_matches(content::VARCHAR, '^(<!doctype html|<html)', 'i') THEN 'html'
            WHEN octet_length(content) = 0 THEN 'empty' ELSE 'other' END AS format,
       ext,
       format != CASE WHEN lower(ext) IN ('.pdf', '.png') THEN lower(ext)[2:]
                      WHEN lower(ext) IN ('.zip', '.docx', '.xlsx') THEN 'zip'
                      WHEN lower(ext) IN ('.jpg', '.jpeg') THEN 'jpeg' END AS mismatch
FROM stored_assets
LEFT JOIN (SELECT path, first(ext ORDER BY item_index, position) AS ext
           FROM ({ATTACHMENTS_SQL}) GROUP BY path) USING (path)
"""


def attachment_format_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attachment outcomes and stored bytes by source and file extension."""
    return documents.attachment_format_summary(
        load(spark, data_dir, CATALOG), load(spark, data_dir, DOCUMENTS)
    )


ATTACHMENT_FORMAT_SUMMARY_SQL = f"""
SELECT source_id, ext, count(*) AS n_attachments,
       count(*) FILTER (status = 'Error en la descarga') AS n_failed,
       count(*) FILTER (status = 'Archivo ya existente') AS n_existing,
       count(DISTINCT item_index) AS n_items, count(content) FILTER (nth = 1) AS n_stored,
       coalesce(sum(octet_length(content)) FILTER (nth = 1), 0)::BIGINT AS stored_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY source_id, ext, path) AS nth
      FROM (SELECT * REPLACE (lower(coalesce(ext, '')) AS ext) FROM ({ATTACHMENTS_SQL})))
LEFT JOIN stored_assets USING (path)
GROUP BY source_id, ext
"""


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with identical content and the space used by the redundant copies."""
    return documents.duplicate_documents(load(spark, data_dir, DOCUMENTS))


DUPLICATE_DOCUMENTS_SQL = """
SELECT sha256(content) AS sha256, octet_length(content) AS n_bytes, count(*) AS n_copies,
       count(DISTINCT item_url) AS n_items, first(path ORDER BY stored_at, path) AS first_path,
       octet_length(content) * (count(*) - 1) AS spare_bytes
FROM stored_assets WHERE octet_length(content) > 0 GROUP BY content HAVING count(*) > 1
"""
