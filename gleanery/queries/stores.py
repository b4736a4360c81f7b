"""Queries that import catalogs, metadata records and documents into a store, or export them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery import wording
from gleanery.operators import frontier, sheets
from gleanery.plans import metadata_store, migration, worksheets
from gleanery.queries.common import (
    STEM_SQL,
    create_empty_store,
    load,
    load_crawl,
    create_store_from_tables,
    table_path,
)
from gleanery.reports.documents import with_size
from gleanery.scale.scratch import new_folder_path
from gleanery.sources import folders, inputs
from gleanery.sources.csv_files import read_csv
from gleanery.tables import (
    CATALOG,
    DOCUMENTS,
    LISTING_SOURCES,
    METADATA_FILES,
    METADATA_ROWS,
    METADATA_STORE,
    MIGRATED_ITEMS,
    RECORD_CELLS,
    RECORD_LINES,
    SHEET_CATALOG,
    SHEET_ORIGINS,
    SHEET_QUARANTINE,
    SHEET_ROWS,
)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog with its declared schema, or return an empty DataFrame if it is missing."""
    return inputs.read_catalog(spark, table_path(data_dir, CATALOG))


READ_CATALOG_SQL = "SELECT * FROM catalog_rows"


def fill_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's scalar columns with nulls replaced by worksheet sentinel values."""
    return sheets.fill_sentinels(load(spark, data_dir, CATALOG)).drop("attachments")


FILL_SENTINELS_SQL = """
SELECT * EXCLUDE (attachments) REPLACE (
    coalesce(authors, 'No disponible') AS authors,
    coalesce(abstract, 'No disponible') AS abstract,
    coalesce(collections, 'No disponible') AS collections,
    coalesce(date_issued, 'No disponible') AS date_issued,
    coalesce(uri, 'No disponible') AS uri,
    coalesce(metadata_path, 'sin meta ruta') AS metadata_path)
FROM catalog_rows
"""


def catalog_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalog to the 131-column worksheet layout.

    Attachments that do not fit are returned by ``export_sheet_overflow``.
    """
    return sheets.catalog_wide(load(spark, data_dir, CATALOG))


def export_catalog_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as worksheet CSV files and read the rows back under a single header."""
    root = new_folder_path(spark, "export")
    worksheets.export_sheet(load(spark, data_dir, CATALOG), root)
    return worksheets.read_sheet(spark, f"{root}/sheet")


def export_sheet_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the worksheet and read back the overflow table of attachments beyond its 30 slots."""
    root = new_folder_path(spark, "export")
    worksheets.export_sheet(load(spark, data_dir, CATALOG), root)
    return worksheets.read_overflow(spark, root)


EXPORT_SHEET_OVERFLOW_SQL = """
SELECT item_index, position::INT AS position, entry.*
FROM (SELECT item_index, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
      FROM (SELECT *, [e FOR e IN attachments IF e IS NOT NULL] AS entries FROM catalog_rows))
WHERE position > 30
"""


def import_catalog_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each legacy worksheet row as a catalog row or a quarantined row with a reason."""
    store = create_empty_store(spark)
    worksheets.import_sheets(load(spark, data_dir, SHEET_ROWS), store)
    rows = store.read(SHEET_CATALOG).unionByName(
        store.read(SHEET_QUARANTINE), allowMissingColumns=True
    )
    return rows.select(
        "source_id", "row_no", "reason", *wording.SHEET_HEADERS, "attachments"
    )


def merge_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge legacy worksheets into the catalog and return it with each new item's source row."""
    store = create_store_from_tables(spark, data_dir, CATALOG)
    worksheets.merge_sheets(load(spark, data_dir, SHEET_ROWS), store)
    return store.read(CATALOG).join(store.read(SHEET_ORIGINS), "item_index", "left")


def migrate_old_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy harvest and return the added items with file outcomes and metadata rows."""
    store = create_store_from_tables(spark, data_dir, CATALOG)
    metadata_store.init_metadata_store(load(spark, data_dir, METADATA_ROWS), store)
    legacy_tables = (
        load(spark, data_dir, table) for table in (SHEET_ROWS, METADATA_FILES)
    )
    migration.migrate(*legacy_tables, store)
    rows_sql = "collect_list(struct(row_no, label, value, lang)) FILTER (WHERE row_no IS NOT NULL)"
    joined = store.read(MIGRATED_ITEMS).join(
        store.read(METADATA_STORE), "item_url", "left"
    )
    return joined.groupBy(*MIGRATED_ITEMS.columns).agg(
        F.expr(f"sort_array({rows_sql}) record_rows")
    )


def upsert_metadata_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawled records into the metadata store and return its contents."""
    store = create_empty_store(spark)
    pages = frontier.build_listing_frontier(load(spark, data_dir, LISTING_SOURCES))
    metadata_store.init_metadata_store(load(spark, data_dir, METADATA_ROWS), store)
    metadata_store.refresh_records(pages, load_crawl(spark, data_dir), store)
    return store.read(METADATA_STORE).drop("host", "lang")


def load_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the metadata files of earlier harvests into rows and cells."""
    store = create_empty_store(spark)
    metadata_store.load_record_files(load(spark, data_dir, METADATA_FILES), store)
    return store.read(RECORD_CELLS)


def write_metadata_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk export the metadata of cataloged items as pipe-delimited CSV and read it back."""
    path = new_folder_path(spark, "export")
    metadata_store.export_record_rows(
        load(spark, data_dir, METADATA_ROWS), load(spark, data_dir, CATALOG), path
    )
    return read_csv(spark, path, RECORD_LINES, sep="|")


WRITE_METADATA_CSV_SQL = f"""
SELECT DISTINCT {STEM_SQL} AS stem, item_url, row_no, label, value, lang
FROM metadata_rows
JOIN (SELECT item_url, arg_min(coalesce(identifier, title), item_index) AS identifier
      FROM catalog_rows GROUP BY item_url) USING (item_url)
"""


def scan_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored document with its item URL and size in bytes."""
    return with_size(load(spark, data_dir, DOCUMENTS)).drop("stored_at")


SCAN_ASSETS_SQL = (
    "SELECT path, item_url, octet_length(content) AS n_bytes FROM stored_assets"
)


def export_document_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the document store to a new folder and list the resulting files."""
    root = new_folder_path(spark, "export")
    folders.list_unusable(
        folders.export_documents(load(spark, data_dir, DOCUMENTS), root), root
    )
    return folders.take_stock(spark, root, wording.DOCUMENT_FOLDER)


EXPORT_DOCUMENT_FOLDER_SQL = r"""
SELECT path, octet_length(content) AS n_bytes, sha256(content) AS sha256 FROM stored_assets
WHERE regexp_full_match(path, 'doc/[\pL\pN_-]+') AND strlen(path) <= 259
"""
