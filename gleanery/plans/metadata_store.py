"""Refresh stored metadata records, and import or export them as pipe-delimited files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import delimited
from gleanery.operators import items, records
from gleanery.operators.captures import Crawl
from gleanery.operators.metadata import (
    get_catalog_identifiers,
    to_metadata_rows,
    with_normalized_record_rows,
)
from gleanery.scale.joins import find_hot_keys, salted_join
from gleanery.scale.ordering import first_per_key
from gleanery.sources.csv_files import read_rows, write_csv
from gleanery.sources.store import Store
from gleanery.tables import (
    CRAWL_ORDER,
    MALFORMED_FILES,
    METADATA_STORE,
    RECORD_CELLS,
    RECORD_LINES,
)


def init_metadata_store(metadata_df: DataFrame, store: Store) -> None:
    """Deduplicate existing metadata rows and commit them to ``store`` with the origin ``kept``."""
    store.commit(
        {METADATA_STORE: metadata_df.distinct().withColumn("origin", F.lit("kept"))}
    )


def refresh_records(frontier_df: DataFrame, crawl: Crawl, store: Store) -> None:
    """Upsert the record of every item reachable from ``frontier_df``, replacing all of its rows.

    The rows come from the item's first link in crawl order with a non-empty record. ``origin`` is
    ``replaced`` if the store started with the item, else ``inserted``, and is stable across reruns.
    """
    items_df = items.follow_listings(frontier_df, crawl, ["record_url"])
    with_records_df = items.join_record_pages(
        items.filter_readable_items(items_df), crawl, ["record_rows"]
    )
    non_empty_df = with_records_df.filter("size(record_rows) > 0").select(
        "item_url", *CRAWL_ORDER, "record_rows"
    )
    stored_df = store.read_versions(METADATA_STORE).filter("origin != 'inserted'")
    existing_items_df = (
        stored_df.select("item_url").distinct().withColumn("origin", F.lit("replaced"))
    )
    upserts_df = first_per_key(non_empty_df, "item_url", CRAWL_ORDER).join(
        existing_items_df, "item_url", "left"
    )
    metadata_df = to_metadata_rows(
        with_normalized_record_rows(upserts_df.fillna("inserted", "origin")), "origin"
    )
    store.commit({METADATA_STORE: metadata_df})


def load_record_files(files_df: DataFrame, store: Store) -> None:
    """Write the rows of record files to ``store``, and quarantine the malformed files.

    ``files_df`` is a table or a ``read_folder`` result with ``path`` and ``content`` (text or
    bytes) columns. Files loaded by an earlier call are skipped.
    """
    loaded_paths_df = store.read(RECORD_CELLS).filter("row_no = 1").select("path")
    new_files_df = files_df.select("path", "content").join(
        loaded_paths_df, "path", "left_anti"
    )
    malformed_df = records.malformed_files(new_files_df)
    new_malformed_df = malformed_df.join(
        store.read(MALFORMED_FILES), malformed_df.columns, "left_anti"
    )
    store.commit(
        {
            RECORD_CELLS: records.file_rows(new_files_df),
            MALFORMED_FILES: new_malformed_df,
        }
    )


def export_record_texts(texts_df: DataFrame, path: str) -> None:
    """Write harvested records to a few large pipe-delimited files, sorted by record path.

    Each line holds the record's ``path``, ``item_url`` and ``row_no``, then the row's cells.
    """
    rows_df = records.file_rows(texts_df.orderBy("path"))
    line_col = delimited.format_row(
        F.expr("array(path, item_url, string(row_no)) || cells")
    )
    rows_df.select(line_col).write.text(path, lineSep="\r\n")


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a record text export as ``metadata_path``, ``row_no``, ``item_url`` and ``cells``."""
    return read_rows(spark, path, "|").selectExpr(
        "cells[0] AS metadata_path",
        "int(cells[2]) AS row_no",
        "cells[1] AS item_url",
        "slice(cells, 4, size(cells)) AS cells",
    )


def export_record_rows(
    metadata_df: DataFrame, catalog_df: DataFrame, path: str
) -> None:
    """Write the stored records of cataloged items to a few large pipe-delimited files.

    This is the bulk alternative to one file per record. Lines follow the ``RECORD_LINES`` schema
    and are sorted by ``stem``, ``item_url`` and ``row_no``.
    """
    items_df = catalog_df.select("item_url", "item_index", "identifier", "title")
    stems_df = get_catalog_identifiers(
        first_per_key(items_df, "item_url", ["item_index"])
    )
    hot_keys = find_hot_keys(metadata_df, "item_url")
    joined_df = salted_join(
        metadata_df.distinct(), stems_df, "item_url", "inner", hot_keys
    )
    lines_df = joined_df.select(*RECORD_LINES.columns).orderBy(
        "stem", "item_url", "row_no"
    )
    write_csv(lines_df, path, sep="|")
