"""Migrate legacy harvests stored as worksheets with one record file per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import delimited
from gleanery.functions.text import is_filled
from gleanery.operators import metadata, records, sheets
from gleanery.plans.ledger import Ledger
from gleanery.plans.worksheets import merged_tables
from gleanery.scale.joins import salted_join
from gleanery.scale.scratch import materialize, get_row_bound, subset, write_scratch
from gleanery.sources.store import Store
from gleanery.tables import (
    CATALOG,
    MALFORMED_FILES,
    METADATA_STORE,
    MIGRATED_FILES,
    MIGRATED_ITEMS,
    RECORD_TEXTS,
)


def migrate(sheet_rows: DataFrame, record_files: DataFrame, store: Store) -> int:
    """Insert new worksheet rows and their records into the catalog and return the number added.

    ``record_files`` holds each file's ``path`` and ``content``. ``MIGRATED_ITEMS`` tracks the
    ``state`` of each new item's record: ``no_path``, ``missing``, ``malformed``, ``empty``,
    ``foreign`` or ``attached``. Items with the same stem overwrote each other's files, so a file
    referenced by several items is ``foreign`` for all except the one whose title matches.
    The migration is idempotent.
    """
    key_index = Ledger(store)
    validated_rows = sheets.check_sheet_rows(sheet_rows)
    tables, parsed_files = merged_tables(
        validated_rows, key_index, store
    ), write_scratch(_parse_record_files(record_files))
    items = materialize(
        _with_migration_state(
            tables[CATALOG], parsed_files, sheets.sheet_catalog(validated_rows)
        )
    )
    attached_items = subset(items, "state = 'attached'")
    malformed_files = parsed_files.filter("reason IS NOT NULL").select(
        *MALFORMED_FILES.columns
    )
    tables |= {
        MIGRATED_ITEMS: items,
        METADATA_STORE: metadata.to_metadata_rows(attached_items).withColumn(
            "origin", F.lit("migrated")
        ),
        RECORD_TEXTS: records.new_record_texts(attached_items, key_index.holdings),
        MALFORMED_FILES: malformed_files.subtract(store.read(MALFORMED_FILES)),
        MIGRATED_FILES: parsed_files.select("path").subtract(
            store.read(MIGRATED_FILES)
        ),
    }
    if not (n_added := get_row_bound(items)):
        tables = {table: df for table, df in tables.items() if not df.isEmpty()}
    if tables:
        key_index.commit(tables, tables.get(CATALOG))
    return n_added


def get_unattached_files(store: Store) -> DataFrame:
    """Return the ``path`` of each processed record file that is not attached to any item."""
    attached_paths = (
        store.read(MIGRATED_ITEMS).filter("state = 'attached'").select("metadata_path")
    )
    return store.read(MIGRATED_FILES).subtract(attached_paths)


def _parse_record_files(record_files: DataFrame) -> DataFrame:
    """Parse each file into ``record_rows`` and ``recorded_title``, or a failure ``reason``."""
    texts = record_files.selectExpr("path", "string(content) AS record_text")
    texts = texts.withColumn("reason", delimited.malformation("record_text"))
    record_rows = F.transform(
        F.transform(
            delimited.split_rows("record_text"),
            lambda line: delimited.split_cells(line),
        ),
        lambda cells: F.struct(
            cells.alias("cells"),
            F.get(cells, 0).alias("label"),
            F.get(cells, 1).alias("value"),
        ),
    )
    parsed_files = texts.withColumn(
        "record_rows", F.when(F.col("reason").isNull(), record_rows)
    )
    titles_sql = "filter(record_rows, entry -> entry.label = 'dc.title' AND entry.value IS NOT NULL)"
    return metadata.with_normalized_record_rows(parsed_files).selectExpr(
        "*", f"get({titles_sql}, 0).value recorded_title"
    )


def _with_migration_state(
    new_items: DataFrame, parsed_files: DataFrame, valid_rows: DataFrame
) -> DataFrame:
    referenced_paths = valid_rows.groupBy(F.col("metadata_path").alias("path")).agg(
        F.expr("min(item_url) != max(item_url) AS is_shared")
    )
    referenced_files = parsed_files.join(referenced_paths, "path").withColumnRenamed(
        "path", "metadata_path"
    )
    items = new_items.select("item_index", "item_url", "title", "metadata_path")
    state = (
        F.when(~is_filled("metadata_path"), "no_path")
        .when(F.col("is_shared").isNull(), "missing")
        .when(F.col("reason").isNotNull(), "malformed")
        .when(F.get("record_rows", 0).isNull(), "empty")
        .when(F.expr("is_shared AND NOT recorded_title <=> title"), "foreign")
        .otherwise("attached")
    )
    return salted_join(items, referenced_files, "metadata_path").withColumn(
        "state", state
    )
