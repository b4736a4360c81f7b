"""Input loaders, store helpers and SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators import metadata
from gleanery.operators.admission import get_titled_sightings
from gleanery.operators.captures import Crawl
from gleanery.operators.holdings import ExistingKeys, next_index
from gleanery.plans.ledger import Ledger
from gleanery.plans.page_store import merge_captures, stored_crawl
from gleanery.scale.scratch import new_folder_path, materialize
from gleanery.sources.inputs import read_table
from gleanery.sources.store import Store
from gleanery.tables import (
    CAPTURES,
    CATALOG,
    METADATA_ROWS,
    METADATA_STORE,
    STAGED_ITEMS,
    Table,
)


def table_path(data_dir: str, table: Table) -> str:
    """Return the Parquet path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def load(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from ``data_dir``, which is either a directory of input tables or a store."""
    store = Store(spark, data_dir)
    if store.next_batch == 1:
        return read_table(spark, table_path(data_dir, table), table)
    if table is METADATA_ROWS:
        return store.read(METADATA_STORE).drop("origin")
    return store.read(table)


def load_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    """Load the input captures as a crawl with the default selector profile."""
    return Crawl(load(spark, data_dir, CAPTURES))


def load_bucketed_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    """Merge the input captures into a new page store and return a crawl backed by it."""
    store = create_empty_store(spark)
    merge_captures(load(spark, data_dir, CAPTURES), store)
    return stored_crawl(store)


def load_existing_keys(
    spark: SparkSession, data_dir: str, *tables: Table
) -> ExistingKeys:
    """Load the existing keys directly from the given input tables."""
    return ExistingKeys.of({table: load(spark, data_dir, table) for table in tables})


def load_key_index(spark: SparkSession, data_dir: str) -> Ledger:
    """Return the key index of ``data_dir``; if it is not a store, create one from its catalog."""
    store = Store(spark, data_dir)
    return Ledger(
        store
        if store.next_batch > 1
        else create_store_from_tables(spark, data_dir, CATALOG)
    )


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared directory."""
    return Store(spark, new_folder_path(spark, "store"))


def create_store_from_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Store:
    """Create a store seeded with ``tables`` from ``data_dir``."""
    store = create_empty_store(spark)
    store.adopt({table: table_path(data_dir, table) for table in tables})
    return store


def get_added_catalog_rows(store: Store, data_dir: str) -> DataFrame:
    """Return the store's catalog rows appended after the last row of the input catalog."""
    first_new_index = next_index(load(store.spark, data_dir, CATALOG)).scalar()
    return store.read(CATALOG).filter(F.col("item_index") >= first_new_index)


def load_identified_sightings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``columns`` of titled sightings, adding the identifier and stem from their records."""
    titled_sightings = get_titled_sightings(
        load(spark, data_dir, STAGED_ITEMS), "item_url", "record_url", *columns
    )
    return metadata.with_identifiers(
        metadata.with_record_from_metadata(
            materialize(titled_sightings), load(spark, data_dir, METADATA_ROWS)
        )
    )


WHITE_SPACE_SQL = r"\t-\r\x85\p{Z}"

KEPT_CAPTURES_SQL = """
SELECT *, coalesce(final_url, url) AS address, coalesce(octet_length(body), 0) AS body_bytes
FROM captures WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, capture_id) = 1
"""

ATTACHMENTS_SQL = """
SELECT item_index, source_id, position, entry.*
FROM (SELECT *, unnest(attachments) AS entry, generate_subscripts(attachments, 1) AS position
      FROM catalog_rows)
WHERE entry IS NOT NULL
"""

CHOSEN_LINKS_SQL = """
SELECT sighting_id, generate_subscripts(links, 1)::INT AS ordinal, unnest(links) AS url,
       from_fallback
FROM (SELECT sighting_id, coalesce(list_count(primary_links), 0) = 0 AS from_fallback,
             [link FOR link IN if(from_fallback, fallback_links, primary_links)
              IF link IS NOT NULL] AS links
      FROM (SELECT DISTINCT * FROM staged_items))
"""

STEM_SQL = r"replace(rtrim(regexp_replace(identifier, '[^\pL\pN _-]', '', 'g'), ' '), ' ', '_')"

FIRST_VALUES_SQL = """
SELECT item_url,
       arg_min(value, row_no) FILTER (label = 'dc.identifier') AS identifier,
       arg_min(value, row_no) FILTER (label = 'dc.identifier.isbn') AS isbn,
       arg_min(value, row_no) FILTER (label = 'dc.identifier.uri') AS uri,
       arg_min(value, row_no) FILTER (label = 'dc.date.issued') AS date_issued
FROM metadata_rows GROUP BY item_url
"""

IDENTIFIED_SIGHTINGS_SQL = f"""
SELECT *, {STEM_SQL} AS stem
FROM (SELECT DISTINCT sighting_id, s.item_url, record_url,
             coalesce(nullif(replace(coalesce(f.identifier, f.isbn, f.uri), '/', '|'), ''), title)
                 AS identifier
      FROM staged_items s
      LEFT JOIN ({FIRST_VALUES_SQL}) f ON f.item_url = s.item_url AND record_url IS NOT NULL
      WHERE title IS NOT NULL)
"""
