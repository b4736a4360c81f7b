"""Queries that identify, deduplicate and index sightings (staged item occurrences)."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions import text
from gleanery.operators import admission, items, metadata
from gleanery.queries.common import (
    FIRST_VALUES_SQL,
    IDENTIFIED_SIGHTINGS_SQL,
    load_identified_sightings,
    load,
    load_existing_keys,
    load_key_index,
)
from gleanery.tables import CATALOG, METADATA_ROWS, SIGHTING_ORDER, STAGED_ITEMS


def normalize_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct author name in the sightings with its normalized form."""
    names = load(spark, data_dir, STAGED_ITEMS).selectExpr("explode(authors) AS name")
    return (
        names.filter(text.is_filled("name"))
        .distinct()
        .withColumn("plain_form", text.plain_form("name"))
    )


def concat_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each sighting's authors and collections into the catalog's string columns."""
    return items.with_joined_names(
        admission.sightings(
            load(spark, data_dir, STAGED_ITEMS), "authors", "collections"
        )
    )


def pivot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metadata to one row per record, with the fields that the catalog looks up."""
    return metadata.pivot_metadata(load(spark, data_dir, METADATA_ROWS))


PIVOT_METADATA_SQL = FIRST_VALUES_SQL


def resolve_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each titled sighting's identifier and its derived file stem and metadata path."""
    return load_identified_sightings(spark, data_dir).select(
        "sighting_id", "identifier", "stem", "metadata_path"
    )


RESOLVE_IDENTIFIER_SQL = f"""
SELECT sighting_id, identifier, stem,
       if(record_url IS NULL, NULL, 'metadato/' || stem || '.csv') AS metadata_path
FROM ({IDENTIFIED_SIGHTINGS_SQL})
"""


def drop_known_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled sightings whose title is not in the catalog."""
    return _load_new_sightings(spark, data_dir, "title")


def drop_known_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled sightings whose URL is not in the catalog."""
    return _load_new_sightings(spark, data_dir, "item_url")


def drop_known_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titled sightings that match the catalog on neither title nor URL."""
    return _load_new_sightings(spark, data_dir, "title", "item_url")


_TITLED_SQL = "SELECT DISTINCT sighting_id, title, item_url FROM staged_items WHERE title IS NOT NULL"
DROP_KNOWN_TITLES_SQL = (
    f"{_TITLED_SQL} AND title NOT IN (SELECT title FROM catalog_rows)"
)
DROP_KNOWN_URLS_SQL = (
    f"{_TITLED_SQL} AND item_url NOT IN (SELECT item_url FROM catalog_rows)"
)
DROP_KNOWN_ITEMS_SQL = f"{DROP_KNOWN_TITLES_SQL} INTERSECT {DROP_KNOWN_URLS_SQL}"


def keep_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sightings by title, keeping the first, and number them in crawl order."""
    deduped = admission.deduplicate_by_title(
        _load_titled_sightings(spark, data_dir), SIGHTING_ORDER
    )
    return deduped.select(
        "title", "title_index", "sighting_id", "item_url", "n_sightings"
    )


_ORDER_SQL = "ORDER BY source_id, listing_offset, link_pos, sighting_id"
KEEP_FIRST_SEEN_SQL = f"""
SELECT title, row_number() OVER ({_ORDER_SQL}) AS title_index, sighting_id, item_url, n_sightings
FROM (SELECT *, count(*) OVER (PARTITION BY title) AS n_sightings
      FROM (SELECT DISTINCT * FROM staged_items WHERE title IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY title {_ORDER_SQL}) = 1)
"""


def assign_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all titled sightings in crawl order, starting at the catalog's next index."""
    indexed = admission.assign_index(
        _load_titled_sightings(spark, data_dir),
        load_existing_keys(spark, data_dir, CATALOG),
        SIGHTING_ORDER,
    )
    return indexed.select("sighting_id", "item_index")


ASSIGN_INDEX_SQL = f"""
SELECT sighting_id,
       (SELECT coalesce(max(item_index), 0) FROM catalog_rows)
           + row_number() OVER ({_ORDER_SQL}) AS item_index
FROM (SELECT DISTINCT * FROM staged_items WHERE title IS NOT NULL)
"""


def accept_new_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sightings to add to the catalog, indexed and unique by title and by URL."""
    existing_keys = load_existing_keys(spark, data_dir, CATALOG)
    accepted = admission.accept_new(
        _load_titled_sightings(spark, data_dir), existing_keys, SIGHTING_ORDER
    )
    return accepted.select("item_index", "sighting_id", "title", "item_url")


def _load_titled_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return admission.get_titled_sightings(
        load(spark, data_dir, STAGED_ITEMS), "item_url", *SIGHTING_ORDER
    )


def _load_new_sightings(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    titled = admission.get_titled_sightings(
        load(spark, data_dir, STAGED_ITEMS), "item_url"
    )
    return admission.drop_existing_items(
        titled, load_key_index(spark, data_dir).holdings, keys
    )
