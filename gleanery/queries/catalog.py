"""Queries that validate, summarise, search and enrich the catalog."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.queries.common import (
    IDENTIFIED_SIGHTINGS_SQL,
    STEM_SQL,
    WHITE_SPACE_SQL,
    create_empty_store,
    load_identified_sightings,
    load,
)
from gleanery.reports import (
    catalog,
    collisions,
    related,
    subject_areas,
    title_similarity,
)
from gleanery.tables import CATALOG, METADATA_ROWS, STAGED_ITEMS


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog rule violations that would break a resumed harvest or an export."""
    return catalog.catalog_faults(load(spark, data_dir, CATALOG))


VALIDATE_CATALOG_SQL = f"""
SELECT item_index, rule, source_id
FROM (SELECT item_index, source_id, unnest([
          if(item_index - lag(item_index) OVER (ORDER BY item_index) > 1, 'index_gap', NULL),
          if(item_index > min(item_index) OVER (PARTITION BY title), 'repeated_title', NULL),
          if(item_index > min(item_index) OVER (PARTITION BY item_url), 'repeated_url', NULL),
          if(regexp_matches(identifier, '[^{WHITE_SPACE_SQL}]'), NULL, 'no_identifier'),
          if(regexp_matches(listing_url, 'offset=[0-9]'), NULL, 'no_offset'),
          if(list_count(attachments) > 30, 'too_many_attachments', NULL)]) AS rule
      FROM catalog_rows)
WHERE rule IS NOT NULL
"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each bibliographic field per source."""
    return catalog.field_completeness(load(spark, data_dir, CATALOG))


FIELD_COMPLETENESS_SQL = f"""
SELECT source_id, field, count(*) - count(value) AS n_absent,
       count(*) FILTER (NOT regexp_matches(value, '[^{WHITE_SPACE_SQL}]')) AS n_blank,
       count(value) - n_blank AS n_filled, n_filled / count(*) AS filled_share
FROM catalog_rows UNPIVOT INCLUDE NULLS (value FOR field IN (
    identifier, authors, abstract, collections, date_issued, uri, metadata_path))
GROUP BY source_id, field
"""


def publications_by_collection_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publications and full texts by collection and year of issue."""
    return catalog.publications_by_collection_year(load(spark, data_dir, CATALOG))


PUBLICATIONS_BY_COLLECTION_YEAR_SQL = """
SELECT collection, issue_year, count(*) AS n_publications,
       count(*) FILTER (has_document) AS n_with_document,
       if(issue_year IS NULL, NULL,
          sum(count(*)) OVER (PARTITION BY collection ORDER BY issue_year NULLS LAST)
       )::BIGINT AS running_total
FROM (SELECT *, unnest(if(len(pieces) > 0, pieces, ['No disponible'])) AS collection
      FROM (SELECT list_distinct([piece FOR piece IN split(collections, ', ') IF piece != ''])
                       AS pieces,
                   try_cast(regexp_extract(date_issued, '[0-9]{4}') AS INT) AS issue_year,
                   len([entry FOR entry IN attachments IF entry.path LIKE 'doc/%']) > 0
                       AS has_document
            FROM catalog_rows))
GROUP BY collection, issue_year
"""


def search_catalog(
    spark: SparkSession,
    data_dir: str,
    search_text: str = "Modelo análisis",
    first_year: int = 2010,
    last_year: int = 2023,
) -> DataFrame:
    """Return a bibliography of the publications in the year range that match all search terms."""
    return catalog.search_catalog(
        load(spark, data_dir, CATALOG), search_text, first_year, last_year
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple items."""
    return collisions.title_collisions(
        load(spark, data_dir, STAGED_ITEMS), load(spark, data_dir, CATALOG)
    )


TITLE_COLLISIONS_SQL = f"""
SELECT title, count(DISTINCT item_url) AS n_urls, count(DISTINCT source_id) AS n_sources,
       count(DISTINCT item_url) FILTER (item_url NOT IN (SELECT item_url FROM catalog_rows))
           AS n_uncataloged,
       count(DISTINCT abstract) FILTER (regexp_matches(abstract, '[^{WHITE_SPACE_SQL}]'))
           AS n_abstracts,
       bool_or(cataloged) AS in_catalog
FROM (SELECT title, item_url, source_id, abstract, false AS cataloged FROM staged_items
      UNION ALL SELECT title, item_url, source_id, abstract, true FROM catalog_rows)
WHERE title IS NOT NULL GROUP BY title HAVING n_urls > 1
"""


def stem_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file stems shared by multiple items."""
    return collisions.stem_collisions(
        load_identified_sightings(spark, data_dir), load(spark, data_dir, CATALOG)
    )


STEM_COLLISIONS_SQL = f"""
SELECT {STEM_SQL} AS stem, count(DISTINCT item_url) AS n_items,
       count(DISTINCT identifier) AS n_identifiers,
       count(DISTINCT item_url) FILTER (cataloged) AS n_cataloged, min(item_url) AS first_item_url
FROM (SELECT item_url, identifier, false AS cataloged FROM ({IDENTIFIED_SIGHTINGS_SQL})
      UNION ALL SELECT item_url, coalesce(identifier, title), true FROM catalog_rows)
GROUP BY 1 HAVING n_items > 1
"""


def same_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item pages that are deposits of the same work."""
    return collisions.same_work_groups(
        load(spark, data_dir, STAGED_ITEMS), load(spark, data_dir, CATALOG)
    )


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of catalog rows with near-duplicate titles, for a librarian to merge."""
    return title_similarity.similar_titles(load(spark, data_dir, CATALOG))


def related_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each publication's five nearest neighbours by title and abstract similarity."""
    return related.related_publications(load(spark, data_dir, CATALOG))


def predict_subject_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-sample subject area prediction for each publication."""
    store = create_empty_store(spark)
    subject_areas.predict_subject_areas(
        load(spark, data_dir, CATALOG), load(spark, data_dir, METADATA_ROWS), store
    )
    return store.read(subject_areas.AREA_PREDICTIONS)
