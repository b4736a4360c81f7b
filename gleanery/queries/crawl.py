"""Queries that monitor crawl coverage, request failures and page quality."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.queries.common import KEPT_CAPTURES_SQL, load, load_crawl
from gleanery.queries.extraction import LISTING_FRONTIER_SQL
from gleanery.reports import crawl, pages
from gleanery.tables import CAPTURES, CATALOG, LISTING_SOURCES


def pending_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing, item, record and file URLs that still need to be fetched."""
    return crawl.pending_urls(
        load(spark, data_dir, LISTING_SOURCES), load_crawl(spark, data_dir)
    )


def harvest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the next harvest's unreadable, known and new links per source."""
    sources = load(spark, data_dir, LISTING_SOURCES)
    catalog = load(spark, data_dir, CATALOG)
    return crawl.harvest_funnel(sources, load_crawl(spark, data_dir), catalog)


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges in each listing that have no captured page."""
    return crawl.listing_gaps(
        load(spark, data_dir, LISTING_SOURCES), load(spark, data_dir, CAPTURES)
    )


LISTING_GAPS_SQL = f"""
SELECT source_id, min(listing_offset) AS from_offset, max(listing_offset) AS to_offset,
       count(*) AS n_pages,
       CASE WHEN from_offset = 0 AND to_offset = last THEN 'all' WHEN from_offset = 0 THEN 'head'
            WHEN to_offset = last THEN 'tail' ELSE 'middle' END AS place
FROM (SELECT *, listing_offset - 20 * row_number() OVER (
                    PARTITION BY source_id ORDER BY listing_offset) AS run
      FROM (SELECT *, max(listing_offset) OVER (PARTITION BY source_id) AS last
            FROM ({LISTING_FRONTIER_SQL}))
      WHERE listing_url NOT IN (SELECT url FROM captures WHERE error IS NULL))
GROUP BY source_id, run, last
"""


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each host's consecutive failed requests into outages, with their recovery times."""
    return crawl.host_outages(load(spark, data_dir, CAPTURES))


HOST_OUTAGES_SQL = """
SELECT host, first(capture_id ORDER BY fetched, capture_id) AS first_capture_id,
       min(fetched) AS started_at, max(fetched) AS last_failed_at, count(*) AS n_failures,
       count(DISTINCT url) AS n_urls, last(next_at ORDER BY fetched, capture_id) AS recovered_at
FROM (SELECT *, count(*) FILTER (error IS NULL) OVER turns AS spell,
             lead(fetched) OVER turns AS next_at
      FROM (SELECT DISTINCT capture_id, url, host, error,
                   fetched_at AT TIME ZONE 'UTC' AS fetched
            FROM captures)
      WINDOW turns AS (PARTITION BY host ORDER BY fetched, capture_id))
WHERE error IS NOT NULL GROUP BY host, spell
"""


def approx_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct URL counts per host."""
    return crawl.crawl_progress(load(spark, data_dir, CAPTURES))


def approx_download_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate download size quantiles per host."""
    return crawl.download_quantiles(load(spark, data_dir, CAPTURES))


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages matched by each selector per host."""
    return pages.selector_coverage(load(spark, data_dir, CAPTURES))


def changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that changed between captures of the same item page."""
    return pages.changed_items(load(spark, data_dir, CAPTURES))


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find final URLs that multiple requested URLs resolve to."""
    return pages.redirect_targets(load(spark, data_dir, CAPTURES))


REDIRECT_TARGETS_SQL = f"""
SELECT address, count(*) AS n_urls, count(*) FILTER (url != address) AS n_redirected,
       count(*) FILTER (html IS NULL) AS n_files, count(DISTINCT host) AS n_hosts,
       min(url) AS first_url
FROM ({KEPT_CAPTURES_SQL}) GROUP BY address HAVING n_urls > 1
"""
