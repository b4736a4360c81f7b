"""Queries that plan a crawl and extract its listings, items, records and file links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions import urls
from gleanery.operators import attachments, frontier, items, metadata, rejects
from gleanery.operators.captures import Crawl, extract_page_fields
from gleanery.profiles import ARTICLE_SITE_PROFILE
from gleanery.queries.common import (
    load_bucketed_crawl,
    load,
    load_crawl,
    load_key_index,
)
from gleanery.reports.pages import preview_profile
from gleanery.scale.scratch import materialize
from gleanery.tables import CAPTURES, CATALOG, CRAWL_ORDER, LISTING_SOURCES, PAGES


def listing_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing page that a full harvest visits."""
    return frontier.build_listing_frontier(load(spark, data_dir, LISTING_SOURCES))


LISTING_FRONTIER_SQL = """
SELECT source_id, listing_offset,
       replace(url_template, '{offset}', listing_offset::VARCHAR) AS listing_url
FROM (SELECT *, unnest(generate_series(0, coalesce(last_offset, 3000), 20)) AS listing_offset
      FROM listing_sources)
"""


def resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's resume offset and the next available publication index."""
    sources = load(spark, data_dir, LISTING_SOURCES)
    key_index = load_key_index(spark, data_dir)
    resume_points = frontier.with_resume_points(sources, key_index.resume_points())
    next_index = F.lit(key_index.next_index).cast("long").alias("next_index")
    return resume_points.select("source_id", "last_index", "start_offset", next_index)


def url_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset of the listing page on which each catalog row was found."""
    offset = urls.listing_offset("listing_url").alias("listing_offset")
    return load(spark, data_dir, CATALOG).select("item_index", "source_id", offset)


URL_OFFSET_SQL = """
SELECT item_index, source_id,
       coalesce(try_cast(regexp_extract(listing_url, 'offset=([0-9]+)', 1) AS BIGINT), 0)
           AS listing_offset
FROM catalog_rows
"""

RESUME_POINT_SQL = f"""
SELECT source_id, max(item_index) AS last_index,
       coalesce(arg_max(listing_offset, item_index), 0) AS start_offset,
       (SELECT coalesce(max(item_index), 0) + 1 FROM catalog_rows) AS next_index
FROM listing_sources LEFT JOIN ({URL_OFFSET_SQL}) USING (source_id) GROUP BY source_id
"""


def extract_item_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the publication links from each captured listing page, in page order."""
    listings = items.join_listing_pages(
        listing_frontier(spark, data_dir), load_crawl(spark, data_dir)
    )
    return items.item_links(listings)


def join_item_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item link with its final URL and whether its page is usable."""
    return _linked(spark, data_dir, load_bucketed_crawl(spark, data_dir)).drop("title")


def extract_item_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item link with all bibliographic fields extracted from its page."""
    fields = ("abstract", "uri", "record_url", "collections", "authors")
    return _linked(spark, data_dir, load_crawl(spark, data_dir), *fields)


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each item's first title heading."""
    return _extract_item_field(spark, data_dir, "title")


def extract_abstract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's description text, including its heading; null if absent or empty."""
    return _extract_item_field(spark, data_dir, "abstract")


def extract_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's permalink."""
    return _extract_item_field(spark, data_dir, "uri")


def extract_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's collection names; null if it has no collection links."""
    return _extract_item_field(spark, data_dir, "collections")


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's author names; null if it has no author block."""
    return _extract_item_field(spark, data_dir, "authors")


def extract_record_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL of each item's full record."""
    return _extract_item_field(spark, data_dir, "record_url")


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected listing and item pages without running a harvest."""
    crawl = load_crawl(spark, data_dir)
    listings = materialize(
        items.join_listing_pages(listing_frontier(spark, data_dir), crawl)
    )
    item_pages = items.join_item_pages(items.item_links(listings), crawl, ["title"])
    return rejects.listing_rejects(listings).unionByName(
        rejects.item_rejects(item_pages)
    )


def extract_metadata_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all metadata table rows from the captured pages."""
    return metadata.explode_records(
        extract_page_fields(load(spark, data_dir, CAPTURES), ["record_rows"]), "url"
    )


def join_record_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each item's full record was captured, with its row and file link counts."""
    crawl = load_bucketed_crawl(spark, data_dir)
    return _load_items_with_records(
        spark, data_dir, "record_rows", "primary_links", crawl=crawl
    ).selectExpr(
        *CRAWL_ORDER,
        "item_url",
        "record_url",
        "has_record",
        "coalesce(array_size(record_rows), 0) AS n_rows",
        "coalesce(array_size(primary_links), 0) AS n_links",
    )


def resolve_issued_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's issue date as the unparsed string from its full record."""
    items_with_records = metadata.with_record_from_page(
        _load_items_with_records(spark, data_dir, "record_rows")
    )
    return items_with_records.select(
        *CRAWL_ORDER, "item_url", "has_record", "record.date_issued"
    )


def extract_attachment_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's file links from its record page, falling back to the item page."""
    links = attachments.choose_attachments(
        _load_items_with_records(spark, data_dir, "primary_links"),
        *CRAWL_ORDER,
        "item_url",
    )
    return links.select(*CRAWL_ORDER, "ordinal", "item_url", "url", "from_fallback")


def extract_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page fields using the article site selector profile."""
    return preview_profile(load(spark, data_dir, PAGES), ARTICLE_SITE_PROFILE)


def _linked(
    spark: SparkSession, data_dir: str, crawl: Crawl, *fields: str
) -> DataFrame:
    return items.follow_listings(listing_frontier(spark, data_dir), crawl, fields)


def _extract_item_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    item_pages = _linked(spark, data_dir, load_crawl(spark, data_dir), field)
    return item_pages.filter("state = 'ok'").select(*CRAWL_ORDER, "item_url", field)


def _load_items_with_records(
    spark: SparkSession, data_dir: str, *fields: str, crawl: Crawl | None = None
) -> DataFrame:
    crawl = crawl or load_crawl(spark, data_dir)
    readable_items = items.filter_readable_items(
        _linked(spark, data_dir, crawl, "record_url", "fallback_links")
    )
    return items.join_record_pages(readable_items, crawl, fields)
