"""Follow links from listing pages to item pages to full records, as joins against a crawl."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gleanery.functions import delimited, text
from gleanery.operators.captures import Crawl
from gleanery.operators.extraction import ITEM_FIELDS, LISTING_FIELDS, RECORD_FIELDS
from gleanery.operators.metadata import (
    with_record_from_page,
    with_normalized_record_rows,
)
from gleanery.scale.joins import salted_join
from gleanery.scale.scratch import materialize, subset


def join_listing_pages(frontier: DataFrame, crawl: Crawl) -> DataFrame:
    """Add ``has_page`` and the page's ``item_links`` to each row of a frontier."""
    frontier = materialize(frontier)
    pages = crawl.pages(frontier, "listing_url", LISTING_FIELDS)
    return salted_join(frontier, pages, "listing_url").selectExpr(
        *frontier.columns, "address IS NOT NULL AS has_page", "item_links"
    )


def item_links(listings: DataFrame) -> DataFrame:
    """Explode listing pages into one row per link, with a 1-based ``link_pos`` and ``link_url``."""
    links = listings.selectExpr("*", "posexplode(item_links) AS (position, link_url)")
    return links.selectExpr(
        "source_id",
        "listing_offset",
        "position + 1 AS link_pos",
        "listing_url",
        "link_url",
    )


def join_item_pages(
    links: DataFrame, crawl: Crawl, fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Add ``item_url``, ``state``, the ``title`` and other ``fields`` of each link's page.

    The state is ``no_page``, ``no_title`` or ``ok``. Fields are null unless the state is ``ok``.
    """
    links = materialize(links)
    fields = list(dict.fromkeys(["title", *fields]))
    return salted_join(
        links, crawl.pages(links, "link_url", fields), "link_url"
    ).selectExpr(
        *links.columns,
        "address AS item_url",
        "CASE WHEN address IS NULL THEN 'no_page' WHEN title IS NULL THEN 'no_title' ELSE 'ok' END"
        " AS state",
        *[f"if(title IS NULL, NULL, {field}) AS {field}" for field in fields],
    )


def follow_listings(
    frontier: DataFrame, crawl: Crawl, fields: Sequence[str] = ITEM_FIELDS
) -> DataFrame:
    """Return every item link on the pages of ``frontier``, joined to its item page."""
    return join_item_pages(
        item_links(join_listing_pages(frontier, crawl)), crawl, fields
    )


def filter_readable_items(items: DataFrame) -> DataFrame:
    """Keep the items whose page was captured and has a title element."""
    return subset(items, "state = 'ok'")


def join_record_pages(
    items: DataFrame, crawl: Crawl, fields: Sequence[str]
) -> DataFrame:
    """Left join each item to its record page, adding ``has_record`` and the page's ``fields``."""
    items = materialize(items)
    return _join_records(items, crawl.pages(items, "record_url", fields))


def join_record_summaries(items: DataFrame, crawl: Crawl) -> DataFrame:
    """Add ``has_record`` and the columns that a harvest needs from each item's record page.

    These are ``primary_links``, the catalog fields as ``record``, ``record_text`` (null if the page
    has no metadata table), and ``record_rows`` with each row's label, value and language.
    """
    items = materialize(items)
    pages = with_record_from_page(crawl.pages(items, "record_url", RECORD_FIELDS))
    summaries = pages.withColumn(
        "record_text", delimited.format_rows("record_rows.cells")
    )
    return _join_records(items, with_normalized_record_rows(summaries))


def with_joined_names(items: DataFrame) -> DataFrame:
    """Concatenate the ``authors`` and ``collections`` arrays into the catalog's string columns."""
    return items.withColumns(
        {
            "authors": text.joined_authors("authors"),
            "collections": text.joined_collections("collections"),
        }
    )


def _join_records(items: DataFrame, records: DataFrame) -> DataFrame:
    joined = salted_join(items, records, "record_url")
    return joined.selectExpr("* EXCEPT (address)", "address IS NOT NULL AS has_record")
