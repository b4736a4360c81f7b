"""Reports on crawl progress, missing pages and host failures."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators import items
from gleanery.operators.admission import get_accepted_order_keys
from gleanery.operators.attachments import choose_attachments
from gleanery.operators.captures import (
    Crawl,
    get_downloaded_files,
    get_successful_captures,
    get_pending_urls,
)
from gleanery.operators.frontier import (
    PAGE_STEP,
    build_listing_frontier,
    build_resumed_frontier,
)
from gleanery.operators.holdings import (
    ExistingKeys,
    get_latest_resume_points,
    to_resume_points,
)
from gleanery.scale.joins import salted_join
from gleanery.scale.ordering import numbered, with_run_ids
from gleanery.scale.scratch import materialize
from gleanery.tables import CAPTURE_ORDER, CATALOG, CRAWL_ORDER

LINK_OUTCOMES = ("no_page", "no_title", "known_title", "known_url", "added")

# 2^14 HyperLogLog registers give a standard error of 0.8%; the quantile rank error is 1/2000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000


def pending_urls(sources: DataFrame, crawl: Crawl) -> DataFrame:
    """Return the listing, item, record and file URLs that are discovered but not yet captured."""
    listings = materialize(
        items.join_listing_pages(build_listing_frontier(sources), crawl)
    )
    links = materialize(items.item_links(listings))
    readable = items.filter_readable_items(
        items.join_item_pages(links, crawl, ["record_url", "fallback_links"])
    )
    files = choose_attachments(
        items.join_record_pages(readable, crawl, ["primary_links"])
    )
    required_urls = [
        listings.selectExpr("'listing' AS kind", "listing_url AS url"),
        links.selectExpr("'item' AS kind", "link_url AS url"),
        readable.selectExpr("'record' AS kind", "record_url AS url").filter(
            "url IS NOT NULL"
        ),
        files.selectExpr("'file' AS kind", "url"),
    ]
    missing = get_pending_urls(
        reduce(DataFrame.unionByName, required_urls), crawl.captures
    )
    return missing.select("kind", "url", "failed_attempts", "last_error")


def harvest_funnel(sources: DataFrame, crawl: Crawl, catalog: DataFrame) -> DataFrame:
    """Count, per source, the pages the next harvest would read and their links by outcome."""
    frontier = build_resumed_frontier(
        sources, get_latest_resume_points(to_resume_points(catalog))
    )
    listings = materialize(items.join_listing_pages(frontier, crawl))
    linked_items = items.join_item_pages(items.item_links(listings), crawl, ["title"])
    linked_items = materialize(linked_items.drop("listing_url", "link_url"))
    page_counts = listings.groupBy("source_id").agg(
        F.count("*").alias("pages_planned"), F.count_if("has_page").alias("pages_read")
    )
    link_counts = (
        _classify_links(linked_items, catalog)
        .groupBy("source_id")
        .agg(
            F.count("*").alias("n_links"),
            *[
                F.expr(f"count_if(fate = '{outcome}') AS {outcome}")
                for outcome in LINK_OUTCOMES
            ],
        )
    )
    counts = sources.select("source_id").join(page_counts, "source_id", "left")
    return counts.join(link_counts, "source_id", "left").fillna(0)


def _classify_links(linked_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each link with one of ``LINK_OUTCOMES``.

    A readable link that is not added must be a duplicate by URL, unless its title is already in
    the catalog or was added by an earlier link.
    """
    order_key = f"struct({', '.join(CRAWL_ORDER)})"
    readable = items.filter_readable_items(linked_items)
    accepted_keys = get_accepted_order_keys(
        readable, ExistingKeys.of({CATALOG: catalog}), CRAWL_ORDER
    )
    added = readable.join(accepted_keys, list(CRAWL_ORDER))
    known_titles = added.selectExpr("title", f"{order_key} AS holder").unionByName(
        catalog.selectExpr("title", "true AS is_cataloged").distinct(),
        allowMissingColumns=True,
    )
    return salted_join(linked_items, known_titles, "title").selectExpr(
        "source_id",
        "CASE WHEN state != 'ok' THEN state"
        f" WHEN is_cataloged OR holder < {order_key} THEN 'known_title'"
        f" WHEN holder = {order_key} THEN 'added' ELSE 'known_url' END AS fate",
    )


def listing_gaps(sources: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each contiguous range of uncaptured listing pages and its position (``place``)."""
    frontier = materialize(build_listing_frontier(sources))
    captured_urls = (
        get_successful_captures(captures).selectExpr("url AS listing_url").distinct()
    )
    missing = salted_join(
        frontier, captured_urls, "listing_url", "left_anti"
    ).selectExpr(
        "source_id", "listing_offset", f"listing_offset div {PAGE_STEP} AS page"
    )
    gaps = (
        with_run_ids(missing, "source_id", "page")
        .groupBy("source_id", "run")
        .agg(
            F.min("listing_offset").alias("from_offset"),
            F.max("listing_offset").alias("to_offset"),
            F.count("*").alias("n_pages"),
        )
    )
    last_offsets = frontier.groupBy("source_id").agg(
        F.max("listing_offset").alias("to_offset"), F.lit(True).alias("is_last")
    )
    return gaps.join(last_offsets, ["source_id", "to_offset"], "left").selectExpr(
        "source_id",
        "from_offset",
        "to_offset",
        "n_pages",
        "CASE WHEN from_offset = 0 AND is_last THEN 'all' WHEN from_offset = 0 THEN 'head'"
        " WHEN is_last THEN 'tail' ELSE 'middle' END AS place",
    )


def host_outages(captures: DataFrame) -> DataFrame:
    """Return each run of consecutive failed requests per host, with its recovery time.

    A window partitioned by host would put a large host in one task, so requests are numbered
    globally instead.
    """
    requests = captures.selectExpr(
        "host", *CAPTURE_ORDER, "if(error IS NULL, NULL, url) AS failed_url"
    )
    requests = numbered(requests.distinct(), ["host", *CAPTURE_ORDER], "turn")
    failures = with_run_ids(requests.filter("failed_url IS NOT NULL"), "host", "turn")
    outages = failures.groupBy("host", "run").agg(
        F.min_by("capture_id", "turn").alias("first_capture_id"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("last_failed_at"),
        F.count("*").alias("n_failures"),
        F.count_distinct("failed_url").alias("n_urls"),
        F.expr("max(turn) + 1 AS turn"),
    )
    request_times = requests.selectExpr("host", "turn", "fetched_at AS recovered_at")
    return outages.join(request_times, ["host", "turn"], "left").drop("run", "turn")


def crawl_progress(captures: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative distinct URLs captured per host and UTC day.

    Only HyperLogLog sketches are shuffled. The running total is a union of a host's daily sketches.
    """
    day = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400))) AS day"
    )
    daily_sketches = (
        get_successful_captures(captures, "host", day)
        .groupBy("host", "day")
        .agg(F.hll_sketch_agg(F.xxhash64("url"), _SKETCH_BITS).alias("urls"))
    )
    cumulative_window = (
        Window.partitionBy("host")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_sketches.select(
        "host",
        F.col("day").cast("string").alias("crawl_day"),
        F.hll_sketch_estimate("urls").alias("day_urls"),
        F.hll_sketch_estimate(F.hll_union_agg("urls").over(cumulative_window)).alias(
            "total_urls"
        ),
    )


def download_quantiles(captures: DataFrame) -> DataFrame:
    """Compute exact totals and approximate quantiles of downloaded file sizes per host."""
    size_stats = (
        get_downloaded_files(captures)
        .groupBy("host")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_bytes").alias("total_bytes"),
            F.max("n_bytes").alias("max_bytes"),
            F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return size_stats.selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p50_bytes",
        "quantiles[1] AS p90_bytes",
        "quantiles[2] AS p99_bytes",
    )
