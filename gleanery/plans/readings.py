"""Cache a live run's extracted fields alongside its captures, so each page is parsed only once.

A run revisits the pages behind a barrier after every outage and restart. Captures are immutable,
so cache entries never go stale. A better capture of the same URL gets its own entry.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.urls import origin_sql
from gleanery.operators.captures import keep_first_successful, get_successful_captures
from gleanery.operators.extraction import extract, prefilter_html
from gleanery.profiles import Profile
from gleanery.scale import limits
from gleanery.scale.buckets import BucketedTable
from gleanery.scale.joins import split_by_key_filter
from gleanery.scale.scratch import materialize, get_row_bound
from gleanery.sources.compaction import compact_if_due
from gleanery.sources.inputs import empty
from gleanery.sources.store import Store
from gleanery.tables import CAPTURES, Table

# Parsing one page costs about as much as processing this many ordinary rows.
_PAGE_WEIGHT = 20


def extract_pages_cached(
    store: Store,
    captures: BucketedTable,
    requested_urls: DataFrame,
    url_column: str,
    fields: Sequence[str],
    profile: Profile,
) -> DataFrame:
    """Extract fields from ``captures`` like ``Crawl.pages``, caching new results in ``store``."""
    requested_urls = materialize(requested_urls)

    def select_pages(df: DataFrame) -> DataFrame:
        return get_successful_captures(
            df, "address", prefilter_html(fields, profile).alias("html")
        )

    cache_table = _get_cache_table(
        extract(select_pages(empty(store.spark, CAPTURES)), fields, profile), profile
    )
    capture_ids = get_successful_captures(
        captures.near(requested_urls, url_column, origin_sql(url_column))
    ).select("capture_id")
    uncached_ids = materialize(
        capture_ids.join(
            store.read(cache_table, "capture_id"), "capture_id", "left_anti"
        )
    )
    if n_uncached := get_row_bound(uncached_ids):
        # IDs increase across batches, so this filter lets the scan skip earlier requests' files.
        min_id = uncached_ids.agg(F.min("capture_id")).first()[0]
        recent_captures = captures.rows.filter(f"capture_id >= {min_id}")
        # Repartition because a host's pages share one file and would all be parsed by one task.
        n_tasks = limits.task_count_for_rows(store.spark, n_uncached, _PAGE_WEIGHT)
        uncached_pages = select_pages(
            split_by_key_filter(recent_captures, "capture_id", uncached_ids)[0]
        ).repartition(n_tasks, "capture_id")
        # Like captures, cache entries are only bucketed during compaction.
        store.commit(
            {
                replace(cache_table, buckets=None): extract(
                    uncached_pages, fields, profile
                )
            }
        )
        compact_if_due(store, cache_table)
    deduplicated = keep_first_successful(
        store.read_buckets(cache_table).near(
            requested_urls, url_column, origin_sql(url_column)
        )
    )
    return deduplicated.selectExpr(f"url AS {url_column}", "address", *fields)


def _get_cache_table(extracted: DataFrame, profile: Profile) -> Table:
    """Return the cache table, named by a hash of the extracted schema and selector profile."""
    digest = hashlib.sha256(repr((extracted.dtypes, profile)).encode()).hexdigest()
    column_types = {
        field.name: field.dataType for field in extracted.schema.toNullable()
    }
    return Table(f"readings_{digest[:16]}", column_types, buckets=CAPTURES.buckets)
