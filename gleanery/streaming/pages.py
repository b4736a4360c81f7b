"""Incrementally merge a growing folder of captures into a page store, processing each file once.

Looking pages up directly in the folder would require a full scan of the crawl in every batch.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.captures import Crawl, with_place
from gleanery.plans.page_store import merge_captures, open_crawl, stored_crawl
from gleanery.profiles import REPOSITORY_PROFILE, Profile
from gleanery.sources.paths import Location
from gleanery.sources.store import Store
from gleanery.streaming.runner import read_file_stream, start_stream
from gleanery.tables import CAPTURES, PAGE_STORE


def track_pages(
    captures: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming captures into ``PAGE_STORE``. The merge is idempotent under batch replay."""

    def merge_batch(batch: DataFrame, label: str) -> None:
        merge_captures(batch, store)

    return start_stream(
        with_place(captures), store, checkpoint, merge_batch, every, keeps_state=False
    )


def load_incremental_crawl(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    profile: Profile = REPOSITORY_PROFILE,
) -> Crawl:
    """Load the current state of the crawl at ``path``. Intended to run before each micro-batch.

    A page store or a small table is read in place. A large table is mirrored in a page store under
    ``checkpoint``, which first ingests the files added since the previous call.
    """
    store = Store(spark, f"{checkpoint}/pages")
    if not store.parts(PAGE_STORE):
        crawl = open_crawl(spark, path, profile)
        if not crawl.lacks_buckets or Store(spark, path).parts(PAGE_STORE):
            return crawl
    if Location(spark, path).is_file():
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        folder, filename = posixpath.split(path)
        path = posixpath.join(folder, f"{{{filename}}}")
    capture_stream = read_file_stream(spark, path, CAPTURES)
    track_pages(capture_stream, store, f"{checkpoint}/captures").awaitTermination()
    return stored_crawl(store, profile)
