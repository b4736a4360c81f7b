"""Look up pages and files in the captures of a crawl.

A URL may have been fetched many times. Deduplication keeps its first *successful capture*, meaning
one without a fetch error, regardless of HTTP status. Its *address* is that capture's final URL
after redirects.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.page_fields import FIELDS
from gleanery.functions.sizes import byte_length, download_status
from gleanery.functions.urls import origin_sql
from gleanery.operators.extraction import extract, prefilter_html
from gleanery.profiles import REPOSITORY_PROFILE, Profile
from gleanery.scale import limits
from gleanery.scale.buckets import BucketedTable, BucketedScan
from gleanery.scale.joins import (
    find_hot_keys,
    is_hot,
    salted_join,
    prefilter_by_keys,
    split_by_key_filter,
)
from gleanery.scale.ordering import first_per_key
from gleanery.scale.scratch import (
    register_cleanup,
    get_row_bound,
    scratch_scope,
    get_text_bytes_bound,
)
from gleanery.sources.chunks import with_file_totals
from gleanery.tables import CAPTURE_ORDER

# About half of all captures are pages, and each item also needs a record page. A batch that
# requests more than this fraction of the captures will therefore need nearly every page.
_FULL_SCAN_FRACTION = 0.2
_PAGES_PER_TASK = 1000
# Approximate size, in ordinary rows, of a row holding a document or all fields of a page.
_DOCUMENT_WEIGHT, _FIELDS_WEIGHT = 100, 10
# Overhead per broadcast row, excluding its string columns.
_ROW_BYTES = 128


def get_successful_captures(captures: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``url``, the sort keys and ``columns`` (e.g. ``address``) of successful captures."""
    successful = captures.filter("error IS NULL").selectExpr(
        "*", "coalesce(final_url, url) AS address"
    )
    return successful.select("url", *CAPTURE_ORDER, *columns)


def keep_first_successful(df: DataFrame) -> DataFrame:
    """Keep the first row per URL of a DataFrame derived from ``get_successful_captures``."""
    return first_per_key(df, "url", CAPTURE_ORDER)


def deduplicate_captures(captures: DataFrame, *columns: str | Column) -> DataFrame:
    """Keep each URL's first successful capture, projecting first to avoid shuffling contents."""
    return keep_first_successful(get_successful_captures(captures, *columns))


def extract_page_fields(
    captures: DataFrame,
    fields: Sequence[str],
    profile: Profile = REPOSITORY_PROFILE,
    skip_repartition: bool = False,
) -> DataFrame:
    """Return the ``fields`` of each URL's first successful capture.

    Extraction runs in the scan stage so that only fields are shuffled. A table too small to use all
    cores is repartitioned first; set ``skip_repartition`` when only a few pages remain.
    """
    pages = get_successful_captures(
        captures, "address", prefilter_html(fields, profile).alias("html")
    )
    return keep_first_successful(
        extract(
            pages if skip_repartition else limits.repartition_small_scan(pages),
            fields,
            profile,
        )
    )


def get_downloaded_files(captures: DataFrame) -> DataFrame:
    """Return the deduplicated captures that are files, with their received and declared sizes."""
    is_file = F.expr("http_status = 200 AND html IS NULL AS is_file")
    n_bytes = byte_length("body").alias("n_bytes")
    return deduplicate_captures(
        captures, "host", n_bytes, "content_length", is_file
    ).filter("is_file")


def get_download_sizes(captures: DataFrame) -> DataFrame:
    """Return each downloaded file with its catalog status message and whether it was truncated."""
    return get_downloaded_files(captures).select(
        "url",
        "n_bytes",
        "content_length",
        download_status("n_bytes", "content_length").alias("status"),
        F.expr("coalesce(n_bytes < content_length, false) AS is_short"),
    )


def get_pending_urls(requested: DataFrame, captures: DataFrame) -> DataFrame:
    """Return distinct ``requested`` rows with no successful capture, plus their failure details."""
    attempts = (
        captures.select("url", *CAPTURE_ORDER, "error")
        .distinct()
        .groupBy("url")
        .agg(
            F.expr("bool_or(error IS NULL) AS is_loaded"),
            F.count("*").alias("failed_attempts"),
            F.max_by("error", F.struct(*CAPTURE_ORDER)).alias("last_error"),
        )
    )
    with_attempts = requested.distinct().join(attempts, "url", "left")
    return (
        with_attempts.filter("is_loaded IS NOT TRUE")
        .drop("is_loaded")
        .fillna(0, "failed_attempts")
    )


class Crawl:
    """A crawl's captures, its selector profile, and the remaining chunks of its large files.

    Each lookup takes the requesting rows and the name of their URL column, and returns one row per
    URL with that column as the join key. The result may include URLs that were not requested.

    When captures are bucketed by URL, as in a page store, a lookup prunes its scan by the requested
    URLs or their origins. Otherwise every lookup is a full scan, so a multi-batch job loads the
    captures into a page store first.
    """

    def __init__(
        self,
        captures: DataFrame | BucketedTable,
        profile: Profile = REPOSITORY_PROFILE,
        chunks: DataFrame | None = None,
    ):
        self._by_url = (
            captures
            if isinstance(captures, BucketedTable)
            else BucketedTable.plain(captures, "url")
        )
        self.profile = profile
        self._chunks = chunks
        self._all_pages: BucketedTable | None = None
        self._batches_ahead = 1

    @property
    def captures(self) -> DataFrame:
        return self._by_url.rows

    @property
    def lacks_buckets(self) -> bool:
        """Whether every lookup scans a large table."""
        return self._by_url.lacks_buckets

    def moved_to(self, captures: BucketedTable) -> "Crawl":
        """Return this crawl backed by another table with each URL's first successful capture."""
        return Crawl(captures, self.profile, self._chunks)

    def expect(self, n_batches: int) -> None:
        """Set the number of similarly sized batches to follow, so that they can share a scan."""
        self._batches_ahead = n_batches

    def withheld(self) -> DataFrame | None:
        """Return each ``url`` that a lookup requested and that is still pending, or ``None``."""
        return None

    def pages(
        self, requested: DataFrame, url_column: str, fields: Sequence[str]
    ) -> DataFrame:
        """Return the ``address`` and the extracted ``fields`` of the requested pages.

        Parsing a page costs far more than locating it, so a batch filters and parses its pages in
        the scan stage. If a batch needs much of the crawl, all pages are parsed once into a
        bucketed table that is reused for listings, items, records and later batches.
        """
        if self._all_pages is None and self._is_most_of_the_crawl(requested):
            self._read_all_pages()
        if self._all_pages is None:
            fits_one_task = get_row_bound(requested) <= _PAGES_PER_TASK
            captures = self._by_url.near(requested, url_column, origin_sql(url_column))
            pages = extract_page_fields(captures, fields, self.profile, fits_one_task)
        else:
            pages = self._all_pages.near(requested, url_column, origin_sql(url_column))
        return pages.selectExpr(f"url AS {url_column}", "address", *fields)

    def files(self, requested: DataFrame, url_column: str, measured: bool) -> DataFrame:
        """Return ``capture_id``, ``http_status``, ``content_length`` and ``place`` per file.

        If ``measured``, also return ``n_bytes``, which requires reading the contents.
        """
        size_columns = [byte_length("body").alias("n_bytes")] if measured else []
        captures = self._placed.near(requested, url_column, origin_sql(url_column))
        deduplicated = deduplicate_captures(
            captures, "http_status", "content_length", "place", *size_columns
        )
        if measured:
            deduplicated = with_file_totals(deduplicated, self._chunks, "capture_id")
        return deduplicated.drop("fetched_at").withColumnRenamed("url", url_column)

    def with_contents(self, files: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the ``content`` (first chunk), ``n_bytes`` and ``sha256`` of each file.

        ``files`` must be materialized, and its string ``extra_columns`` are passed through. Its
        rows are sent to the tasks that scan the contents, so contents are not shuffled and never
        broadcast. The exception is hot keys: the few files that very many rows reference, such as
        a licence, are replicated across many tasks instead.
        """
        unsized_files = files.selectExpr(
            "url",
            "place",
            "capture_id",
            *extra_columns,
            "bigint(NULL) n_bytes",
            "string(NULL) sha256",
        )
        targets = with_file_totals(unsized_files, self._chunks, "capture_id")
        bodies = self._placed.pruned(files, "url", origin_sql("url")).map(
            lambda df: df.filter("http_status = 200").select("url", "place", "body")
        )
        rows_per_task = max(
            limits.rows_per_task(files.sparkSession) // _DOCUMENT_WEIGHT, 1
        )
        hot_keys = find_hot_keys(files, "place", per_task=rows_per_task)
        is_hot_key = is_hot("place", hot_keys)
        estimated_bytes = get_text_bytes_bound(
            files, "url", *extra_columns
        ) + _ROW_BYTES * get_row_bound(files)
        can_broadcast = estimated_bytes <= 16 * limits.max_broadcast_rows(
            files.sparkSession
        )
        cold_targets = targets.filter(~is_hot_key).withColumnsRenamed(
            {"url": "_url", "place": "_place"}
        )

        def join_contents(scan: BucketedScan) -> DataFrame:
            # Compare with XOR: a second equi-join key would stop Spark from using the bucketing.
            join_condition = F.expr("url = _url AND place ^ _place = 0")
            if can_broadcast or scan.can_host(files):
                strategy = "broadcast" if can_broadcast else "shuffle_hash"
                return scan.rows.join(cold_targets.hint(strategy), join_condition)
            return (
                split_by_key_filter(scan.rows, "place", files)[0]
                .hint("merge")
                .join(cold_targets, join_condition)
            )

        joined_parts = [
            join_contents(scan).drop("_url", "_place") for scan in bodies.parts
        ]
        if hot_keys:
            hot_bodies = bodies.rows.filter(is_hot_key).drop("url").hint("merge")
            joined_parts.append(
                salted_join(
                    targets.filter(is_hot_key), hot_bodies, "place", "inner", hot_keys
                )
            )
        return reduce(DataFrame.unionByName, joined_parts).selectExpr(
            *extra_columns,
            "coalesce(body, X'') AS content",
            "coalesce(n_bytes, length(content)) AS n_bytes",
            "coalesce(sha256, sha2(content, 256)) AS sha256",
        )

    def further_chunks(self, requested: DataFrame) -> DataFrame | None:
        """Return the remaining chunks per requested ``capture_id``, or ``None`` if unchunked."""
        return (
            None
            if self._chunks is None
            else prefilter_by_keys(self._chunks, "capture_id", requested)
        )

    def _read_all_pages(self) -> None:
        pages = extract_page_fields(self.captures, list(FIELDS), self.profile)
        n_buckets = limits.bucket_count(
            pages.sparkSession, self._n_captures, _FIELDS_WEIGHT
        )
        with scratch_scope(keep=True) if self._batches_ahead > 1 else nullcontext():
            self._all_pages = BucketedTable.saved(pages, "url", n_buckets)
            register_cleanup(lambda: setattr(self, "_all_pages", None))

    def _is_most_of_the_crawl(self, requested: DataFrame) -> bool:
        n_requested = get_row_bound(requested) * self._batches_ahead
        is_large = n_requested > limits.max_broadcast_rows(requested.sparkSession)
        return is_large and n_requested > _FULL_SCAN_FRACTION * self._n_captures

    @cached_property
    def _n_captures(self) -> int:
        return self.captures.count()

    @cached_property
    def _placed(self) -> BucketedTable:
        return self._by_url.map(with_place)


def with_place(captures: DataFrame) -> DataFrame:
    """Add ``place``, a physical row id derived from file path and row index.

    It lets one of several duplicates be selected without reading contents, and be located again by
    a later scan.
    """
    if "place" in captures.columns:
        return captures
    try:
        file_metadata = captures.metadataColumn("_metadata")
        return captures.withColumn(
            "place", F.xxhash64(file_metadata["file_path"], file_metadata["row_index"])
        )
    except AnalysisException:
        return captures.dropDuplicates(["capture_id"]).withColumn(
            "place", F.col("capture_id")
        )


def join_captures_by_position(selected: DataFrame, captures: DataFrame) -> DataFrame:
    """Left join the materialized ``selected`` rows to ``captures`` on ``url`` and ``place``.

    Each task hashes a bounded partition of ``selected`` and streams the contents against it, so
    contents are never sorted or buffered.
    """
    join_keys = ["url", "place"]
    n_tasks = limits.task_count_for_rows(selected.sparkSession, get_row_bound(selected))
    contents = split_by_key_filter(captures, "place", selected)[0].repartition(
        n_tasks, *join_keys
    )
    return (
        selected.repartition(n_tasks, *join_keys)
        .hint("shuffle_hash")
        .join(contents, join_keys, "left")
    )
