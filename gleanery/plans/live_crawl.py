"""A crawl that fetches URLs on demand and distinguishes broken URLs from host outages.

A failed request triggers a health check against the host's home page or ``robots.txt``. If the host
responds, the URL is retried a few times and then recorded as a reject or a failed download. If not,
the host is down, and its URLs are deferred until it recovers, without using up their retries.
"""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import urls
from gleanery.operators.captures import Crawl
from gleanery.plans.readings import extract_pages_cached
from gleanery.plans.restart import Retry
from gleanery.profiles import REPOSITORY_PROFILE, Profile
from gleanery.scale import limits
from gleanery.scale.buckets import BucketedTable
from gleanery.scale.scratch import (
    register_cleanup,
    materialize,
    get_row_bound,
    scratch_scope,
)
from gleanery.sources.fetch import Pace, fetch_urls, next_capture_id
from gleanery.sources.store import Store
from gleanery.sources.transports import RETRY_STATUSES, FetchResponse, Client, Transport
from gleanery.tables import CAPTURE_CHUNKS, CAPTURES, HOSTS_DOWN

# Error message prefix for a host outage. It is followed by the URL the request had reached.
HOST_DOWN_PREFIX = "host is down: "
_IS_RETRYABLE_STATUS = f"(http_status IN {RETRY_STATUSES}) IS TRUE"
_IS_FINAL_RESPONSE = f"error IS NULL AND NOT {_IS_RETRYABLE_STATUS}"
_PAGE_KINDS = {"listing_url": "listing", "link_url": "item", "record_url": "record"}


@dataclass(frozen=True)
class Patience:
    """Retry policies for a failing ``url`` on a healthy host and for a ``host`` that is down.

    ``dead_hosts`` are permanently offline, so the run does not wait for them.
    """

    url: Retry = Retry(attempts=3, wait=60.0)
    host: Retry = Retry()
    dead_hosts: tuple[str, ...] = ()


def load_crawl_from_log(
    crawl_log: Store, profile: Profile = REPOSITORY_PROFILE
) -> Crawl:
    """Build a crawl from the captures stored in ``crawl_log``."""
    return Crawl(
        _load_captures_from_log(crawl_log),
        profile,
        crawl_log.read_if_any(CAPTURE_CHUNKS),
    )


def _load_captures_from_log(crawl_log: Store) -> BucketedTable:
    """Load captures, ranking retryable responses last so they are used only as a fallback."""
    adjusted_fetched_at = F.expr(
        f"if({_IS_RETRYABLE_STATUS}, timestamp'9999-01-01', fetched_at)"
    )
    return crawl_log.read_buckets(CAPTURES).map(
        lambda df: df.withColumn("fetched_at", adjusted_fetched_at)
    )


class LiveCrawl(Crawl):
    """A crawl that stores its captures, cached extractions and current host outages in ``log``."""

    def __init__(
        self,
        crawl_log: Store,
        transport: Transport,
        pace: Pace,
        patience: Patience,
        profile: Profile,
    ):
        super().__init__(crawl_log.read_buckets(CAPTURES), profile)
        self.log = crawl_log
        self.patience = patience
        self._pace = pace
        self._transport = _HostCheckingTransport(
            transport, pace.pause, patience.dead_hosts
        )
        self._withheld: list[DataFrame] = []

    def pages(
        self, urls_df: DataFrame, url_col: str, fields: Sequence[str]
    ) -> DataFrame:
        self._fetch(urls_df, url_col, _PAGE_KINDS.get(url_col, "page"))
        captures = _load_captures_from_log(self.log)
        return extract_pages_cached(
            self.log, captures, urls_df, url_col, fields, self.profile
        )

    def files(self, urls_df: DataFrame, url_col: str, measured: bool) -> DataFrame:
        self._fetch(urls_df, url_col, "file")
        return load_crawl_from_log(self.log).files(urls_df, url_col, measured)

    def with_contents(self, files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        return load_crawl_from_log(self.log).with_contents(files_df, *passthrough_cols)

    def further_chunks(self, files_df: DataFrame) -> DataFrame | None:
        return load_crawl_from_log(self.log).further_chunks(files_df)

    def withheld(self) -> DataFrame | None:
        return reduce(DataFrame.union, self._withheld) if self._withheld else None

    def wait_for_hosts(self) -> None:
        self._transport.wait(self.patience.host.wait)

    def probe_hosts(self) -> bool:
        """Health-check the down hosts from the executors and return whether any has recovered."""
        client = self._transport.client()
        timeout = self._pace.timeout

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_up_flags = [
                    client.is_up(url, timeout) for url in batch["url"].to_pylist()
                ]
                yield batch.append_column("is_up", pa.array(is_up_flags, pa.bool_()))

        with scratch_scope():
            hosts_df = self.log.read(HOSTS_DOWN).repartition(
                limits.task_count(self.log.spark), "host"
            )
            probed_df = materialize(
                hosts_df.mapInArrow(
                    probe_partition, "host string, url string, is_up boolean"
                )
            )
            if any_recovered := not probed_df.filter("is_up").isEmpty():
                self.log.replace(HOSTS_DOWN, probed_df.filter("NOT is_up"))
        return any_recovered

    def forget_outages(self) -> None:
        if outage_folders := self.log.parts(HOSTS_DOWN):
            self.log.publish({}, replaced=outage_folders)

    def _fetch(self, urls_df: DataFrame, url_col: str, kind: str) -> None:
        """Fetch each URL until it gets a final response, exhausts its retries or is deferred."""
        first_capture_id = next_capture_id(self.log)
        pending_df = materialize(
            urls_df.selectExpr(f"{url_col} AS url").dropna().distinct()
        )
        for attempt in count(1):
            if get_row_bound(pending_df) and self.log.parts(CAPTURES):
                pending_df = self._unsettled(pending_df, first_capture_id)
            if get_row_bound(pending_df) and attempt > 1:
                pending_df = self._without_withheld(pending_df)
            if not get_row_bound(pending_df):
                return
            if attempt > 1:
                self._transport.wait(max(self.patience.url.wait, self._pace.pause))
            fetch_urls(pending_df, self.log, self._transport, self._pace, kind, attempt)

    def _unsettled(self, urls_df: DataFrame, first_capture_id: int) -> DataFrame:
        """Return the URLs that have no final response and still have attempts left.

        ``stopped_at`` is set if a request hit a host outage at or after ``first_capture_id``.
        """
        captures_df = self.log.read_buckets(CAPTURES).near(
            urls_df, "url", urls.origin_sql("url")
        )
        classified_df = captures_df.selectExpr(
            "url",
            "capture_id",
            f"{_IS_FINAL_RESPONSE} AS is_settled",
            f"nullif(regexp_extract(error, '(?s)^{HOST_DOWN_PREFIX}(.*)'), '') AS stopped_at",
        )
        attempts_df = classified_df.groupBy("url").agg(
            F.expr("bool_or(is_settled) AS is_settled"),
            F.expr("count_if(stopped_at IS NULL) AS n_attempts"),
            F.expr(
                f"max(stopped_at) FILTER (WHERE capture_id >= {first_capture_id}) AS stopped_at"
            ),
        )
        is_done = f"is_settled OR n_attempts >= {self.patience.url.attempts}"
        pending_df = (
            urls_df.select("url")
            .join(attempts_df, "url", "left")
            .filter(f"({is_done}) IS NOT TRUE")
        )
        return materialize(pending_df.select("url", "stopped_at"))

    def _without_withheld(self, pending_df: DataFrame) -> DataFrame:
        deferred_df = pending_df.filter("stopped_at IS NOT NULL")
        if deferred_df.isEmpty():
            return pending_df
        self._withheld.append(deferred_df.select("url"))
        register_cleanup(self._withheld.clear)
        new_outages_df = deferred_df.select(urls.host("stopped_at"), "stopped_at")
        outages_df = self.log.read(HOSTS_DOWN).union(new_outages_df)
        self.log.replace(
            HOSTS_DOWN, outages_df.groupBy("host").agg(F.min("url").alias("url"))
        )
        return materialize(pending_df.filter("stopped_at IS NULL"))


class _HostCheckingTransport(Transport):
    """A transport wrapper that flags failures caused by a host outage."""

    def __init__(self, delegate: Transport, pause: float, dead_hosts: tuple[str, ...]):
        self._inner = delegate
        self._pause = pause
        self._dead_hosts = dead_hosts

    def prepare(self, requests_df: DataFrame, kind: str, attempt: int) -> DataFrame:
        return self._inner.prepare(requests_df, kind, attempt)

    def client(self) -> Client:
        return _CircuitBreakerClient(
            self._inner.client(), self._pause, self._dead_hosts
        )

    def wait(self, seconds: float) -> None:
        self._inner.wait(seconds)


class _CircuitBreakerClient(Client):
    """A client that fails fast on the task's remaining requests to a host it has found down."""

    def __init__(self, delegate: Client, pause: float, dead_hosts: tuple[str, ...]):
        self._inner = delegate
        self._pause = pause
        self._dead_hosts = dead_hosts
        self._down: set[str] = set()

    def get(self, request: dict[str, Any], timeout: float) -> FetchResponse:
        if request["host"] in self._down:
            raise ConnectionError(HOST_DOWN_PREFIX + request["url"])
        with self._blaming_outages(request, timeout):
            response = self._inner.get(request, timeout)
        if response.http_status in RETRY_STATUSES:
            self._require_host(request, timeout)
        if response.body is None or isinstance(response.body, bytes):
            return response

        def stream_body() -> Iterator[bytes]:
            with self._blaming_outages(request, timeout):
                yield from response.body

        return response._replace(body=stream_body())

    def is_up(self, url: str, timeout: float) -> bool:
        time.sleep(self._pause)
        return self._inner.is_up(url, timeout)

    @contextmanager
    def _blaming_outages(
        self, request: dict[str, Any], timeout: float
    ) -> Iterator[None]:
        try:
            yield
        except Exception:
            self._require_host(request, timeout)
            raise

    def _require_host(self, request: dict[str, Any], timeout: float) -> None:
        if request["host"] not in self._dead_hosts and not self.is_up(
            request["url"], timeout
        ):
            self._down.add(request["host"])
            raise ConnectionError(HOST_DOWN_PREFIX + request["url"])
