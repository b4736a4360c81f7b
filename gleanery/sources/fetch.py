"""Fetch URLs with per-host rate limiting, recording every response and failure as a capture."""

import itertools
import time
from collections.abc import Callable, Generator, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery.functions import urls
from gleanery.scale import limits
from gleanery.scale.joins import salted_join
from gleanery.scale.scratch import materialize, get_row_bound, subset, write_scratch
from gleanery.sources.batches import iter_bounded_batches
from gleanery.sources.chunks import CHUNK_BYTES, split_into_chunks
from gleanery.sources.compaction import compact_if_due
from gleanery.sources.store import Store
from gleanery.sources.transfers import TransferRestarted, Transfer
from gleanery.sources.transports import Client, Transport
from gleanery.tables import (
    CAPTURE_CHUNKS,
    CAPTURES,
    REDIRECTS,
    STRING,
    TRANSFERS,
    make_struct_type,
)

# Maximum number of cross-host redirects per request. Browsers use the same limit.
MAX_REDIRECTS = 20
_IDS_PER_BATCH = 1 << 40
_TABLES = (CAPTURES, CAPTURE_CHUNKS, TRANSFERS, REDIRECTS)
_ANY_ROW = make_struct_type(
    table=STRING, **{name: dtype for t in _TABLES for name, dtype in t.types.items()}
)


@dataclass(frozen=True)
class Pace:
    """Per-host rate limits and per-task buffering limits.

    ``pause`` is the delay between requests to a host and ``timeout`` the request timeout, both in
    seconds. Responses are committed after about ``urls_per_wave`` requests to one host, which
    bounds what must be refetched after an executor is lost. Bodies are split every ``chunk_bytes``.
    """

    pause: float = 3.0
    timeout: float = 600.0
    urls_per_wave: int = 1000
    chunk_bytes: int = CHUNK_BYTES


# No rate limiting, for transports that do not contact a live server.
UNPACED = Pace(pause=0.0, urls_per_wave=200_000)


def fetch_urls(
    wanted: DataFrame,
    store: Store,
    transport: Transport,
    pace: Pace = Pace(),
    kind: str = "page",
    attempt: int = 1,
) -> int:
    """Fetch each distinct ``url`` once, append the captures to ``store``, and return their count.

    Hosts are fetched in parallel, one request at a time per host, and a cross-host redirect is
    queued for the target host. Responses go straight to storage, so reading them never refetches.
    If ``kind`` is ``file``, even a page is stored as bytes, but only for status 200. An interrupted
    file download is resumed, and is recorded as a failure unless it completes.
    """
    if pace.pause and store.spark.conf.get("spark.speculation", "false") == "true":
        raise ValueError(
            "Turn spark.speculation off: it would send every slow host's requests twice."
        )

    def build_requests(requests: DataFrame) -> DataFrame:
        columns = {"host": urls.host("url"), "is_file": F.lit(kind == "file")}
        return materialize(requests.withColumns(columns))

    distinct_urls = wanted.select("url").where("url IS NOT NULL").distinct()
    requests = build_requests(
        distinct_urls.selectExpr("url", "url AS wanted_url", "0 AS n_redirects")
    )
    n_urls, delay = get_row_bound(requests), 0.0
    while get_row_bound(requests):
        redirect_paths = []
        for round_df in _split_into_rounds(
            requests, lambda df: transport.prepare(df, kind, attempt), pace
        ):
            time.sleep(delay)
            responses = _answers(
                round_df, transport.client(), pace, next_capture_id(store)
            )
            written = store.write_split(responses, *_TABLES)
            redirect_paths += filter(None, [written.pop(REDIRECTS.name, None)])
            store.publish(written)
            compact_if_due(store, CAPTURES, CAPTURE_CHUNKS, TRANSFERS)
            delay = pace.pause
        if not redirect_paths:
            break
        requests = build_requests(store.read_parts(REDIRECTS, *redirect_paths))
    return n_urls


def next_capture_id(store: Store) -> int:
    """Return the lowest ID that any future capture in ``store`` can have."""
    return store.next_batch * _IDS_PER_BATCH


def _split_into_rounds(
    requests: DataFrame, prepare: Callable[[DataFrame], DataFrame], pace: Pace
) -> Iterator[DataFrame]:
    """Split large hosts into sequential rounds, since rate limiting rules out parallel tasks.

    Each host uses only as many rounds as it needs, so all small hosts finish in the first.
    Rounds are assigned before ``prepare`` runs, and only later rounds are staged after it.
    """
    n_rounds = None
    if get_row_bound(requests) > pace.urls_per_wave:
        host_counts = (
            requests.groupBy("host").count().where(f"count > {pace.urls_per_wave}")
        )
        large_hosts = materialize(
            host_counts.selectExpr(
                "host", f"ceil(count / {pace.urls_per_wave}) AS n_waves"
            )
        )
        n_rounds = large_hosts.agg(F.max("n_waves")).first()[0]
    if not n_rounds:
        yield prepare(requests)
        return
    round_id = F.expr("pmod(hash(wanted_url), coalesce(n_waves, 1))")
    scheduled = write_scratch(
        salted_join(requests, large_hosts, "host").withColumn("wave", round_id)
    )
    yield prepare(subset(scheduled, "wave = 0"))
    deferred = write_scratch(
        prepare(subset(scheduled, "wave > 0")).hint("rebalance", "wave"), "wave"
    )
    yield from (deferred.where(f"wave = {i}") for i in range(1, n_rounds))


def _answers(
    requests: DataFrame, client: Client, pace: Pace, first_id: int
) -> DataFrame:
    """Return the capture, chunk, transfer and redirect rows for ``requests``, tagged by ``table``."""
    n_tasks = limits.task_count(requests.sparkSession)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        capture_ids = itertools.count(
            first_id + TaskContext.get().partitionId(), n_tasks
        )
        next_request_at: dict[str, float] = {}

        def fetch_throttled(request: dict) -> Iterator[dict]:
            if (
                wait := next_request_at.get(request["host"], 0.0) - time.monotonic()
            ) > 0:
                time.sleep(wait)
            yield from _fetch_capture_rows(client, request, pace, capture_ids)
            next_request_at[request["host"]] = time.monotonic() + pace.pause

        rows = (
            row
            for batch in batches
            for request in batch.to_pylist()
            for row in fetch_throttled(request)
        )
        return iter_bounded_batches(rows, to_arrow_schema(_ANY_ROW))

    by_host = requests.repartition(n_tasks, "host")
    if pace.pause:
        # Sorting by hash interleaves hosts, so a task fetches from others during one host's delay.
        by_host = by_host.sortWithinPartitions(F.xxhash64("wanted_url"))
    return by_host.mapInArrow(fetch_partition, _ANY_ROW).withColumn(
        "host", urls.host("url")
    )


def _fetch_capture_rows(
    client: Client, request: dict, pace: Pace, capture_ids: Iterator[int]
) -> Iterator[dict]:
    """Fetch one request and yield its chunk rows, followed by its capture row.

    Chunks of a body that was truncated or changed mid-transfer are left orphaned.
    """
    transfer = Transfer(client, request, pace.timeout, pace.pause)
    capture = dict(url=request["wanted_url"], fetched_at=datetime.now(UTC))
    try:
        response = transfer.start()
        if response.moved_to:
            if (n_redirects := request["n_redirects"] + 1) > MAX_REDIRECTS:
                raise ConnectionError("too many redirects")
            yield dict(
                request,
                table=REDIRECTS.name,
                url=response.moved_to,
                n_redirects=n_redirects,
            )
            return
        if response.body is not None and (
            response.http_status == 200 or not request["is_file"]
        ):
            capture |= yield from _stream_remaining_chunks(
                transfer, pace.chunk_bytes, capture_ids
            )
        else:
            capture |= dict(capture_id=next(capture_ids), body=None)
        capture = transfer.answer._asdict() | capture
        if capture["final_url"] is None:
            capture["final_url"] = request["url"]
    except Exception as exc:
        error = str(exc) if exc.args else type(exc).__name__
        capture |= dict(capture_id=next(capture_ids), error=error)
    yield dict(capture, table=CAPTURES.name)
    if transfer.n_requests > 1:
        stats = dict(
            n_requests=transfer.n_requests, bytes_received=transfer.bytes_received
        )
        yield dict(stats, table=TRANSFERS.name, capture_id=capture["capture_id"])


def _stream_remaining_chunks(
    transfer: Transfer, chunk_bytes: int, capture_ids: Iterator[int]
) -> Generator[dict, None, dict]:
    """Yield extra chunks, then return the complete file's ``capture_id`` and first chunk as ``body``."""
    while True:
        capture_id = next(capture_ids)
        chunks = split_into_chunks(transfer.pieces(), chunk_bytes)
        with suppress(TransferRestarted):
            first_chunk = next(chunks)
            for chunk in chunks:
                yield dict(chunk, table=CAPTURE_CHUNKS.name, capture_id=capture_id)
            return dict(capture_id=capture_id, body=first_chunk["content"])
