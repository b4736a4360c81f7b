"""Monitor a running crawl: per-URL fetch state and hourly load and failure metrics per host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.sizes import byte_length
from gleanery.sources.store import Store
from gleanery.streaming.runner import start_upsert_stream
from gleanery.tables import CAPTURE_ORDER, BOOLEAN, INT, LONG, STRING, TIMESTAMP, Table

URL_STATES = Table(
    "url_states",
    dict(
        url=STRING,
        n_attempts=LONG,
        n_failed=LONG,
        kept_capture_id=LONG,
        http_status=INT,
        is_pending=BOOLEAN,
        last_attempt_at=TIMESTAMP,
    ),
    key=("url",),
)
FETCH_HEALTH = Table(
    "fetch_health",
    dict(
        host=STRING,
        hour_start=TIMESTAMP,
        n_requests=LONG,
        n_failed=LONG,
        n_not_ok=LONG,
        body_bytes=LONG,
    ),
    key=("host", "hour_start"),
)


def track_url_states(
    captures: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each URL's attempt counts and earliest successful capture into ``URL_STATES``."""
    attempts = captures.selectExpr(
        "url", *CAPTURE_ORDER, "http_status", "error IS NOT NULL AS failed"
    )
    states = (
        attempts.dropDuplicates(["capture_id"])
        .groupBy("url")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if("failed").alias("n_failed"),
            F.min(
                F.when(~F.col("failed"), F.struct(*CAPTURE_ORDER, "http_status"))
            ).alias("kept"),
            F.max("fetched_at").alias("last_attempt_at"),
        )
    )
    updates = states.selectExpr(
        "*",
        "kept.capture_id AS kept_capture_id",
        "kept.http_status",
        "kept IS NULL AS is_pending",
    )
    return start_upsert_stream(updates, URL_STATES, store, checkpoint, every)


def track_fetch_health(
    captures: DataFrame, store: Store, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert request, failure and byte counts per host and UTC hour into ``FETCH_HEALTH``."""
    requests = captures.select(
        "capture_id",
        "host",
        F.expr(
            "timestamp_seconds(floor(unix_seconds(fetched_at) / 3600) * 3600) AS hour_start"
        ),
        F.expr("error IS NOT NULL AS failed"),
        F.expr("error IS NULL AND NOT http_status <=> 200 AS not_ok"),
        byte_length("body").alias("n_bytes"),
    )
    hourly_metrics = (
        requests.dropDuplicates(["capture_id"])
        .groupBy("host", "hour_start")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if("failed").alias("n_failed"),
            F.count_if("not_ok").alias("n_not_ok"),
            F.sum("n_bytes").alias("body_bytes"),
        )
    )
    return start_upsert_stream(hourly_metrics, FETCH_HEALTH, store, checkpoint, every)
