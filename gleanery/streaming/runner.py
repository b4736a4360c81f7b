"""Read incoming Parquet files as a stream and commit each micro-batch to a store exactly once."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gleanery.scale.scratch import scratch_scope
from gleanery.sources.compaction import compact_if_due
from gleanery.sources.paths import Location
from gleanery.sources.store import Store
from gleanery.tables import Table

# State never expires and would outgrow the heap, so use RocksDB on the executors' disks.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the Parquet files that appear in ``folder`` as a stream, oldest file first."""
    # By default, Spark skips a moved-in file whose timestamp is a week older than the newest file.
    options = dict(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    return spark.readStream.schema(table.schema).options(**options).parquet(folder)


def start_stream(
    stream: DataFrame,
    store: Store,
    checkpoint: str,
    commit_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    keeps_state: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``commit_batch`` with each micro-batch and its commit label.

    ``every`` is the trigger interval (e.g. "1 minute"); by default the query processes the
    available input and stops. A batch whose label is already in ``store`` is a replay and is
    skipped. Labels include a stream ID saved with the checkpoint, because batch IDs restart at 0
    with a new checkpoint. Intermediate results are deleted after each batch. Stateless queries
    (``keeps_state=False``) use the session's normal shuffle settings.
    """
    id_file = Location(store.spark, f"{checkpoint}/stream-id")
    id_file.publish_text(uuid.uuid4().hex)
    stream_id = id_file.read_text()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"stream-{stream_id}/{batch_id}"
        store.refresh()
        if store.has(label):
            # Consume the batch anyway: Spark updates its state store only for consumed rows.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                commit_batch(batch, label)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # Use one partition per core: every batch, however small, opens and commits all state partitions.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(store.spark.sparkContext.defaultParallelism)
    }
    with _apply_default_conf(
        stream.sparkSession, _STATE_STORE_CONF | shuffle_conf if keeps_state else {}
    ):
        return writer.foreachBatch(process_batch).start()


def start_upsert_stream(
    updates: DataFrame,
    table: Table,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into a keyed ``table``."""

    def upsert_batch(batch: DataFrame, label: str) -> None:
        store.commit({table: batch}, label)
        compact_if_due(store, table)

    return start_stream(updates, store, checkpoint, upsert_batch, every)


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
