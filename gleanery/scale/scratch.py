"""Materialize intermediate results in shared storage so that they survive executor loss.

Rows are counted as they are written. The size checks that choose between strategies reuse these
counts, so they trigger no extra Spark job. A long-running job processes each batch in a
``scratch_scope``, so that its scratch space does not grow with the number of batches.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from operator import itemgetter
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.scale import limits
from gleanery.sources.paths import Location

_row_bounds: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_text_bounds: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)
_scope: ContextVar[list[Callable[[], None]] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir
        and posixpath.normpath(f"{urlsplit(configured_dir).path}/") in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a ``new_folder_path`` that is deleted when the current scratch scope is cleaned up."""
    folder = new_folder_path(spark, prefix)
    register_cleanup(partial(_delete_folder, spark, folder))
    return folder


@contextmanager
def scratch_scope(keep: bool = False) -> Iterator[None]:
    """Delete the results materialized inside the block on exit, even if it raises.

    With ``keep``, they are retained and also outlive any enclosing scope.
    """
    callbacks: list[Callable[[], None]] = []
    token = _scope.set(None if keep else callbacks)
    try:
        yield
    finally:
        _scope.reset(token)
        for callback in callbacks:
            callback()


def register_cleanup(callback: Callable[[], None]) -> None:
    """Run ``callback`` when the current scope exits. No-op outside a scope or with ``keep``."""
    if (callbacks := _scope.get()) is not None:
        callbacks.append(callback)


def release(materialized: DataFrame) -> None:
    """Delete a result of ``materialize`` or ``write_scratch`` that is no longer needed."""
    _cleanup_callbacks.pop(materialized)()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, unless they are already materialized."""
    if rows in _row_bounds:
        return rows
    get_shared_folder(rows.sparkSession)
    observation = Observation()
    length_terms = [
        f" + nvl(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    metrics = F.expr("count(1) AS n"), F.expr(
        f"nvl(sum(0L{''.join(length_terms)}), 0) AS n_bytes"
    )
    materialized = rows.observe(observation, *metrics).checkpoint()
    folder = materialized._jdf.logicalPlan().rdd().getCheckpointFile().get()
    n_rows, n_bytes = itemgetter("n", "n_bytes")(observation.get)
    has_few_rows = n_rows < limits.few_rows(rows.sparkSession)
    if (
        has_few_rows
        and Location(rows.sparkSession, folder).n_bytes() < limits.SPREAD_BYTES
    ):
        # With a known row count and a single partition, Spark can group, sort and join a small
        # DataFrame without a shuffle.
        materialized = materialized.coalesce(1).limit(n_rows)
    _text_bounds[materialized] = n_bytes
    return _register_folder_cleanup(mark_materialized(materialized, n_rows), folder)


def write_scratch(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet, which allows pruning and gives the planner its true size."""
    spark = rows.sparkSession
    path = new_folder_path(spark, "table")
    observation = Observation()
    observed = rows.observe(observation, F.expr("count(1) AS n"))
    observed.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return _register_folder_cleanup(
        mark_materialized(
            spark.read.schema(rows.schema).parquet(path), observation.get["n"]
        ),
        path,
    )


def _register_folder_cleanup(materialized: DataFrame, new_folder: str) -> DataFrame:
    """Register a callback that deletes the folder just created for ``materialized``."""
    _cleanup_callbacks[materialized] = cleanup = partial(
        _delete_folder, materialized.sparkSession, new_folder
    )
    register_cleanup(cleanup)
    return materialized


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(own_folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_wide(rows: DataFrame, n_rows: int) -> DataFrame:
    """Materialize rows that are read a few columns at a time.

    Only large inputs are written as Parquet, since column pruning does not pay off for small ones.
    """
    is_large = n_rows > limits.rows_per_task(rows.sparkSession)
    return write_scratch(rows) if is_large else materialize(rows)


def subset(rows: DataFrame, condition: str) -> DataFrame:
    """Materialize and filter ``rows``. The unfiltered row count is the result's upper bound."""
    materialized = materialize(rows)
    filtered = mark_materialized(
        materialized.filter(condition), _row_bounds[materialized]
    )
    if materialized in _text_bounds:
        _text_bounds[filtered] = _text_bounds[materialized]
    return filtered


def mark_materialized(rows: DataFrame, row_bound: int) -> DataFrame:
    """Record that ``rows`` reads directly from materialized data, with at most ``row_bound`` rows."""
    _row_bounds[rows] = row_bound
    return rows


def get_known_row_bound(rows: DataFrame) -> int | None:
    """Return the row count bound of this DataFrame instance, or None if it is not materialized."""
    return _row_bounds.get(rows)


def get_row_bound(rows: DataFrame) -> int:
    """Return the row count, or an upper bound for a ``subset``. Runs a count if not materialized."""
    return _row_bounds[rows] if rows in _row_bounds else rows.count()


def get_text_bytes_bound(rows: DataFrame, *columns: str) -> int:
    """Return an upper bound on the bytes in the string ``columns``. Runs a job if none is known."""
    if rows in _text_bounds:
        return _text_bounds[rows]
    return sum(
        filter(
            None, rows.select([F.sum(F.octet_length(name)) for name in columns]).first()
        )
    )
