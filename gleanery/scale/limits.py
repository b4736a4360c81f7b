"""Size thresholds for choosing execution strategies. They affect query plans, never results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.gleanery.rowsPerTask"
BROADCAST_ROWS = "spark.gleanery.broadcastRows"
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
SPREAD_BYTES = 32 << 20
PYTHON_BATCH_BYTES = 1 << 20
# The maximum is Spark's bucket limit; the minimum avoids writing tiny files.
_MAX_BUCKETS, _MIN_BUCKET_ROWS = 100_000, 100


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows a task should process for one key or one sequential step."""
    return int(spark.conf.get(ROWS_PER_TASK, "200000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows, of up to 16 bytes each, that a job may broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS, "2000000"))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a step that costs far more than its input size suggests."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return max(cores, min(shuffle_partitions, 4 * cores))


def bucket_count(spark: SparkSession, n_rows: int, weight: int = 1) -> int:
    """Return the number of task-sized buckets, counting each row as ``weight`` typical rows."""
    rows_per_bucket = max(rows_per_task(spark) // weight, _MIN_BUCKET_ROWS)
    return min(max(-(-n_rows // rows_per_bucket), 1), _MAX_BUCKETS)


def task_count_for_rows(spark: SparkSession, n_rows: int, weight: int = 1) -> int:
    """Return a partition count that caps task size and uses all cores unless the input is small.

    Adaptive execution never exceeds the session's shuffle partition count, so its tasks grow with
    the input.
    """
    min_tasks = min(
        spark.sparkContext.defaultParallelism, bucket_count(spark, n_rows, 20 * weight)
    )
    return max(min_tasks, bucket_count(spark, n_rows, weight))


def few_rows(spark: SparkSession) -> int:
    """Return the row count below which a single task is faster than scheduling several."""
    return rows_per_task(spark) // 20


def is_light(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate is below that of ``few_rows`` rows (about 1 MB)."""
    estimated_bytes = int(
        str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())
    )
    return estimated_bytes < 100 * few_rows(rows.sparkSession)


@contextmanager
def small_python_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches sent to Python at ``PYTHON_BATCH_BYTES`` plus one row.

    Spark's default batches reach 64 MB, and a worker ends up holding several times that in memory.
    """
    previous_setting = spark.conf.get(ARROW_BATCH)
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(ARROW_BATCH, min(current_limit, PYTHON_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH, previous_setting)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few megabytes that has fewer input splits than there are cores.

    Any other scan is returned unchanged.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    sql_conf = spark._jsparkSession.sessionState().conf()
    min_split_bytes = min(
        sql_conf.filesMaxPartitionBytes(), sql_conf.filesOpenCostInBytes()
    )
    is_small = 0 < scanned_bytes(df) < min(cores * min_split_bytes, SPREAD_BYTES)
    return df.repartition(cores) if is_small and len(df.inputFiles()) < cores else df


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the files that the query plan reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if node.nodeName() == "LogicalRelation")
    return sum(scan.relation().sizeInBytes() for scan in scans)
