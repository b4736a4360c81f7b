"""Build a Spark session tuned for these jobs. The jobs also run in any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Rows hold whole pages and documents, so use a smaller batch than Spark's default of 4096.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # A stream or a long harvest would otherwise keep every intermediate checkpoint on disk.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every batch runs the same few hundred generated classes; Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column costs more than planning a small batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    builder = SparkSession.builder.appName("gleanery")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()
