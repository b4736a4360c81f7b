"""DataFrame helpers shared by the operators. They shuffle ids and digests rather than texts."""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery.llm.blocks import BLOCK_BYTES, iter_text_blocks
from gleanery.scale import limits
from gleanery.scale.joins import (
    HotKeys,
    Key,
    salted_join,
    prefilter_by_keys,
    split_by_key_filter,
    tiled_join,
)
from gleanery.scale.scratch import get_row_bound, write_scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def save(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch storage and clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return write_scratch(compact_partitions(df))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small result to avoid writing many small files when AQE coalescing is off.

    The result is still computed at full parallelism. Each file costs storage requests or, on a
    mounted disk, several executor subprocesses.
    """
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    aqe_coalesce_enabled = all(
        spark.conf.get(name) == "true" for name in _AQE_COALESCE_KEYS
    )
    if aqe_coalesce_enabled or n_partitions <= limits.task_count(spark):
        return df
    is_small = limits.scanned_bytes(df) < n_partitions * BLOCK_BYTES
    return df.repartition(spark.sparkContext.defaultParallelism) if is_small else df


def valid_utf8_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def deduplicate_by_key(df: DataFrame, *columns: str, key: str = "doc_id") -> DataFrame:
    """Return one row of ``key`` and ``columns`` per non-null key, keeping the row that sorts first.

    Only rows with duplicate keys are shuffled.
    """
    df = df.select(F.col(key).cast("long").alias(key), *columns).where(
        f"{key} IS NOT NULL"
    )
    duplicate_keys = save(df.groupBy(key).count().where("count > 1").select(key))
    if not get_row_bound(duplicate_keys):
        return df
    candidates, unique_rows = split_by_key_filter(df, key, duplicate_keys)
    sort_columns = [
        f"`{name}`" for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    min_row = F.min_by(F.struct(*columns), F.struct(*sort_columns)).alias("least")
    return unique_rows.unionByName(
        candidates.groupBy(key).agg(min_row).select(key, "least.*")
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical text by SHA-256 digest.

    Returns each ``doc_id`` with its ``n_bytes``, the lowest id in its group (``original``) and the
    group size (``n_copies``).
    """
    text = F.coalesce("text", F.lit(""))
    digests = save(
        docs.select(
            "doc_id",
            F.octet_length(text).cast("long").alias("n_bytes"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n_copies")
    )
    joined = broadcast_or_skew_join(
        digests, save(groups.where("n_copies > 1")), "digest", "left"
    )
    return save(
        joined.selectExpr(
            "doc_id",
            "n_bytes",
            "coalesce(original, doc_id) AS original",
            "coalesce(n_copies, 1) AS n_copies",
        )
    )


def join_docs_by_id(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join ``docs`` to a materialized table that holds a subset of their ids."""
    return prefilter_by_keys(docs, "doc_id", lookup).join(lookup, "doc_id")


def exclude_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded`` (an anti join)."""
    excluded = save(excluded.select("doc_id"))
    candidates, unmatched = split_by_key_filter(docs, "bigint(doc_id)", excluded)
    return unmatched.unionByName(candidates.join(excluded, "doc_id", "left_anti"))


def left_join_annotations(
    df: DataFrame, annotations: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left join to a sparse, materialized table whose columns replace any with the same name."""
    df = df.drop(*(name for name in annotations.columns if name != key))
    candidates, unmatched = split_by_key_filter(df, f"bigint({key})", annotations)
    return unmatched.unionByName(
        candidates.join(annotations, key, "left"), allowMissingColumns=True
    )


def broadcast_or_skew_join(
    df: DataFrame,
    table: DataFrame,
    key: Key,
    how: str = "inner",
    *,
    repeats: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join to a materialized table, broadcasting it if small and splitting hot keys otherwise.

    Set ``repeats`` if ``table`` may have many rows per key; only inner joins are then supported.
    Pass the ``hot`` keys of ``df``, if known, to skip the pass that counts them.
    """
    if _is_broadcastable(table):
        return df.join(
            F.broadcast(table), key if isinstance(key, str) else list(key), how
        )
    return (
        tiled_join(df, table, key) if repeats else salted_join(df, table, key, how, hot)
    )


def _is_broadcastable(table: DataFrame) -> bool:
    max_rows = limits.max_broadcast_rows(table.sparkSession)
    if get_row_bound(table) > max_rows:
        return False
    n_bytes = table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (n_bytes or 0) <= 16 * max_rows


def annotate(
    docs: DataFrame, compute: Callable[..., dict], schema: str, *extra_columns: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to blocks of text in an Arrow UDF.

    ``compute`` receives the texts and ``extra_columns``, and returns a dict keyed by column name.
    All other columns stay in the JVM.
    """
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), ["text", *map(str, range(1, len(columns)))]
        )
        results = [
            pa.RecordBatch.from_pydict(
                compute(*block.columns), arrow_schema
            ).to_struct_array()
            for block in iter_text_blocks([batch])
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    result = F.arrow_udf(annotate_batch, result_type)(valid_utf8_text(), *extra_columns)
    return docs.withColumns({name: result[name] for name in result_type.names})
