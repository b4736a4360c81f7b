"""Skew-aware joins, and a prefilter that keeps most of a large table out of a shuffle.

One title, one sign-in page or one licence file can account for a third of a crawl. Adaptive
execution cannot split such a key when the other side is an aggregate, which is the usual case
here, so these joins count the keys first and salt the few that need it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.scale import limits
from gleanery.scale.scratch import get_known_row_bound, materialize, get_row_bound

# A key outside the 1024 most frequent holds under 0.1% of the rows, so lookups leave it unsalted.
MAX_HOT_KEYS = 1024
MAX_SALT_BUCKETS = 10_000
_TILES_PER_TASK = 256

Key = str | Sequence[str]
HotKeys = dict[int, int]


def key_columns(key: Key) -> list[str]:
    """Normalize a single-column or composite key to a list of column names."""
    return [key] if isinstance(key, str) else list(key)


def find_hot_keys(df: DataFrame, *keys: Key, per_task: int | None = None) -> HotKeys:
    """Map the hash of each key value with more than ``per_task`` rows to its salt bucket count.

    A single pass covers all ``keys``, and the result can be reused for any subset of ``df``.
    """
    per_task = per_task or limits.rows_per_task(df.sparkSession)
    row_bound = get_known_row_bound(df)
    if row_bound is not None and row_bound <= per_task:
        return {}
    hashes = F.array(*[F.xxhash64(*key_columns(key)) for key in keys])
    counts = df.select(F.explode(hashes).alias("hash")).groupBy("hash").count()
    top_keys = (
        counts.filter(f"count > {per_task}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {
        key_hash: min(math.ceil(n / per_task), MAX_SALT_BUCKETS)
        for key_hash, n in top_keys.collect()
    }


def is_hot(key: Key, hot: HotKeys) -> Column:
    """Return a predicate that matches rows whose key hash is in ``hot``."""
    # A SQL string reaches the JVM in a single call, whereas a list would take one call per value.
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    return F.expr(
        f"xxhash64({', '.join(key_columns(key))}) IN ({hashes})" if hot else "false"
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    how: str = "left",
    hot: HotKeys | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one or a few rows per key, salting hot keys.

    Rows with a hot key are spread over salt buckets, and the matching lookup rows are replicated
    to each bucket. Without hot keys this is a plain join. Spark chooses the partition count unless
    ``n_partitions`` is given.
    """
    columns = key_columns(key)
    if hot is None:
        hot = find_hot_keys(df, columns)

    def repartition_and_join(
        left: DataFrame, right: DataFrame, on: list[str]
    ) -> DataFrame:
        if n_partitions:
            left = left.repartition(n_partitions, *on)
            right = right.repartition(n_partitions, *on)
        return left.join(right, on, how)

    if not hot:
        return repartition_and_join(df, colocate_if_small(df, lookup_df), columns)
    _require_same_types(df.select(columns), lookup_df.select(columns))
    salted = df.withColumn("_slice", _row_salt(df, columns, hot))
    replicated = lookup_df.withColumn("_slice", _explode_salts(columns, hot))
    return repartition_and_join(salted, replicated, [*columns, "_slice"]).drop("_slice")


def colocate_if_small(materialized_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Prepare ``lookup_df`` for a single-task join with ``materialized_df`` if both are tiny."""
    bound = get_known_row_bound(materialized_df)
    is_small = bound is not None and bound < limits.few_rows(
        materialized_df.sparkSession
    )
    return (
        lookup_df.coalesce(1).hint("merge")
        if is_small and limits.is_light(lookup_df)
        else lookup_df
    )


def tiled_join(left: DataFrame, right: DataFrame, key: Key) -> DataFrame:
    """Run a many-to-many inner join that tolerates skew on both sides.

    A key whose matches exceed the per-task limit is split into tiles of about that size, which are
    distributed across the cluster like separate keys. All other keys use a regular join.
    """
    return _join_in_tiles(left, right, key_columns(key), left.columns, right.columns)


def generate_pairs_by_key(
    df: DataFrame, key: Key, member_col: str, output_cols: tuple[str, str]
) -> DataFrame:
    """Return each unordered pair of distinct members per key in ``output_cols``, smaller first.

    All other columns must be constant within a key. Pairs for hot keys are generated in tiles, and
    only one of each two symmetric tiles is computed.
    """
    columns = key_columns(key)
    right = df.select(*columns, F.col(member_col).alias("_other"))
    pairs = _join_in_tiles(
        df, right, columns, [member_col], ["_other"], f"{member_col} < _other"
    )
    sorted_pair = F.least(member_col, "_other"), F.greatest(member_col, "_other")
    return pairs.withColumns(dict(zip(output_cols, sorted_pair))).drop(
        member_col, "_other"
    )


def _join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    left_salt_cols: list[str],
    right_salt_cols: list[str],
    pair_filter: str | None = None,
) -> DataFrame:
    """Run a tiled join. ``pair_filter`` marks a self-join and keeps one of each symmetric pair."""
    spark = left.sparkSession
    per_task = limits.rows_per_task(spark)

    def merge_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.hint("merge").join(right_df, key).filter(pair_filter or "true")

    bounds = get_known_row_bound(left), get_known_row_bound(right)
    if None not in bounds and math.prod(bounds) <= per_task:
        return merge_join(left, right)
    grids = materialize(_compute_tile_grids(left, right, key, per_task))
    if not get_row_bound(grids):
        return merge_join(left, right)

    n_tiles = grids.selectExpr("sum(_n_rows * _n_columns)").first()[0]
    n_tasks = max(limits.task_count(spark), n_tiles // _TILES_PER_TASK)
    tile_key = [*key, "_row", "_column"]

    def tile_hot_rows(
        df: DataFrame, salt_cols: list[str], salt_axis: str, copy_axis: str
    ) -> list[DataFrame]:
        hot, cold = split_by_key_filter(df, f"struct({', '.join(key)})", grids)
        tiles = (
            salted_join(hot, grids, key)
            .fillna(1, ["_n_rows", "_n_columns"])
            .withColumn(salt_axis, F.pmod(F.hash(*salt_cols), F.col(f"_n{salt_axis}s")))
            .withColumn(copy_axis, F.expr(f"explode(sequence(0, _n{copy_axis}s - 1))"))
            .filter("_row <= _column" if pair_filter else "true")
        )
        return [
            tiles.drop("_n_rows", "_n_columns").repartition(n_tasks, *tile_key),
            cold,
        ]

    left_tiles, left_cold = tile_hot_rows(left, left_salt_cols, "_row", "_column")
    right_tiles, right_cold = tile_hot_rows(right, right_salt_cols, "_column", "_row")
    tiled = left_tiles.hint("merge").join(right_tiles, tile_key)
    tiled = tiled.filter(f"_row < _column OR {pair_filter or 'true'}").drop(
        "_row", "_column"
    )
    return merge_join(left_cold, right_cold).unionByName(tiled)


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, key: list[str], per_task: int
) -> DataFrame:
    """Return the tile grid dimensions for each key with more than ``per_task`` matches."""
    tile_side = math.isqrt(per_task)
    counts = left.groupBy(key).agg(F.count("*").alias("_left"))
    counts = counts.join(right.groupBy(key).agg(F.count("*").alias("_right")), key)
    return counts.filter(f"double(_left) * _right > {per_task}").selectExpr(
        *key,
        f"ceil(_left / {tile_side}) AS _n_rows",
        f"ceil(_right / {tile_side}) AS _n_columns",
    )


def prefilter_by_keys(
    df: DataFrame, key: str, keys_df: DataFrame, filter_key: str | None = None
) -> DataFrame:
    """Drop rows that cannot match ``keys_df`` from a large ``df``. An exact join must follow."""
    if not limits.is_light(df):
        return split_by_key_filter(df, key, keys_df, filter_key)[0]
    _require_same_types(df.selectExpr(key), keys_df.selectExpr(filter_key or key))
    return df


def split_by_key_filter(
    df: DataFrame, key: str, keys_df: DataFrame, filter_key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into rows that may match ``keys_df`` and rows that cannot.

    A small key set is broadcast as hashes. Above the broadcast limit, the keys are packed into a
    bitmap of that fixed size, which allows more false positives. If there are enough keys to
    saturate the bitmap, every row is treated as a possible match.
    """
    limit = limits.max_broadcast_rows(df.sparkSession)
    n_keys = get_row_bound(keys_df)
    if n_keys > 64 * limit:
        return df, df.limit(0)
    _require_same_types(df.selectExpr(key), keys_df.selectExpr(filter_key or key))
    hashes = keys_df.selectExpr(f"xxhash64({filter_key or key}) AS _hash")
    key_hash = F.expr(f"xxhash64({key})")
    if n_keys <= limit:
        filter_df = hashes
        may_match = key_hash == hashes["_hash"]
    else:
        word, bit = _bitmap_position(F.col("_hash"), limit)
        filter_df = hashes.groupBy(word.alias("_word")).agg(
            F.bit_or(bit).alias("_bits")
        )
        word, bit = _bitmap_position(key_hash, limit)
        may_match = (word == filter_df["_word"]) & (
            bit.bitwiseAND(filter_df["_bits"]) != 0
        )
    filter_df = F.broadcast(filter_df)
    return df.join(filter_df, may_match, "left_semi"), df.join(
        filter_df, may_match, "left_anti"
    )


def _require_same_types(left_keys: DataFrame, right_keys: DataFrame) -> None:
    """Reject mismatched key types: equal numbers would hash differently and fail to match."""
    if [dtype for _, dtype in left_keys.dtypes] != [
        dtype for _, dtype in right_keys.dtypes
    ]:
        raise TypeError(
            f"Keys must have the same types: {left_keys.dtypes} and {right_keys.dtypes}"
        )


def _bitmap_position(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return F.shiftrightunsigned(key_hash, 6) % n_words, bit


def _salt_count(columns: list[str], hot: HotKeys) -> Column:
    entries = ", ".join(
        f"{key_hash}L, {n_buckets}" for key_hash, n_buckets in hot.items()
    )
    return F.expr(f"CAST(map({entries}) AS map<bigint, int>)")[F.xxhash64(*columns)]


def _row_salt(df: DataFrame, columns: list[str], hot: HotKeys) -> Column:
    """Derive the salt from the row's values alone, so that task retries are deterministic."""
    salt = F.pmod(F.hash(*df.columns), _salt_count(columns, hot))
    return F.when(is_hot(columns, hot), salt).otherwise(0)


def _explode_salts(columns: list[str], hot: HotKeys) -> Column:
    max_salt = F.when(is_hot(columns, hot), _salt_count(columns, hot) - 1).otherwise(0)
    return F.explode(F.sequence(F.lit(0), max_salt))
