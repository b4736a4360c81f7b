"""First rows, row numbers, running totals and run IDs, without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.scale import limits
from gleanery.scale.joins import Key, key_columns
from gleanery.scale.scratch import mark_materialized, materialize, get_row_bound


def first_per_key(rows: DataFrame, key: Key, order: Sequence[str]) -> DataFrame:
    """Return the first row per key by the SQL expressions in ``order``, aggregating map-side."""
    columns = key_columns(key)
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in columns)
    first_row = F.expr(
        f"min_by(struct({value_cols}), struct({', '.join(order)})) AS _first"
    )
    return rows.groupBy(*columns).agg(first_row).selectExpr(*columns, "_first.*")


def numbered(
    rows: DataFrame, order: Sequence[str], name: str, start: int | Column = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as column ``name``. ``order`` must be unique.

    Rows are range-partitioned on the full sort key, so one large source spans many partitions.
    Each partition numbers its own rows, and only the counts are collected to compute offsets.
    """
    sorted_df = materialize(
        rows.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    )
    if (total := get_row_bound(sorted_df)) < limits.few_rows(rows.sparkSession):
        coalesced = (
            sorted_df.coalesce(1).sortWithinPartitions("_place").drop("_part", "_place")
        )
        row_index = F.monotonically_increasing_id()
        return mark_materialized(coalesced.withColumn(name, row_index + start), total)
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, min_id, n_rows in partition_stats:
        offsets[partition_id] = total - min_id
        total += n_rows
    row_index = F.expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return mark_materialized(
        sorted_df.withColumn(name, row_index + start).drop("_part", "_place"), total
    )


def with_running_total(
    rows: DataFrame, order: Sequence[str], value_expr: str, name: str
) -> DataFrame:
    """Add column ``name`` with the sum of the integer ``value_expr`` over all preceding rows.

    As in ``numbered``, ``order`` must be unique. Each range partition sums its own rows and then
    adds an offset.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_part", F.spark_partition_id())
    )
    sums = dict(sorted_df.groupBy("_part").agg(F.expr(f"sum({value_expr})")).collect())
    offsets = accumulate(
        (sums.get(i, 0) for i in range(max(sums, default=0))), initial=0
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_part]")
    window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sum = F.coalesce(F.sum(F.expr(value_expr)).over(window), F.lit(0))
    return sorted_df.withColumn(name, offset + local_sum).drop("_part")


def with_run_ids(rows: DataFrame, key: Key, position_col: str) -> DataFrame:
    """Add a ``run`` ID for consecutive ``position_col`` values within a key (gaps and islands)."""
    ranked = numbered(rows, [*key_columns(key), position_col], "_rank")
    return ranked.withColumn("run", F.expr(f"{position_col} - _rank")).drop("_rank")
