"""Tables hash-bucketed by a string or numeric key for selective lookups.

Each bucket is one sorted Parquet file of bounded size with a Bloom filter on the key. Small key
sets are pushed down to the scan: Spark prunes buckets, and Parquet skips the row groups without
those keys. The amount read then depends on the number of keys rather than the table size. Larger
key sets are broadcast as hashes, and the largest are shuffled to match the table's bucketing. The
table itself is never shuffled.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.scale import limits
from gleanery.scale.joins import split_by_key_filter
from gleanery.scale.scratch import materialize, get_row_bound, new_scratch_folder

# Limits on the values collected to the driver to build a pushdown predicate.
MAX_PUSHED_KEYS = 5000
MAX_PUSHED_PREFIXES = 200
MAX_PUSHED_BYTES = 2048
_ROW_GROUP_BYTES, _BYTES_PER_ROW = 8 << 20, 100


class BucketedScan(NamedTuple):
    """A scan and its bucket count, which is 1 for an unbucketed table."""

    rows: DataFrame
    n_buckets: int = 1

    def can_host(self, other_df: DataFrame) -> bool:
        """Return whether materialized ``other_df``, split by bucket, fits the per-task row limit."""
        max_rows = self.n_buckets * limits.rows_per_task(other_df.sparkSession)
        return self.n_buckets > 1 and get_row_bound(other_df) <= max_rows


class BucketedTable(NamedTuple):
    """A table of one or more ``parts``, each bucketed by ``key`` with a count suited to its size."""

    key: str
    parts: Sequence[BucketedScan]

    @classmethod
    def plain(cls, df: DataFrame, key: str) -> Self:
        """Wrap an unbucketed DataFrame. Lookups require a full scan of its keys."""
        return cls(key, [BucketedScan(df)])

    @classmethod
    def saved(cls, df: DataFrame, key: str, n_buckets: int) -> Self:
        """Write ``df`` as a bucketed intermediate table. Each key should have few rows."""
        spark = df.sparkSession
        path = new_scratch_folder(df.sparkSession, "buckets")
        write_buckets(df, path, key, n_buckets)
        return cls(
            key, [read_buckets(spark, path, df.schema.toNullable(), key, n_buckets)]
        )

    @property
    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, (part.rows for part in self.parts))

    @property
    def lacks_buckets(self) -> bool:
        """Whether the table is unbucketed but large enough for bucketing to speed up lookups."""
        return all(part.n_buckets == 1 for part in self.parts) and _is_worth_filtering(
            self.parts
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a filter or projection to each part."""
        return self._replace(
            parts=[
                BucketedScan(transform(df), n_buckets) for df, n_buckets in self.parts
            ]
        )

    def pruned(
        self, lookup_df: DataFrame, column: str, prefix: str | None = None
    ) -> Self:
        """Return the table with a pushdown filter on the keys of the materialized ``lookup_df``.

        If there are too many keys, try filtering on the values of the SQL expression ``prefix``.
        """
        if not _is_worth_filtering([part for part in self.parts if part.n_buckets > 1]):
            return self
        condition = None
        if get_row_bound(lookup_df) <= MAX_PUSHED_KEYS:
            if (
                keys := _collect_key_literals(lookup_df, column, MAX_PUSHED_KEYS)
            ) is not None:
                condition = f"{self.key} IN ({', '.join(keys)})" if keys else "false"
        elif prefix and (
            prefixes := _collect_key_literals(lookup_df, prefix, MAX_PUSHED_PREFIXES)
        ):
            condition = " OR ".join(
                f"startswith({self.key}, {literal})" for literal in prefixes
            )
        return self.map(lambda df: df.filter(condition)) if condition else self

    def near(
        self, lookup_df: DataFrame, column: str, prefix: str | None = None
    ) -> DataFrame:
        """Return the rows whose key may match the SQL expression ``column`` in ``lookup_df``.

        The result can include false positives. The table is not shuffled.
        """
        lookup_df = materialize(lookup_df)
        exceeds_broadcast_limit = get_row_bound(lookup_df) > limits.max_broadcast_rows(
            lookup_df.sparkSession
        )

        def filter_part(part: BucketedScan) -> DataFrame:
            if not (exceeds_broadcast_limit and part.can_host(lookup_df)):
                return split_by_key_filter(part.rows, self.key, lookup_df, column)[0]
            keys = lookup_df.selectExpr(f"{column} AS {self.key}").distinct()
            return part.rows.join(keys.hint("shuffle_hash"), self.key)

        parts = self.pruned(lookup_df, column, prefix).parts
        return reduce(DataFrame.unionByName, map(filter_part, parts))


def write_buckets(
    df: DataFrame, path: str, key: str, n_buckets: int, sort_cols: Sequence[str] = ()
) -> None:
    """Write a new directory with one file per bucket, sorted by ``sort_cols`` (default: ``key``)."""
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{key}": 10,
        # Each row group's Bloom filter is probed with all pushed keys, not just its bucket's.
        f"parquet.bloom.filter.fpp#{key}": 0.05 / MAX_PUSHED_KEYS,
    }
    writer = (
        df.repartition(n_buckets, key)
        .write.bucketBy(n_buckets, key)
        .sortBy(*sort_cols or [key])
    )
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=path, **options)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, n_buckets: int
) -> BucketedScan:
    """Read a directory written by ``write_buckets``."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return BucketedScan(spark.table(name), n_buckets)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark keeps bucketing metadata only in its catalog. Dropping an external table leaves its files.
    """
    name = f"gleanery_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _is_worth_filtering(parts: Sequence[BucketedScan]) -> bool:
    """Return False if the parts fit in one task, where scanning is faster than building a filter."""
    n_rows = sum(limits.scanned_bytes(part.rows) for part in parts) // _BYTES_PER_ROW
    return bool(parts) and n_rows >= limits.rows_per_task(parts[0].rows.sparkSession)


def _collect_key_literals(
    df: DataFrame, key_expr: str, max_values: int
) -> list[str] | None:
    """Return a SQL literal for each distinct non-null value of ``key_expr``.

    Return None if there are more than ``max_values`` or any value exceeds ``MAX_PUSHED_BYTES``.
    """
    values = df.selectExpr(
        f"{key_expr} AS value", f"string({key_expr}) AS text"
    ).dropna()
    encoded = values.selectExpr(
        f"if(octet_length(text) > {MAX_PUSHED_BYTES}, NULL, hex(text))"
    )
    hex_values = [row[0] for row in encoded.distinct().take(max_values + 1)]
    if len(hex_values) > max_values or None in hex_values:
        return None
    data_type = dict(values.dtypes)["value"]
    return [f"cast(string(X'{hex_value}') AS {data_type})" for hex_value in hex_values]
