"""Track the titles, URLs, stems, paths, indexes and resume points of earlier harvests.

This is the only prior state that a save needs. It is derived from a harvest's tables as one narrow
key table, plus one resume point per source.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions import text, urls
from gleanery.scale import limits
from gleanery.scale.buckets import BucketedTable
from gleanery.scale.joins import colocate_if_small
from gleanery.tables import CATALOG, DOCUMENTS, RECORD_TEXTS, REJECTS, Table

REJECT_KEY = f"to_json(struct({', '.join(REJECTS.columns)}))"
KEYED_TABLES = (CATALOG, DOCUMENTS, RECORD_TEXTS, REJECTS)


class ExistingKeys(NamedTuple):
    """The ``kind`` and ``key`` of every existing entry, and the index of the next publication."""

    keys: BucketedTable
    next_index: int | Column

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Self:
        """Build directly from ``tables``, for one-off lookups. Each lookup scans a column."""
        start_index = next_index(tables[CATALOG]).scalar() if CATALOG in tables else 1
        return cls(BucketedTable.plain(extract_keys(tables), "key"), start_index)

    def including(self, kind: str, table: BucketedTable) -> Self:
        """Return a copy that also contains the keys of ``table``, tagged with ``kind``."""
        tagged = table.map(
            lambda df: df.selectExpr(f"'{kind}' AS kind", f"{table.key} AS key")
        )
        return self._replace(
            keys=BucketedTable("key", [*self.keys.parts, *tagged.parts])
        )

    def taken(
        self, kind: str, requested: DataFrame, key: str | None = None
    ) -> DataFrame:
        """Return the existing keys that match the SQL expression ``key`` over ``requested``.

        The result has one column, named after ``kind``, and may contain extra keys and duplicates.
        """
        keys = self.keys.map(lambda df: df.filter(f"kind = '{kind}'").select("key"))
        is_small = all(
            n_buckets == 1 and limits.is_light(df) for df, n_buckets in keys.parts
        )
        return colocate_if_small(
            requested,
            (keys.rows if is_small else keys.near(requested, key or kind)).toDF(kind),
        )


def extract_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Extract ``kind`` and ``key`` rows from whichever ``KEYED_TABLES`` are in ``tables``."""
    key_specs = {
        "title": (CATALOG, F.col("title")),
        "item_url": (CATALOG, F.col("item_url")),
        "stem": (CATALOG, text.stem(F.coalesce("identifier", "title"))),
        "document": (DOCUMENTS, F.col("path")),
        "record": (RECORD_TEXTS, F.col("path")),
        "reject": (REJECTS, F.expr(REJECT_KEY)),
    }
    keys = (
        tables[table].select(F.lit(kind).alias("kind"), key.alias("key"))
        for kind, (table, key) in key_specs.items()
        if table in tables
    )
    return reduce(DataFrame.union, keys)


def next_index(catalog: DataFrame) -> DataFrame:
    """Return one row with the maximum ``item_index`` plus one, or 1 for an empty catalog."""
    return catalog.selectExpr("coalesce(max(item_index), 0) + 1 AS next_index")


def to_resume_points(catalog: DataFrame) -> DataFrame:
    """Map each catalog row to a candidate resume point for its source."""
    offset = urls.listing_offset("listing_url").alias("start_offset")
    return catalog.select("source_id", F.col("item_index").alias("last_index"), offset)


def get_latest_resume_points(resume_points: DataFrame) -> DataFrame:
    """Return each source's highest-index resume point. Results can be unioned and re-aggregated."""
    return resume_points.groupBy("source_id").agg(
        F.max("last_index").alias("last_index"),
        F.max_by("start_offset", "last_index").alias("start_offset"),
    )
