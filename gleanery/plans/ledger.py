"""Maintain an index of a store's existing keys, so a batch's cost depends only on its own rows.

Each batch commits its new keys and updated resume points, and records the next item index in the
commit metadata. Rows written to the tables in any other way, such as an imported catalog, are
indexed the next time the key index is opened.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame

from gleanery.operators.holdings import (
    KEYED_TABLES,
    ExistingKeys,
    extract_keys,
    get_latest_resume_points,
    to_resume_points,
)
from gleanery.scale import limits
from gleanery.scale.scratch import mark_materialized, get_row_bound
from gleanery.sources.compaction import compact_if_due
from gleanery.sources.inputs import BadInputError
from gleanery.sources.store import Store
from gleanery.tables import CATALOG, HARVEST_TABLES, RESUME_POINTS, TAKEN_KEYS, Table

_REQUIRED_COLUMNS = ("item_index", "source_id", "title", "listing_url", "item_url")


class Ledger:
    """A store's existing keys, updated on open. Raises if the catalog cannot be appended to."""

    def __init__(self, store: Store):
        self._store = store
        last_indexed_batch = store.fact("entered_batch", 0)
        unindexed_paths = {
            table: [
                folder.path
                for folder in store.parts(table)
                if folder.batch > last_indexed_batch
            ]
            for table in KEYED_TABLES
        }
        if new_tables := {
            table: store.read_parts(table, *unindexed_paths[table])
            for table in unindexed_paths
            if unindexed_paths[table]
        }:
            next_index = (
                self._checked_next_index() if CATALOG in new_tables else self.next_index
            )
            large_tables = {
                table: df for table, df in new_tables.items() if not limits.is_light(df)
            }
            index_tables = self._entries(
                new_tables,
                extract_keys(large_tables).count() if large_tables else 0,
                are_last=False,
            )
            self._commit({}, index_tables, next_index)

    @property
    def next_index(self) -> int:
        return self._store.fact("next_index", 1)

    @property
    def holdings(self) -> ExistingKeys:
        return ExistingKeys(self._store.read_buckets(TAKEN_KEYS), self.next_index)

    def resume_points(self) -> DataFrame:
        """Return each cataloged source's ``last_index`` and its page's ``start_offset``."""
        return get_latest_resume_points(self._store.read_versions(RESUME_POINTS))

    def commit(
        self,
        tables: Mapping[Table, DataFrame],
        publications_df: DataFrame | None,
        written_paths: Mapping[str, str] = MappingProxyType({}),
        n_keys: int = 0,
        label: str | None = None,
    ) -> None:
        """Commit a batch's ``tables`` and earlier ``written_paths`` with their index entries.

        ``publications_df`` holds the batch's materialized publications, numbered from the next
        index. Each adds up to four keys, and documents and rejects add up to ``n_keys`` more.
        """
        store = self._store
        n_added = 0 if publications_df is None else get_row_bound(publications_df)
        new_tables = {
            t: store.read_parts(t, written_paths[t.name])
            for t in KEYED_TABLES
            if t.name in written_paths
        }
        new_tables |= {
            t: publications_df if t is CATALOG else tables[t]
            for t in KEYED_TABLES
            if t in tables
        }
        index_tables = self._entries(new_tables, 4 * n_added + n_keys, are_last=True)
        self._commit(
            written_paths, {**tables, **index_tables}, self.next_index + n_added, label
        )
        compact_if_due(store, *HARVEST_TABLES)

    def _entries(
        self, new_tables: Mapping[Table, DataFrame], n_keys: int, are_last: bool
    ) -> dict[Table, DataFrame]:
        """Build the key and resume point entries for ``new_tables``.

        ``are_last`` means the new rows come last in the catalog. Otherwise their resume points are
        merged with the stored ones, keeping the latest per source.
        """
        store, index_tables = self._store, {}

        def coalesce_if_small(df: DataFrame) -> DataFrame:
            return df.coalesce(1) if n_keys <= limits.rows_per_task(store.spark) else df

        if new_tables:
            index_tables[TAKEN_KEYS] = mark_materialized(
                coalesce_if_small(extract_keys(new_tables)).distinct(), n_keys
            )
        if CATALOG in new_tables:
            resume_points_df = to_resume_points(new_tables[CATALOG])
            if not are_last:
                resume_points_df = resume_points_df.union(
                    store.read_versions(RESUME_POINTS).drop("_batch")
                )
            index_tables[RESUME_POINTS] = get_latest_resume_points(
                coalesce_if_small(resume_points_df)
            )
        return index_tables

    def _commit(
        self,
        written_paths: Mapping[str, str],
        tables: dict[Table, DataFrame],
        next_index: int,
        label: str | None = None,
    ) -> None:
        commit_metadata = dict(
            entered_batch=self._store.next_batch, next_index=next_index
        )
        self._store.publish(
            {**written_paths, **self._store.write_all(tables)},
            label,
            facts=commit_metadata,
        )

    def _checked_next_index(self) -> int:
        """Validate the catalog and return the next item index.

        Index gaps and duplicate publications are harmless. Null keys and duplicate indexes are not.
        """
        is_incomplete = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
        stats_df = self._store.read(CATALOG).selectExpr(
            f"count_if({is_incomplete})",
            "count(item_index) - count(DISTINCT item_index)",
            "coalesce(max(item_index), 0) + 1",
        )
        n_incomplete, n_duplicates, next_index = stats_df.first()
        if n_incomplete or n_duplicates:
            raise BadInputError(
                f"The catalog in {self._store.root} cannot be continued: {n_duplicates} rows repeat"
                f" an index, and {n_incomplete} lack one of {', '.join(_REQUIRED_COLUMNS)}."
            )
        return next_index
