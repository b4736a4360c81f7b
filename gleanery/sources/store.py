"""A directory of Parquet tables with atomic, multi-table batch commits.

A harvest writes several tables, and a failure between writes must not leave catalog rows without
their documents. Each batch is therefore written to new subfolders and becomes visible only when its
commit file appears under ``_commits``. That file lists all active subfolders, so readers need only
the latest commit. Files are never overwritten or deleted::

    <root>/_commits/00000001.json
    <root>/catalog_rows/00000001-<attempt>/part-*.parquet
    <root>/stored_assets/00000001-<attempt>/part-*.parquet
"""

import copy
import json
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.scale import limits
from gleanery.scale.buckets import (
    BucketedTable,
    BucketedScan,
    read_buckets,
    write_buckets,
)
from gleanery.scale.joins import salted_join
from gleanery.scale.scratch import get_row_bound, write_scratch
from gleanery.sources.inputs import BadInputError, empty, read_table
from gleanery.sources.paths import Location
from gleanery.tables import LONG, Table


class DataFolder(NamedTuple):
    """A store subfolder or adopted external folder, and the latest ``batch`` it contains."""

    path: str
    batch: int

    @property
    def is_adopted(self) -> bool:
        return ":" in self.path

    @property
    def n_buckets(self) -> int:
        suffix_match = re.search(r"-([0-9]+)-buckets$", self.path)
        return int(suffix_match[1]) if suffix_match and not self.is_adopted else 1


class ConcurrentCommitError(RuntimeError):
    """The batch was not published because another job committed after the store was read."""


class Store:
    """A snapshot of the tables under ``root`` as of the last commit this instance read or wrote.

    A missing directory is treated as an empty store. Supports one writer and any number of readers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._state: dict = {"batch": 0, "labels": {}, "tables": {}, "facts": {}}
        self._opened: dict[DataFolder, BucketedScan] = {}
        self.refresh()

    def refresh(self) -> None:
        """Pick up commits from other jobs, locating the latest one by exponential search."""
        latest, step = self._state["batch"], 1
        while self._marker(latest + step).exists():
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._marker(latest + step).exists()
        if latest > self._state["batch"]:
            self._state = json.loads(self._marker(latest).read_text())

    @property
    def next_batch(self) -> int:
        return self._state["batch"] + 1

    def has(self, label: str) -> bool:
        """Return whether a batch was committed under ``label``, so a replay can skip it."""
        prefix, number = _split_label(label)
        return any(
            start <= number <= end
            for start, end in self._state["labels"].get(prefix, [])
        )

    def fact(self, name: str, default: int) -> int:
        """Return an integer from the commit metadata, or ``default`` if it is not set."""
        return self._state["facts"].get(name, default)

    def parts(self, table: Table) -> list[DataFolder]:
        return [
            DataFolder(*entry) for entry in self._state["tables"].get(table.name, [])
        ]

    def folders(self, table: Table) -> list[str]:
        """Return the full paths of the Parquet folders that make up ``table``."""
        return [self._path(folder.path) for folder in self.parts(table)]

    def size_of(self, folder: DataFolder) -> int:
        return Location(self.spark, self._path(folder.path)).n_bytes()

    def read(self, table: Table, *columns: str | Column) -> DataFrame:
        """Read ``table``. For a keyed table, return only the rows from each key's latest batch.

        ``columns`` must include the key. They are projected at scan time, so payloads needed only
        for their size stay out of the join that drops superseded rows.
        """
        df = self.read_versions(table)
        if columns:
            df = df.select(*columns, *(["_batch"] if table.key else []))
        if table.key and len(self.parts(table)) > 1:
            df = get_latest_versions(df, table)
        return df.drop("_batch") if table.key else df

    def read_if_any(self, table: Table) -> DataFrame | None:
        """Read an optional table, or return ``None`` if it has no data folders."""
        return self.read(table) if self.parts(table) else None

    def read_versions(self, table: Table) -> DataFrame:
        """Scan ``table`` as stored. Keyed tables include superseded rows and ``_batch``."""
        paths = [folder.path for folder in self.parts(table)]
        df = self.read_parts(table.versioned, *paths)
        return df.coalesce(1) if paths and limits.is_light(df) else df

    def read_buckets(self, table: Table) -> BucketedTable:
        """Like ``read_versions``, but for key lookups in a bucketed table."""
        (key, _), versioned_table, folders = (
            table.buckets,
            table.versioned,
            self.parts(table),
        )
        for folder in folders:
            if folder.n_buckets > 1 and folder not in self._opened:
                layout = versioned_table.schema, key, folder.n_buckets
                self._opened[folder] = read_buckets(
                    self.spark, self._uri(folder.path), *layout
                )
        scans = [self._opened[folder] for folder in folders if folder.n_buckets > 1]
        unbucketed_paths = [folder.path for folder in folders if folder.n_buckets == 1]
        if unbucketed_paths or not scans:
            scans.append(
                BucketedScan(self.read_parts(versioned_table, *unbucketed_paths))
            )
        return BucketedTable(key, scans)

    def read_parts(self, table: Table, *folders: str) -> DataFrame:
        """Read the given subfolders of ``table``, whether or not they are published."""
        if not folders:
            return empty(self.spark, table)
        return self.spark.read.schema(table.schema).parquet(*map(self._path, folders))

    def commit(self, tables: dict[Table, DataFrame], label: str | None = None) -> None:
        """Atomically write to several tables, upserting into keyed ones and appending to the rest.

        Does nothing if ``label`` has already been committed.
        """
        if not (label and self.has(label)):
            self.publish(self.write_all(tables), label)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``. Its previous folders stay on disk, unreferenced."""
        self.publish(self.write_all({table: df}), replaced=self.parts(table))

    def adopt(self, paths: dict[Table, str]) -> None:
        """Register existing Parquet files as new tables without moving or modifying them."""
        for table, path in paths.items():
            if table.key or self.folders(table):
                raise BadInputError(
                    f"Only a new table without a key can be adopted, not {table.name}."
                )
            read_table(self.spark, path, table)
        if paths:
            folders = {
                t.name: Location(self.spark, path).qualified()
                for t, path in paths.items()
            }
            self.publish(folders)

    def write(self, table: Table, df: DataFrame) -> str:
        """Write ``df`` to a new subfolder, which is invisible to readers until published."""
        folder, (key, weight) = self._new_folder(table), table.buckets or (None, 0)
        n_buckets = (
            limits.bucket_count(self.spark, get_row_bound(df), weight) if key else 1
        )
        if table.key and "_batch" not in df.columns:
            df = df.withColumn("_batch", F.lit(self.next_batch).cast(LONG))
        df = df.to(table.versioned.schema)
        if n_buckets > 1:
            folder += f"-{n_buckets}-buckets"
            write_buckets(df, self._uri(folder), key, n_buckets, table.order)
        else:
            df.write.parquet(self._path(folder))
        return folder

    def write_all(self, tables: dict[Table, DataFrame]) -> dict[str, str]:
        """Write several tables concurrently and return their subfolders by table name."""
        with ThreadPoolExecutor(max(len(tables), 1)) as pool:
            futures = {
                table.name: pool.submit(
                    inheritable_thread_target(self.spark)(self.write), table, df
                )
                for table, df in tables.items()
            }
        return {name: future.result() for name, future in futures.items()}

    def write_split(self, df: DataFrame, *tables: Table) -> dict[str, str]:
        """Like ``write_all``, but partition by ``table`` so that ``df`` is evaluated only once."""
        folder = self._new_folder(tables[0])
        with _allow_concurrent_writers(df.sparkSession, len(tables)):
            df.write.partitionBy("table").parquet(self._path(folder))
        written = set(Location(self.spark, self._path(folder)).names(of_folders=True))
        return {
            t.name: f"{folder}/table={t.name}"
            for t in tables
            if f"table={t.name}" in written
        }

    def publish(
        self,
        folders: Mapping[str, str],
        label: str | None = None,
        *,
        replaced: Collection[DataFolder] = (),
        batch: int | None = None,
        facts: Mapping[str, int] | None = None,
    ) -> None:
        """Commit the next batch, making ``folders`` visible and hiding the ``replaced`` ones.

        If the folders only rewrite existing rows, pass the latest ``batch`` of those rows.
        """
        state = copy.deepcopy(self._state) | {"batch": self.next_batch}
        state["facts"] |= facts or {}
        for name, entries in state["tables"].items():
            state["tables"][name] = [
                entry for entry in entries if DataFolder(*entry) not in replaced
            ]
        for name, folder in folders.items():
            state["tables"].setdefault(name, []).append(
                [folder, batch or self.next_batch]
            )
        if label:
            prefix, number = _split_label(label)
            ranges = state["labels"].setdefault(prefix, [])
            start = (
                ranges.pop()[0] if ranges and ranges[-1][1] == number - 1 else number
            )
            ranges.append([start, number])
        if not self._marker(self.next_batch).publish_text(json.dumps(state)):
            raise ConcurrentCommitError(
                f"Batch {self.next_batch} of {self.root} is already taken."
            )
        self._state = state

    def _new_folder(self, table: Table) -> str:
        return f"{table.name}/{self.next_batch:08d}-{uuid.uuid4().hex[:12]}"

    def _path(self, folder: str) -> str:
        return folder if DataFolder(folder, 0).is_adopted else f"{self.root}/{folder}"

    def _uri(self, folder: str) -> str:
        """Return a qualified URI, as Spark's catalog resolves relative paths in its warehouse."""
        return Location(self.spark, self._path(folder)).qualified()

    def _marker(self, batch: int) -> Location:
        return Location(self.spark, f"{self.root}/_commits/{batch:08d}.json")


def get_latest_versions(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows from the latest ``_batch`` for each key of a keyed table."""
    batch_ranges = df.groupBy(*table.key).agg(
        F.min("_batch").alias("_first"), F.max("_batch").alias("_latest")
    )
    # Writing the table gives Spark its size, so the join avoids a shuffle when it is small.
    updated_keys = write_scratch(batch_ranges.filter("_first < _latest").drop("_first"))
    latest_df = salted_join(df, updated_keys, table.key).filter(
        "_latest IS NULL OR _batch = _latest"
    )
    return latest_df.select(df.columns)


@contextmanager
def _allow_concurrent_writers(spark: SparkSession, n_files: int) -> Iterator[None]:
    """Let each task write ``n_files`` files concurrently, avoiding a sort by output file."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(conf_key, max(int(original_value), n_files + 1))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _split_label(label: str) -> tuple[str, int]:
    """Split a label into prefix and number, so consecutive labels can be stored as one range."""
    prefix, number = re.fullmatch(r"(.*?)(0|[1-9][0-9]*)?", label, re.DOTALL).groups()
    return prefix, int(number or -1)
