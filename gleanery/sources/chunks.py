"""Store files of any size as chunks in rows of bounded size.

A capture or document row holds the first chunk of its file, which is usually the whole file. Any
*extra chunks* are stored in a companion table, numbered from 1.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery.scale import limits
from gleanery.scale.joins import split_by_key_filter
from gleanery.scale.scratch import materialize, get_row_bound
from gleanery.sources.batches import iter_bounded_batches
from gleanery.tables import LONG, STRING, make_struct_type

CHUNK_BYTES = 32 << 20
# Bytes of file content that count as one typical row when sizing partitions.
_BYTES_PER_ROW = 512


def split_into_chunks(
    body: bytes | Iterable[bytes], chunk_bytes: int
) -> Iterator[dict]:
    """Yield each ``chunk_no`` and ``content``, with the cumulative ``n_bytes`` and ``sha256``.

    An empty file yields one empty chunk.
    """
    digest, n_bytes = hashlib.sha256(), 0
    blocks = [body] if isinstance(body, bytes) else body
    for chunk_no, content in enumerate(_rechunk(blocks, max(chunk_bytes, 1))):
        digest.update(content)
        n_bytes += len(content)
        yield dict(
            chunk_no=chunk_no,
            content=content,
            n_bytes=n_bytes,
            sha256=digest.hexdigest(),
        )


def _rechunk(blocks: Iterable[bytes], chunk_bytes: int) -> Iterator[bytes]:
    buffer = bytearray()
    for block in blocks:
        buffer += block
        while len(buffer) > chunk_bytes:
            yield bytes(buffer[:chunk_bytes])
            del buffer[:chunk_bytes]
    yield bytes(buffer)


def with_file_totals(
    files: DataFrame, extra_chunks: DataFrame | None, key: str
) -> DataFrame:
    """Set ``n_bytes`` and ``sha256`` to whole-file values for files that have ``extra_chunks``."""
    if extra_chunks is None:
        return files
    totals = materialize(
        extra_chunks.groupBy(key).agg(F.expr("max(struct(n_bytes, sha256)) AS total"))
    )
    multi_chunk, single_chunk = split_by_key_filter(files, key, totals)
    stat_cols = {"n_bytes", "sha256"} & set(files.columns)
    updated = multi_chunk.join(totals, key, "left").withColumns(
        {name: F.coalesce(f"total.{name}", name) for name in stat_cols}
    )
    return single_chunk.unionByName(updated.drop("total"))


def order_chunks_by_file(
    files: DataFrame, extra_chunks: DataFrame | None, key: str
) -> DataFrame:
    """Return ``key`` and ``content`` of all chunks, contiguous and ordered per file.

    Each file's chunks share a partition. Single-chunk files skip the shuffle, and the rest are
    repartitioned according to their total size.
    """
    files = files.select(key, "content")
    if extra_chunks is None:
        return files
    # A file's first chunk is at least as long as any of its extra chunks.
    size_estimate = F.expr("sum(length(content)) + max(length(content)) AS n_bytes")
    sizes = materialize(extra_chunks.groupBy(key).agg(size_estimate))
    n_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    n_tasks = limits.task_count_for_rows(files.sparkSession, n_bytes // _BYTES_PER_ROW)
    multi_chunk, single_chunk = split_by_key_filter(files, key, sizes)
    chunks = multi_chunk.withColumn("chunk_no", F.lit(0)).unionByName(
        extra_chunks.select(key, "content", "chunk_no")
    )
    partitioned = chunks.repartition(min(n_tasks, get_row_bound(sizes) + 1), key)
    return single_chunk.unionByName(
        partitioned.sortWithinPartitions(key, "chunk_no").drop("chunk_no")
    )


def group_chunks_by_file(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.Buffer]]]:
    """Yield each file's key values and chunks from a partition of ``order_chunks_by_file``."""
    rows = (
        row
        for batch in batches
        for row in zip(zip(*(batch[key].to_pylist() for key in keys)), batch["content"])
    )
    for key_values, chunks in groupby(rows, key=lambda row: row[0]):
        yield key_values, (content.as_buffer() for _, content in chunks)


def compute_stored_file_stats(
    files: DataFrame, extra_chunks: DataFrame | None, key: str
) -> DataFrame:
    """Compute each file's ``n_chunks``, ``n_bytes`` and ``sha256`` by streaming its stored chunks."""
    stats_schema = make_struct_type(n_chunks=LONG, n_bytes=LONG, sha256=STRING)
    schema = StructType([files.schema[key], *stats_schema])

    def compute_file_stats(key_values: tuple, chunks: Iterator[pa.Buffer]) -> dict:
        digest, n_chunks, n_bytes = hashlib.sha256(), 0, 0
        for chunk in filter(len, chunks):
            digest.update(chunk)
            n_chunks = n_chunks + 1
            n_bytes = n_bytes + len(chunk)
        return {
            key: key_values[0],
            "n_chunks": n_chunks,
            "n_bytes": n_bytes,
            "sha256": digest.hexdigest(),
        }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            compute_file_stats(*file) for file in group_chunks_by_file(batches, key)
        )
        return iter_bounded_batches(rows, to_arrow_schema(schema))

    return order_chunks_by_file(files, extra_chunks, key).mapInArrow(
        process_partition, schema
    )
