"""Return rows holding whole pages or files to Spark in size-bounded batches to cap task memory."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

MAX_BATCH_BYTES = 16 << 20


def iter_bounded_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield ``rows`` as Arrow batches, flushing each at an estimated ``MAX_BATCH_BYTES``."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += sum(map(_estimate_bytes, row.values()))
        if n_bytes >= MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _estimate_bytes(value: object) -> int:
    if isinstance(value, list):
        return sum(map(len, value)) + 8 * len(value)
    return len(value) + 8 if isinstance(value, (str, bytes)) else 8
