"""Shuffle small fixed-width records in batches to avoid Spark's per-row overhead.

Each task packs a bucket's records into a single row (a *parcel*) with one binary value per column.
Spark groups these rows by bucket, and the receiving task unpacks them into NumPy arrays.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gleanery.llm.blocks import byte_view, split_bytes, find_runs


class RecordLayout:
    """A fixed-width record schema, given as the name and NumPy dtype of each column."""

    def __init__(self, **dtypes: str):
        self._kinds = {name: np.dtype(dtype) for name, dtype in dtypes.items()}
        self.schema = ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)])

    def pack(self, bucket: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Pack records into one row per bucket, preserving order so runs of equal values compress."""
        order = np.argsort(
            bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
        )
        starts, _ = find_runs(bucket[order])
        offsets = np.append(starts, len(order))
        packed_columns = {
            name: split_bytes(
                columns[name][order].astype(dtype.base).ravel(),
                offsets * dtype.itemsize,
            )
            for name, dtype in self._kinds.items()
        }
        return pa.table(
            {"bucket": bucket[order[starts]].astype(np.int64), **packed_columns}
        )

    def unpack(self, packed: pa.Table) -> dict[str, np.ndarray]:
        """Unpack rows produced by ``pack`` into one NumPy array per column."""
        return {
            name: np.frombuffer(byte_view(packed[name])[0], dtype.base).reshape(
                -1, *dtype.shape
            )
            for name, dtype in self._kinds.items()
        }

    def deliver(
        self, packed_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Group by bucket and call ``func`` with each bucket's columns as keyword arguments.

        ``func`` must return a table matching ``schema``.
        """
        return packed_df.groupBy("bucket").applyInArrow(
            lambda bucket: func(**self.unpack(bucket)), schema
        )
