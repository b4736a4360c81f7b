"""k-means over embeddings, in integer arithmetic so results do not depend on summation order.

Each iteration is one pass over the vectors, which are never shuffled. Tasks assign clusters with
the search in ``shallot`` and write the vectors and their updated bounds to shared scratch storage,
which allows recovery from executor loss. Only each task's per-cluster partial sums are aggregated
to compute the next centroids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gleanery.llm.blocks import byte_view, split_bytes, find_runs
from gleanery.llm.frames import save
from gleanery.llm.shallot import Bounds, Centroids, assign_points, squared_distances
from gleanery.scale.scratch import release

# Larger components are treated as infinite, because squaring them risks overflowing a double.
_MAX_COMPONENT = 1e150
_INT64_MAX = 2**63 - 1
# Each row holds either a vector or one 32-bit limb of a task's partial sums for a cluster.
# The last element of `sums` is the vector count.
_STATE_SCHEMA = """
    vec_id long, point binary, nearest int, second int, upper double, lower double, distance long,
    shift int, sums array<long>
"""
_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class KMeans:
    """Parameters for fitting ``k`` clusters to ``dimensions``-long vectors in ``rounds`` updates.

    Each component x is quantized to floor(``scale`` * x). The initial centroids are the vectors
    with the lowest SHA-256 of ``<seed>:<vec_id>``, in hash order.
    """

    k: int = 8
    dimensions: int = 64
    rounds: int = 10
    scale: int = 1024
    seed: int = 3


class Clustering(NamedTuple):
    """Each vector's ``vec_id``, ``cluster`` and squared ``distance``, and the final centroids."""

    members: DataFrame
    centroids: list[list[int]]


class _IntegerDtypes:
    """The narrowest dtypes for exact storage and arithmetic on components up to ``max_abs``."""

    def __init__(self, max_abs: float, dimensions: int):
        self._dimensions = dimensions
        self._stored = np.int16 if max_abs < 2**15 - 1 else np.float64
        self._fit_long = dimensions * (2 * int(max_abs) + 2) ** 2 <= _INT64_MAX

    def exact(self, quantized: np.ndarray) -> np.ndarray:
        points = quantized.reshape(-1, self._dimensions)
        return (
            points.astype(np.int64)
            if self._fit_long
            else np.frompyfunc(int, 1, 1)(points)
        )

    def pack(self, points: np.ndarray) -> pa.Array:
        stored = points.astype(self._stored)
        return split_bytes(
            stored.ravel(), np.arange(len(points) + 1) * stored.strides[0]
        )

    def unpack(self, packed: pa.Array) -> np.ndarray:
        return self.exact(np.frombuffer(byte_view(packed)[0], self._stored))


def cluster_vectors(vectors: DataFrame, params: KMeans = KMeans()) -> Clustering:
    """Cluster a DataFrame of ``vec_id`` and ``embedding``. Other columns are ignored.

    Vectors with the wrong length or a null or non-finite component are dropped. Duplicates and rows
    with a null id are kept, but null ids rank last for centroid initialization. Ties between
    nearest centroids go to the lowest index. Each centroid is updated to the floored mean of its
    vectors, or left unchanged if its cluster is empty. With fewer than ``k`` vectors, there are as
    many clusters as vectors. Distances that overflow a long are compared exactly but reported as
    null.
    """
    if min(params.k, params.dimensions, params.scale) < 1 or params.rounds < 0:
        raise ValueError(f"Not a usable setting: {params}")
    state = _filter_valid_vectors(vectors, params)
    max_abs = state.agg(F.max("largest")).first()[0]
    if max_abs is None:
        return Clustering(
            vectors.sparkSession.createDataFrame([], _ASSIGNMENTS_SCHEMA), []
        )
    dtypes = _IntegerDtypes(max_abs, params.dimensions)
    centroids = Centroids(
        dtypes.exact(np.floor(_init_centroids(state, params) * params.scale))
    )

    state = state.drop("largest")
    rounds_left = params.rounds
    while True:
        prev_state = state
        state = save(
            _assign_clusters(state, centroids, dtypes, params, not rounds_left)
        )
        if "point" in prev_state.columns:
            release(prev_state)
        if not rounds_left:
            break
        centroids = Centroids(
            _compute_centroids(state, centroids.points), before=centroids.points
        )
        # Stop early on convergence: once no centroid moves, further iterations change nothing.
        rounds_left = rounds_left - 1 if centroids.drift.any() else 0
    assignments = state.where("shift IS NULL").selectExpr(
        "vec_id", "nearest AS cluster", "distance"
    )
    return Clustering(assignments, centroids.points.tolist())


def _filter_valid_vectors(vectors: DataFrame, params: KMeans) -> DataFrame:
    """Drop vectors with the wrong length or with null, non-finite or oversized components.

    Spark orders NaN above all numbers, so the magnitude check also rejects NaN.
    """
    with_max_abs = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"greatest(double(array_max(embedding)), -double(array_min(embedding))) * {params.scale}"
        " AS largest",
    )
    return with_max_abs.where(
        f"size(embedding) = {params.dimensions} AND largest <= {_MAX_COMPONENT}"
        " AND NOT exists(embedding, x -> x IS NULL)"
    )


def _init_centroids(valid_vectors: DataFrame, params: KMeans) -> np.ndarray:
    sort_key = F.expr(f"sha2('{params.seed}:' || vec_id, 256) AS draw")
    ranked = valid_vectors.select(sort_key, "embedding").orderBy(
        F.asc_nulls_last("draw"), "embedding"
    )
    return np.array([row.embedding for row in ranked.take(params.k)], float)


def _assign_clusters(
    state: DataFrame,
    centroids: Centroids,
    dtypes: _IntegerDtypes,
    params: KMeans,
    is_final: bool,
) -> DataFrame:
    """Run one assignment step and return the new state. The first step reads the valid input."""
    state_type = StructType.fromDDL(_STATE_SCHEMA)
    arrow_schema = to_arrow_schema(state_type)

    def build_batch(n_rows: int, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
        }
        return pa.RecordBatch.from_pydict(null_columns | columns, arrow_schema)

    def decode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, Bounds]:
        if "point" in batch.column_names:
            bounds = Bounds(*(batch[name].to_numpy() for name in Bounds._fields))
            return dtypes.unpack(batch["point"]), batch["point"], bounds
        components = batch["embedding"].flatten().to_numpy().astype(float)
        points = dtypes.exact(np.floor(components * params.scale))
        return (
            points,
            dtypes.pack(points),
            Bounds.unknown(len(points), len(centroids.points)),
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids.points), params.dimensions + 1), object)
        for batch in filter(len, batches):
            points, packed, bounds = decode_batch(batch)
            bounds = assign_points(points, bounds, centroids)
            if is_final:
                distance = squared_distances(points, centroids.points[bounds.nearest])
                output_columns = dict(
                    nearest=bounds.nearest, distance=_to_int64_or_null(distance)
                )
            else:
                _accumulate_cluster_sums(totals, points, bounds.nearest)
                output_columns = dict(bounds._asdict(), point=packed)
            yield build_batch(len(points), vec_id=batch["vec_id"], **output_columns)
        for shift, limb in _split_into_32_bit_limbs(totals):
            n = len(limb)
            yield build_batch(
                n, nearest=np.arange(n), shift=np.full(n, shift), sums=limb.tolist()
            )

    if "point" in state.columns:
        state = state.where("shift IS NULL").select("vec_id", "point", *Bounds._fields)
    return state.mapInArrow(assign_partition, state_type)


def _to_int64_or_null(values: np.ndarray) -> pa.Array:
    in_range = values <= _INT64_MAX
    return pa.array(np.where(in_range, values, 0).astype(np.int64), mask=~in_range)


def _accumulate_cluster_sums(
    totals: np.ndarray, points: np.ndarray, cluster_ids: np.ndarray
) -> None:
    order = np.argsort(cluster_ids, kind="stable")
    starts, counts = find_runs(cluster_ids[order])
    sums = np.column_stack([np.add.reduceat(points[order], starts), counts])
    totals[cluster_ids[order[starts]]] += sums.astype(object)


def _split_into_32_bit_limbs(totals: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Split arbitrary-precision integers into signed 32-bit limbs, yielding ``(shift, limb)``.

    Spark can sum the limbs across billions of tasks without overflowing a long.
    """
    shift = 0
    while (totals != 0).any():
        limb = (totals + 2**31) % 2**32 - 2**31
        yield shift, limb
        totals = (totals - limb) // 2**32
        shift = shift + 32


def _compute_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute the next centroids, collecting only a few values per component to the driver."""
    limbs = state.where("shift IS NOT NULL").select(
        "nearest", "shift", F.posexplode("sums")
    )
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    for cluster, shift, pos, limb in (
        limbs.groupBy("nearest", "shift", "pos").sum("col").collect()
    ):
        totals[cluster, pos] += limb << shift
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        centroids.dtype
    )
