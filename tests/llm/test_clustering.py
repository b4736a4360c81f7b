"""Tests for Shallot k-means against a brute-force nearest-centroid search."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import shallot
from gleanery.llm.clustering import KMeans, cluster_vectors
from gleanery.llm.shallot import Bounds, Centroids, assign_points
from gleanery.scale.scratch import get_shared_folder
from tests.llm import plain
from tests.llm.corpus import table
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
SMALL_KMEANS = KMeans(k=5, dimensions=3, rounds=4)
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 4,
    [0.0, None, 0.0],
    [0.0, math.nan, 0.0],
    [-math.inf, 0.0, 0.0],
]


def assert_clusters_match_reference(spark, rows, model=SMALL_KMEANS):
    vectors_df = table(spark, VECTOR_SCHEMA, rows).selectExpr(
        "*", "'x' AS cluster", "'x' AS point"
    )
    assignments_df, centroids = cluster_vectors(vectors_df.repartition(3), model)
    expected = list(
        plain.embedding_clusters(rows, model.k, model.dimensions, model.rounds)
    )
    assert_rows_equal(assignments_df, expected)
    digests = [plain.sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert all(row["centroid_sha256"] == digests[row["cluster"]] for row in expected)


def test_handles_ties_duplicates_and_invalid_rows(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-3, 3) / 1024 for _ in range(3)]) for n in range(60)]
    rows += [(n, [-0.0004, 0.0, 0.001]) for n in range(60, 100)]
    rows += [
        *enumerate(INVALID_VECTORS, 100),
        *rows[:9],
        (None, [1.0, 2.0, 3.0]),
        (3, [0.0, 0.0, 0.0]),
    ]
    assert_clusters_match_reference(spark, rows)


@pytest.mark.parametrize("largest", [1e3, 1e30])
def test_large_components_are_summed_and_compared_exactly(spark, largest):
    rng = random.Random(2)
    rows = [
        (n, [rng.choice([largest, -largest, rng.random()]), 0.0, n]) for n in range(40)
    ]
    assert_clusters_match_reference(spark, rows, KMeans(k=2, dimensions=3, rounds=2))


@pytest.mark.parametrize("n_usable", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, n_usable):
    valid_vectors = [[float(n), 0.0, 0.0] for n in range(n_usable)]
    assert_clusters_match_reference(
        spark, list(enumerate(valid_vectors + INVALID_VECTORS))
    )


def test_only_final_checkpoint_remains_on_disk(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(folder.iterdir())
    cluster_vectors(
        table(spark, VECTOR_SCHEMA, [(n, [n * n, 0.0, 1.0]) for n in range(30)]),
        SMALL_KMEANS,
    )
    assert len(set(folder.iterdir()) - existing_paths) == 1


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 9),
    st.integers(1, 3),
    st.sampled_from([2, 6, 1000]),
)
def test_bounds_hold_under_arbitrary_centroid_updates(seed, k, dimensions, spread):
    rng = np.random.default_rng(seed)
    points = rng.integers(-spread, spread, (40, dimensions))
    centroids = Centroids(points[:k])
    bounds = Bounds.unknown(len(points), k)
    for _ in range(6):
        bounds = assign_points(points, bounds, centroids)
        distances = np.sqrt(((points[:, None] - centroids.points) ** 2).sum(axis=2))
        assert (bounds.nearest == distances.argmin(axis=1)).all()
        assert (bounds.upper >= distances.min(axis=1)).all()
        assert k == 1 or (bounds.lower <= np.sort(distances, axis=1)[:, 1]).all()
        shift = rng.integers(-1, 2, (k, dimensions)) * rng.choice(
            [0, 1, spread // 2], (k, 1)
        )
        centroids = Centroids(centroids.points + shift, before=centroids.points)


def test_ball_search_and_bounds_prune_most_distance_computations(monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.integers(-10_000, 10_000, (50, 2))
    points = centres[rng.integers(0, 50, 2000)] + rng.integers(-50, 50, (2000, 2))
    initial_centroids = Centroids(centres)
    shifted_centroids = Centroids(centres + 1, before=centres)
    distance_counts = []
    original_squared_distances = shallot.squared_distances
    monkeypatch.setattr(
        shallot,
        "squared_distances",
        lambda a, b: distance_counts.append(len(a)) or original_squared_distances(a, b),
    )
    bounds = assign_points(points, Bounds.unknown(2000, 50), initial_centroids)
    distance_counts.clear()
    assign_points(points, bounds, shifted_centroids)
    assert sum(distance_counts) < 0.1 * len(points)

    distance_counts.clear()
    swapped_bounds = Bounds(
        bounds.second, bounds.nearest, *Bounds.unknown(2000, 50)[2:]
    )
    assert (
        assign_points(points, swapped_bounds, initial_centroids).nearest
        == bounds.nearest
    ).all()
    assert sum(distance_counts) < 3 * len(points)
