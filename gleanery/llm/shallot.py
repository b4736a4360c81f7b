"""Exact nearest-centroid search for a block of vectors, using Shallot (Borgelt, IDA 2020).

Between iterations, each vector caches its nearest and second-nearest centroids, an upper bound on
the distance to the nearest, and a lower bound on the distance to all others. While the bounds do
not overlap, no distances are computed. Otherwise the search computes the distances to both cached
centroids and scans a ball around the closer one, visiting that centroid's neighbours in order of
increasing distance. The ball shrinks whenever a better second-nearest centroid is found.

Squared distances are compared as integers. Floats are used only for pruning and are always rounded
conservatively, so ties are broken exactly as in a brute-force search.
"""

from typing import NamedTuple

import numpy as np

# Safety margin, well above the relative error of a double-precision square root and sum.
_SLACK = 1e-12


class Bounds(NamedTuple):
    """Per-vector state cached between iterations: two nearest centroids and distance bounds."""

    nearest: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n_vectors: int, n_centroids: int) -> "Bounds":
        initial_ids = (
            np.full(n_vectors, min(centroid_id, n_centroids - 1), np.int32)
            for centroid_id in (0, 1)
        )
        return cls(*initial_ids, np.full(n_vectors, np.inf), np.zeros(n_vectors))


class Centroids:
    """Integer centroids, with their drift since ``before`` and neighbours sorted by distance."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        self.drift = _sqrt_upper_bound(
            squared_distances(points, points if before is None else before)
        )
        pairwise_dist = np.array(
            [_sqrt_lower_bound(squared_distances(points, point)) for point in points]
        )
        np.fill_diagonal(pairwise_dist, np.inf)
        self.neighbours = np.argsort(pairwise_dist, axis=1, kind="stable").astype(
            np.int32
        )
        self.gaps = np.take_along_axis(pairwise_dist, self.neighbours, axis=1)
        second_max_drift, max_drift = np.sort(np.append(self.drift, 0))[-2:]
        self.drift_of_others = np.where(
            self.drift == max_drift, second_max_drift, max_drift
        )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared Euclidean distances, computed in the arrays' integer dtype."""
    differences = points - others
    return (differences * differences).sum(axis=1)


def assign_points(points: np.ndarray, bounds: Bounds, centroids: Centroids) -> Bounds:
    """Update assignments and bounds after the centroids move. Ties go to the lowest centroid id."""
    nearest = bounds.nearest.copy()
    second = bounds.second.copy()
    upper = (bounds.upper + centroids.drift[nearest]) * (1 + _SLACK)
    lower = (bounds.lower - centroids.drift_of_others[nearest]) * (1 - _SLACK)
    prune_threshold = np.maximum(lower, centroids.gaps[nearest, 0] / 2)

    rows = np.flatnonzero(upper >= prune_threshold)
    nearest_sq_dist = squared_distances(points[rows], centroids.points[nearest[rows]])
    upper[rows] = _sqrt_upper_bound(nearest_sq_dist)
    needs_search = upper[rows] >= prune_threshold[rows]
    rows = rows[needs_search]
    updated = _search_nearest_two(
        points[rows],
        nearest[rows],
        nearest_sq_dist[needs_search],
        second[rows],
        centroids,
    )
    nearest[rows], second[rows], upper[rows], lower[rows] = updated
    return Bounds(nearest, second, upper, lower)


def _search_nearest_two(
    points: np.ndarray,
    first: np.ndarray,
    first_sq_dist: np.ndarray,
    second: np.ndarray,
    centroids: Centroids,
) -> Bounds:
    second_sq_dist = squared_distances(points, centroids.points[second])

    def sort_nearest_two(rows: np.ndarray) -> None:
        rows = rows[
            _is_nearer(
                second_sq_dist[rows], second[rows], first_sq_dist[rows], first[rows]
            )
        ]
        first[rows], second[rows] = second[rows], first[rows]
        first_sq_dist[rows], second_sq_dist[rows] = (
            second_sq_dist[rows],
            first_sq_dist[rows],
        )

    active_rows = np.arange(len(points))
    sort_nearest_two(active_rows)
    centre = first.copy()
    initial_second = second.copy()
    centre_dist = _sqrt_upper_bound(first_sq_dist)
    for rank in range(len(centroids.points) - 1):
        radius = centre_dist[active_rows] + _sqrt_upper_bound(
            second_sq_dist[active_rows]
        )
        active_rows = active_rows[centroids.gaps[centre[active_rows], rank] <= radius]
        if not len(active_rows):
            break
        rows = active_rows[
            centroids.neighbours[centre[active_rows], rank]
            != initial_second[active_rows]
        ]
        candidate = centroids.neighbours[centre[rows], rank]
        candidate_sq_dist = squared_distances(points[rows], centroids.points[candidate])
        is_better = _is_nearer(
            candidate_sq_dist, candidate, second_sq_dist[rows], second[rows]
        )
        rows = rows[is_better]
        second[rows], second_sq_dist[rows] = (
            candidate[is_better],
            candidate_sq_dist[is_better],
        )
        sort_nearest_two(rows)
    return Bounds(
        first,
        second,
        _sqrt_upper_bound(first_sq_dist),
        _sqrt_lower_bound(second_sq_dist),
    )


def _is_nearer(
    distance: np.ndarray,
    centroid_id: np.ndarray,
    other_distance: np.ndarray,
    other_centroid_id: np.ndarray,
) -> np.ndarray:
    return (distance < other_distance) | (distance == other_distance) & (
        centroid_id < other_centroid_id
    )


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float)) * (1 + _SLACK)


def _sqrt_lower_bound(squares: np.ndarray) -> np.ndarray:
    return np.sqrt(squares.astype(float)) * (1 - _SLACK)
