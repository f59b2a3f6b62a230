"""Distance bounds that let k-means skip recomputing distances for most vectors.

Each vector has an upper bound on the distance to its assigned centroid and a lower bound on the
distance to all others. After a centroid update, the triangle inequality would reduce the lower
bound by the maximum drift. However, a distance only shrinks by the full drift when the centroid
moves directly towards the vector, so each cluster's bounding sphere gives a tighter bound. Based on
Ryšavý and Hamerly, "Geometric methods to accelerate k-means algorithms", SDM 2016.
"""

from typing import NamedTuple

import numpy as np

from starsift.llm.integer_vectors import widen_dtype

# Relative tolerance used to relax each bound, well above its floating-point rounding error.
_TOLERANCE = 1e-6


class Bounds(NamedTuple):
    """Per-vector `cluster` and distance bounds: `upper` to its centroid, `lower` to all others."""

    cluster: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n_vectors: int) -> "Bounds":
        return cls(
            np.zeros(n_vectors, np.int32),
            np.full(n_vectors, np.inf),
            np.zeros(n_vectors),
        )


class Move(NamedTuple):
    """Updated `centroids`, their `drift`, and each cluster's lower-bound decrease (`loss`)."""

    centroids: np.ndarray
    drift: np.ndarray
    loss: np.ndarray

    @classmethod
    def between(cls, old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> "Move":
        """Compute the update from the `old` centroids to the `new` ones.

        `radii` bound the distance from each cluster's vectors to its old centroid.
        """
        start, end = widen_dtype(old, new, squares=1)
        shifts = (end - start).astype(float)
        loss = np.zeros(len(old))
        for cluster in np.flatnonzero(shifts.any(axis=1)):
            decreases = max_distance_decrease(
                (start - start[cluster]).astype(float), radii, shifts[cluster]
            )
            decreases[cluster] = 0
            loss = np.maximum(loss, decreases)
        return cls(new, np.linalg.norm(shifts, axis=1) * (1 + _TOLERANCE), loss)


def max_distance_decrease(
    centres: np.ndarray, radii: np.ndarray, shift: np.ndarray
) -> np.ndarray:
    """Bound how much moving from the origin to `shift` reduces the distance to each sphere's points.

    Relative to the midpoint of the move, let `a` be a point's projection onto the direction of
    movement and `t` its angle to that direction. Its squared distance decreases by `2 * drift * a`.
    The sum of the old and new distances is at least the drift, and at least twice the distance from
    the midpoint. The distance therefore decreases by at most `2 * a` and at most `drift * cos(t)`.
    In the plane containing the move and a sphere's centre, `a` is maximized at the circle's furthest
    point along that direction, and `t` is minimized on its tangent.
    """
    drift = np.linalg.norm(shift)
    direction = shift / drift
    offsets = centres - shift / 2
    parallel = offsets @ direction
    perpendicular = np.linalg.norm(offsets - np.outer(parallel, direction), axis=1)
    distances = np.hypot(parallel, perpendicular)
    radii = radii + _TOLERANCE * (radii + distances + drift)
    half_angle = np.where(
        distances > radii, np.arcsin(radii / np.maximum(distances, radii)), np.pi
    )
    min_angle = np.maximum(np.arctan2(perpendicular, parallel) - half_angle, 0)
    return np.minimum(2 * (parallel + radii), drift * np.cos(min_angle)).clip(0) * (
        1 + _TOLERANCE
    )


def squared_distances(vectors: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the exact row-wise squared distances between `vectors` and `targets`."""
    vectors, targets = widen_dtype(vectors, targets, squares=vectors.shape[1])
    return _squared_norms(vectors - targets)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _sqrt_with_tolerance(sq_distances: np.ndarray, tolerance: float) -> np.ndarray:
    return np.sqrt(sq_distances.astype(float)) * (1 + tolerance)


def reassign(
    vectors: np.ndarray, prev_bounds: Bounds, move: Move
) -> tuple[Bounds, int]:
    """Return the updated bounds and the number of vectors compared against all centroids.

    Equal bounds are inconclusive, so ties always trigger a full scan and resolve to the lowest
    cluster index.
    """
    cluster = prev_bounds.cluster.copy()
    upper = prev_bounds.upper + move.drift[cluster]
    lower = prev_bounds.lower - move.loss[cluster]
    loose = np.flatnonzero(upper >= lower)
    upper[loose] = _sqrt_with_tolerance(
        squared_distances(vectors[loose], move.centroids[cluster[loose]]), _TOLERANCE
    )

    ambiguous = np.flatnonzero(upper >= lower)
    scanned, centroids = widen_dtype(
        vectors[ambiguous], move.centroids, squares=vectors.shape[1]
    )
    sq_distances = np.stack(
        [_squared_norms(scanned - centroid) for centroid in centroids], axis=1
    )
    nearest = np.arange(len(ambiguous)), sq_distances.argmin(axis=1)
    other_distances = _sqrt_with_tolerance(sq_distances, -_TOLERANCE)
    other_distances[nearest] = np.inf
    cluster[ambiguous] = nearest[1]
    upper[ambiguous], lower[ambiguous] = _sqrt_with_tolerance(
        sq_distances[nearest], _TOLERANCE
    ), other_distances.min(axis=1)
    return Bounds(cluster, upper, lower), len(ambiguous)
