"""Exact nearest-centroid search for integer vectors, using Ptolemy's inequality to prune most centroids.

For a vector ``x``, a centroid ``c`` and any two pivots ``p`` and ``q`` (Hetland, 2015)::

    d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|

The pivots are fixed, so each vector's pivot distances are computed once and reused in every iteration.
"""

from itertools import permutations

import numpy as np

# Components must stay below this magnitude so that their differences fit in 64 bits.
COMPONENT_LIMIT = 2**62

# Pivot distances are cached in single precision. Each bound is lowered by several times the possible rounding error.
_ROUNDING_TOLERANCE = 2.0**-21
_SIGNS = np.array([1 - _ROUNDING_TOLERANCE, -1 - _ROUNDING_TOLERANCE])


class PivotPairs:
    """All ordered pairs of a fixed set of pivots, given as the rows of ``points``."""

    def __init__(self, points: np.ndarray):
        self._points = points
        pivot_distances = self.distances(points).astype(np.float64)
        self._pairs = [
            (p, q, pivot_distances[p, q])
            for p, q in permutations(range(len(points)), 2)
            if pivot_distances[p, q]
        ]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distance from each vector to each pivot, in the single precision used for caching."""
        squares = np.column_stack(
            [
                squared_distances(vectors, pivot).astype(np.float64)
                for pivot in self._points
            ]
        )
        return np.sqrt(squares).astype(np.float32)

    def lower_bounds(
        self, vector_distances: np.ndarray, centroid_distances: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each squared vector-to-centroid distance, given their pivot :meth:`distances`."""
        x, c = (
            np.ascontiguousarray(cached.T, np.float64)
            for cached in (vector_distances, centroid_distances)
        )
        bounds, pair_bounds = np.zeros(
            (2, len(centroid_distances), len(vector_distances))
        )
        # Each ordering of a pair covers one sign of the difference, computed as a product of two thin matrices.
        for p, q, pivot_distance in self._pairs:
            np.matmul(
                c[[q, p]].T * (_SIGNS / pivot_distance), x[[p, q]], out=pair_bounds
            )
            np.maximum(bounds, pair_bounds, out=bounds)
        return np.square(bounds.T, order="C")


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each vector's nearest centroid, its squared distance, and the number of centroids evaluated.

    Centroids are evaluated in ascending order of their lower ``bounds``, until a bound exceeds the best distance
    so far. A centroid with an equal bound is still evaluated, so that ties are broken by the smaller index.
    """
    first, *others = np.argsort(bounds, axis=1, kind="stable").T
    nearest = first.copy()
    min_distances = squared_distances(vectors, centroids[first])
    n_evaluated = np.ones(len(vectors), np.int32)
    active_rows = np.arange(len(vectors))
    for candidates in others:
        active_rows = active_rows[
            bounds[active_rows, candidates[active_rows]]
            <= min_distances[active_rows].astype(np.float64)
        ]
        if not len(active_rows):
            break
        active_candidates = candidates[active_rows]
        distances = squared_distances(
            vectors[active_rows], centroids[active_candidates]
        )
        is_better = (distances < min_distances[active_rows]) | (
            distances == min_distances[active_rows]
        ) & (active_candidates < nearest[active_rows])
        nearest[active_rows[is_better]], min_distances[active_rows[is_better]] = (
            active_candidates[is_better],
            distances[is_better],
        )
        n_evaluated[active_rows] += 1
    return nearest, min_distances, n_evaluated


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return exact row-wise squared distances, falling back to Python integers if int64 could overflow."""
    differences = vectors - others
    if (
        int(max(differences.max(), -differences.min())) ** 2 * differences.shape[1]
        >= 2**63
    ):
        return np.square(differences.astype(object)).sum(axis=1)
    return np.einsum("ij,ij->i", differences, differences)
