"""Pivot-based partitioning for a range join on unit vectors.

A minimum cosine similarity is equivalent to a maximum distance, ``eps``. Two vectors within ``eps`` *match*.

Each vector's *home* cell belongs to its nearest pivot: the pivot's *core* if the vector is within ``eps / 2`` of
it, otherwise its *shell*. Shells are numbered from 0 like their pivots, and cores from -1 downwards. For ``x``
with nearest pivot ``p``, the triangle inequality gives three rules:

- a match for ``x`` can be in the shell of ``q`` only if ``d(x, q) <= d(x, p) + 2 * eps``;
- it can be in the core of ``q`` only if ``d(x, q) <= 1.5 * eps``;
- any two vectors in the same core match, so they need not be compared.

A vector probes only cells numbered lower than its home cell, so each pair is compared once. Once all vectors are
assigned, each cell has a *radius* ``r`` around its pivot ``q``, and two more rules resolve most probes of a
compact cell:

- no member of the cell matches ``x`` if ``d(x, q) - r > eps``;
- every member matches ``x`` if ``d(x, q) + r <= eps``.
"""

from math import sqrt
from typing import NamedTuple

import numpy as np

# Upper bound on the error of a distance computed from a rounded cosine.
_ROUNDING_TOLERANCE = 1e-6
_MAX_BLOCK_ELEMENTS = 2**20

# Two candidates within this fraction of eps indicate a large, dense cluster.
_TIGHT_RATIO = 1 / 8


def distance_threshold_bounds(threshold: float) -> tuple[float, float]:
    """Return lower and upper bounds on ``eps``, allowing for rounding error in a sum or difference of two distances."""
    eps = sqrt(2 - 2 * threshold)
    return eps - 2 * _ROUNDING_TOLERANCE, eps + 2 * _ROUNDING_TOLERANCE


class CellAssignment(NamedTuple):
    """Each vector's home cell and each probe's vector index (``visitors``) and cell (``visited``), with pivot distances."""

    homes: np.ndarray
    visitors: np.ndarray
    visited: np.ndarray
    home_distances: np.ndarray
    visit_distances: np.ndarray


class Pivots:
    """Pivots selected from candidate unit vectors, and the cells they define."""

    def __init__(self, candidates: np.ndarray, threshold: float):
        self._reach = sqrt(2 - 2 * threshold)
        # Several pivots in one cluster of near duplicates would split its core. Keep the most central one,
        # plus one for each much denser cluster next to that core.
        distances = np.sqrt(np.maximum(2 - 2 * candidates @ candidates.T, 0))
        is_dense = (distances <= self._reach * _TIGHT_RATIO).sum(
            axis=1, keepdims=True
        ) > 1
        is_close = distances <= np.where(is_dense, self._reach / 2, self._reach)
        selected: list[int] = []
        for candidate in np.argsort(
            -(distances <= self._reach).sum(axis=1), kind="stable"
        ):
            if not is_close[candidate, selected].any():
                selected.append(candidate)
        self._points = candidates[selected]

    def place(self, unit_vectors: np.ndarray) -> CellAssignment:
        distances = np.sqrt(np.maximum(2 - 2 * unit_vectors @ self._points.T, 0))
        nearest = distances.argmin(axis=1)
        min_distances = distances.min(axis=1, keepdims=True)
        home_cells = np.where(
            min_distances[:, 0] <= self._reach / 2 - _ROUNDING_TOLERANCE,
            -1 - nearest,
            nearest,
        )
        shells = np.arange(len(self._points))
        cells = np.concatenate([shells, -1 - shells])
        may_match = np.hstack(
            [
                distances <= min_distances + 2 * self._reach + _ROUNDING_TOLERANCE,
                distances <= 1.5 * self._reach + _ROUNDING_TOLERANCE,
            ]
        )
        vector_idx, cell_idx = np.nonzero(may_match & (cells < home_cells[:, None]))
        return CellAssignment(
            home_cells,
            vector_idx,
            cells[cell_idx],
            min_distances[:, 0],
            distances[vector_idx, cell_idx % len(shells)],
        )


def join_cell(
    unit_vectors: np.ndarray,
    copy_counts: np.ndarray,
    n_members: int,
    self_join: bool,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare the first ``n_members`` vectors with all later ones, and with each other if ``self_join`` is set.

    Returns, for each vector, the sum of ``copy_counts`` over its matches and the smallest index in its connected
    component. Cosines are computed one block at a time, so memory does not grow with the number of matches.
    """
    counts = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    block_size = _MAX_BLOCK_ELEMENTS // max(n_members, 1) + 1
    for start in range(0 if self_join else n_members, len(unit_vectors), block_size):
        block = unit_vectors[start : start + block_size]
        later, earlier = np.nonzero(
            block @ unit_vectors[: min(start + block_size, n_members)].T >= threshold
        )
        is_pair = earlier < later + start
        later = later[is_pair] + start
        earlier = earlier[is_pair]
        np.add.at(counts, later, copy_counts[earlier])
        np.add.at(counts, earlier, copy_counts[later])
        _union_groups(roots, later, earlier)
    return counts, roots


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of all given pairs in place, so each index points to the smallest index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
