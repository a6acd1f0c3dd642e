"""A hierarchical index for Hamming search over 64-bit fingerprints (Tang et al., 2015).

Fingerprints that are adjacent in Gray code order share most of their leading bits. The bits common to
a run of them are factored into a parent node, recursively, up to one root per shard. A search compares
each bit only at the node that stores it, accumulates the Hamming distance as it descends, and prunes a
subtree as soon as the maximum distance is exceeded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickloom.llm.batches import concat_ranges

FANOUT = 4

# Comparisons per vectorized batch. Depth-first traversal keeps only a few batches in memory.
_BATCH_SIZE = 65_536


class _TreeLevel(NamedTuple):
    """The nodes at one depth. The children of parent node ``n`` span ``bounds[n]`` to ``bounds[n + 1]``."""

    bounds: np.ndarray
    first_leaf: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index with one tree per shard. ``fingerprints`` are stored in leaf order."""

    def __init__(self, fingerprints: np.ndarray, shards: np.ndarray):
        order = np.lexsort((gray_rank(fingerprints), shards))
        self.fingerprints = fingerprints[order]
        roots, self._root = np.unique(shards[order], return_inverse=True)
        self._levels: list[_TreeLevel] = []

        tree_ids = self._root
        first_leaf = np.arange(len(order))
        set_in_all = set_in_any = self.fingerprints
        while len(tree_ids) > len(roots):
            index_in_tree = np.arange(len(tree_ids)) - np.searchsorted(
                tree_ids, tree_ids
            )
            starts = np.flatnonzero(index_in_tree % FANOUT == 0)
            bounds = np.append(starts, len(tree_ids))
            pattern = set_in_all
            common_mask = ~(set_in_all ^ set_in_any)
            set_in_all = np.bitwise_and.reduceat(set_in_all, starts)
            set_in_any = np.bitwise_or.reduceat(set_in_any, starts)
            parent_diff_mask = np.repeat(set_in_all ^ set_in_any, np.diff(bounds))
            self._levels.insert(
                0,
                _TreeLevel(bounds, first_leaf, common_mask & parent_diff_mask, pattern),
            )
            tree_ids = tree_ids[starts]
            first_leaf = first_leaf[starts]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (later, earlier) leaf indices in the same shard that are within ``max_distance`` bits."""
        stack = []

        def push_batches(depth: int, active: np.ndarray, *columns: np.ndarray) -> None:
            for start in range(0, len(active), _BATCH_SIZE):
                stack.append(
                    (
                        depth,
                        *(
                            column[active[start : start + _BATCH_SIZE]]
                            for column in columns
                        ),
                    )
                )

        leaves = np.arange(len(self.fingerprints))
        non_first_leaves = np.flatnonzero(self._root[1:] == self._root[:-1]) + 1
        push_batches(
            0, non_first_leaves, leaves, self._root, np.zeros(len(leaves), np.uint8)
        )
        while stack:
            depth, probes, nodes, distances = stack.pop()
            if depth == len(self._levels):
                yield probes, nodes
                continue
            level = self._levels[depth]
            child_counts = level.bounds[nodes + 1] - level.bounds[nodes]
            probes = np.repeat(probes, child_counts)
            nodes = concat_ranges(level.bounds[nodes], child_counts)
            diff_bits = (self.fingerprints[probes] ^ level.pattern[nodes]) & level.mask[
                nodes
            ]
            distances = np.repeat(distances, child_counts) + np.bitwise_count(diff_bits)
            active = np.flatnonzero(
                (distances <= max_distance) & (level.first_leaf[nodes] < probes)
            )
            push_batches(depth + 1, active, probes, nodes, distances)

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one fingerprint pair per leaf, with the same connected components as ``close_pairs``."""
        leaves = np.arange(len(self.fingerprints))
        parents = leaves.copy()
        for left, right in self.close_pairs(max_distance):
            while len(left):
                left = _find_roots(parents, left)
                right = _find_roots(parents, right)
                is_disjoint = left != right
                left = left[is_disjoint]
                right = right[is_disjoint]
                np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        roots = _find_roots(parents, leaves)
        is_non_root = roots != leaves
        return self.fingerprints[is_non_root], self.fingerprints[roots[is_non_root]]


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, compressing paths in ``parents`` in place."""
    while not np.array_equal(grandparents := parents[parents[nodes]], nodes):
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes
