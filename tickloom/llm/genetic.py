"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run on one island of an island model.

A packing is an array that maps each item to its bin. Genes are whole bins: crossover injects
well-filled bins from one parent into the other, removes the bins that held the same items, and
reinserts the displaced items using best fit.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

_UNASSIGNED = -1
_MAX_INJECTED_BINS = 4
_MUTATED_BINS = 3


class Island:
    """Evolves packings of items with positive ``lengths``. Results are deterministic for a given ``seed``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_bins = bin_count_lower_bound(self._lengths, capacity)

    def evolve(
        self, packings: Sequence[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve ``packings``, topped up with new ones, and return at most ``population_size``, best first.

        An empty population is seeded with best-fit decreasing, and the best packing is always retained
        (elitism). Stops early when a packing is provably optimal.
        """
        packings = packings or [self._founder(noise=0.0)]
        population = {self.cost(bins): bins for bins in packings}
        num_init_steps = max(population_size - len(population), 0)
        for step in range(num_init_steps + generations):
            ranked = sorted(population)
            if ranked[0][0] == self._fewest_bins:
                return [population[ranked[0]]]
            if step < num_init_steps:
                child = self._founder(noise=0.1)
            else:
                # Select the receiver by binary tournament and the donor uniformly at random.
                first, second, donor = self._random.integers(len(ranked), size=3)
                child = self.crossover(
                    population[ranked[min(first, second)]], population[ranked[donor]]
                )
            population[self.cost(child)] = child
            if len(population) > population_size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, bins: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, breaking ties in favor of uneven loads, which make the emptiest bin easier to remove."""
        loads = self._loads(bins)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject bins from ``donor`` into a copy of ``receiver``, and mutate it by repacking a few underfilled bins."""
        receiver_loads = self._loads(receiver)
        donor_loads = self._loads(donor)
        is_well_filled = donor_loads >= np.median(donor_loads)
        is_improved = is_well_filled[donor] & (
            donor_loads[donor] > receiver_loads[receiver]
        )
        is_injected = np.isin(
            donor,
            self._draw(
                donor[is_improved], self._random.integers(_MAX_INJECTED_BINS) + 1
            ),
        )
        mutated_bins = self._draw(
            np.flatnonzero(receiver_loads < self._capacity), _MUTATED_BINS
        )
        is_evicted = np.isin(
            receiver, [*receiver[is_injected], *mutated_bins, receiver_loads.argmin()]
        )
        child = np.where(
            is_injected,
            donor + len(receiver_loads),
            np.where(is_evicted, _UNASSIGNED, receiver),
        )
        displaced = self._swap_in(child)
        return self._best_fit(
            child, displaced[np.argsort(-self._lengths[displaced], kind="stable")]
        )

    def _founder(self, noise: float) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, with the sort order perturbed by ``noise``."""
        noisy_lengths = self._lengths * self._random.lognormal(
            0, noise, len(self._lengths)
        )
        return self._best_fit(
            np.full(len(noisy_lengths), _UNASSIGNED),
            np.argsort(-noisy_lengths, kind="stable"),
        )

    def _swap_in(self, bins: np.ndarray) -> np.ndarray:
        """Swap each unassigned item with the shorter item that gives the tightest fit. Return the unassigned items."""
        free_space = self._capacity - self._loads(bins)
        unassigned = np.flatnonzero(bins == _UNASSIGNED)
        movable = np.flatnonzero(bins != _UNASSIGNED)
        movable = movable[free_space[bins[movable]] > 0]
        for idx in self._random.permutation(len(unassigned)):
            item = unassigned[idx]
            gains = self._lengths[item] - self._lengths[movable]
            remaining = free_space[bins[movable]] - gains
            feasible = np.flatnonzero((gains > 0) & (remaining >= 0))
            if len(feasible):
                best = feasible[remaining[feasible].argmin()]
                evicted = movable[best]
                free_space[bins[evicted]] = remaining[best]
                bins[item], bins[evicted] = bins[evicted], _UNASSIGNED
                unassigned[idx], movable[best] = evicted, item
        return unassigned

    def _best_fit(self, bins: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items`` to the fullest bin it fits in, then renumber the bins consecutively."""
        loads = self._loads(bins)
        partial_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip((self._capacity - loads[partial_bins]).tolist(), partial_bins.tolist())
        )
        next_bin_id = len(loads)
        for item, length in zip(items.tolist(), self._lengths[items].tolist()):
            idx = bisect_left(open_bins, (length, 0))
            if idx < len(open_bins):
                free_space, bin_id = open_bins.pop(idx)
            else:
                free_space = self._capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            bins[item] = bin_id
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        return (np.cumsum(np.bincount(bins) > 0, dtype=np.int32) - 1)[bins]

    def _loads(self, bins: np.ndarray) -> np.ndarray:
        return np.bincount(bins - _UNASSIGNED, self._lengths)[1:].astype(np.int64)

    def _draw(self, values: np.ndarray, count: int) -> np.ndarray:
        return self._random.choice(values, min(count, len(values)), replace=False)


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing (Martello and Toth, 1990).

    Items longer than half the capacity each need their own bin. In addition, for any shorter length k,
    an item that leaves less than k free cannot share its bin with an item of length k or more.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.append(0, np.cumsum(sorted_lengths))
    small_lengths = sorted_lengths[2 * sorted_lengths <= capacity]
    start = np.searchsorted(sorted_lengths, small_lengths)
    end = np.searchsorted(sorted_lengths, capacity - small_lengths, "right")
    lower_bounds = (
        len(sorted_lengths) - end - (prefix_sums[start] - prefix_sums[end]) // capacity
    )
    return int(lower_bounds.max(initial=len(sorted_lengths) - len(small_lengths)))
