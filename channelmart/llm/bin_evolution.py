"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to a bin ID. Bin IDs are contiguous and start at 0.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

_BINS_INJECTED = 12
_BINS_DISSOLVED = 4
_BINS_OFFERED = 60
_ITEMS_PAIRED = 6
_RESHUFFLES = 16


class Island:
    """Evolves a small population of candidate packings for one set of items."""

    def __init__(self, sizes: np.ndarray, capacity: int, seed: list[int]):
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.lower_bound = lower_bound(self.sizes, capacity)
        self._random = np.random.default_rng(seed)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and slightly perturbed orders."""
        population = []
        for noise_scale in np.linspace(0, 0.05, count):
            noise = 1 + noise_scale * self._random.standard_normal(len(self.sizes))
            order = np.argsort(-self.sizes * noise, kind="stable")
            population.append(self._best_fit(np.full(len(self.sizes), -1), order))
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve and return the top ``size`` packings, best first, stopping at the lower bound."""
        ranked = sorted(
            ((self.fitness(p), p) for p in population), key=_fitness_sort_key
        )[:size]
        for _ in range(generations):
            if ranked[0][1].max() + 1 <= self.lower_bound:
                break
            receiver_ranks, donor_ranks = self._random.integers(
                len(ranked), size=(2, 2)
            )
            child = self.crossover(
                ranked[receiver_ranks.min()][1], ranked[donor_ranks[0]][1]
            )
            # With few bins, crossover injects nearly all well-filled ones and just copies the donor.
            if child.max() < 2 * _BINS_INJECTED:
                child = self._reshuffled(child)
            fitness = self.fitness(child)
            if all(fitness != other_fitness for other_fitness, _ in ranked):
                ranked = sorted([*ranked, (fitness, child)], key=_fitness_sort_key)[
                    :size
                ]
        return [packing for _, packing in ranked]

    def fitness(self, packing: np.ndarray) -> tuple[int, int]:
        """Score by fewest bins, then largest sum of squared loads to reward emptying a bin."""
        loads = self._loads(packing)
        return -len(loads), int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins intact and drop the receiver bins that held their items.

        As a mutation, a few of the receiver's emptiest bins are also dropped. Unassigned items
        first replace smaller ones where that improves bin utilization; the rest use best fit.
        """
        donor_loads = self._loads(donor)
        receiver_loads = self._loads(receiver)
        well_filled_bins = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.isin(
            donor, self._random.choice(well_filled_bins, _BINS_INJECTED)
        )

        noisy_slack = (self.capacity - receiver_loads) * self._random.random(
            len(receiver_loads)
        )
        dropped_bins = np.concatenate(
            [receiver[is_injected], np.argsort(noisy_slack)[-_BINS_DISSOLVED:]]
        )
        child = np.where(np.isin(receiver, dropped_bins), -1, receiver)
        child[is_injected] = len(receiver_loads) + donor[is_injected]
        child = self._exchange(_renumber_bins(child))
        unassigned = np.flatnonzero(child < 0)
        return self._best_fit(
            child, unassigned[np.argsort(-self.sizes[unassigned], kind="stable")]
        )

    def _reshuffled(self, packing: np.ndarray) -> np.ndarray:
        """Return the fittest of a packing and mutations that repack a few bins in random order."""
        candidates = [packing]
        for _ in range(_RESHUFFLES):
            dropped_bins = self._random.permutation(packing.max() + 1)[:_BINS_DISSOLVED]
            partial_packing = _renumber_bins(
                np.where(np.isin(packing, dropped_bins), -1, packing)
            )
            unassigned = self._random.permutation(np.flatnonzero(partial_packing < 0))
            candidates.append(self._best_fit(partial_packing, unassigned))
        return max(candidates, key=self.fitness)

    def _exchange(self, packing: np.ndarray) -> np.ndarray:
        """Swap one or two items in underfilled bins for an unassigned item that fits better."""
        sizes = self.sizes
        bin_slack = self.capacity - self._loads(packing)
        unassigned = _SizeIndex()
        for item in np.flatnonzero(packing < 0).tolist():
            unassigned.add(int(sizes[item]), item)

        candidate_bins = np.argsort(bin_slack * self._random.random(len(bin_slack)))[
            -_BINS_OFFERED:
        ]
        items_by_bin = defaultdict(list)
        for item in np.flatnonzero(np.isin(packing, candidate_bins)).tolist():
            items_by_bin[int(packing[item])].append((int(sizes[item]), item))
        for bin_id, bin_items in items_by_bin.items():
            slack = int(bin_slack[bin_id])
            best_gain = (0, 1)
            best_swap = None
            for outgoing_items in [
                *zip(bin_items),
                *combinations(bin_items[:_ITEMS_PAIRED], 2),
            ]:
                outgoing_size = sum(size for size, _ in outgoing_items)
                incoming_size = unassigned.largest_up_to(outgoing_size + slack)
                if (
                    gain := (incoming_size - outgoing_size, len(outgoing_items))
                ) > best_gain:
                    best_gain = gain
                    best_swap = (incoming_size, outgoing_items)
            if best_swap:
                packing[unassigned.take(best_swap[0])] = bin_id
                for size, item in best_swap[1]:
                    packing[item] = -1
                    unassigned.add(size, item)
        return packing

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item, in order, to the fullest bin it fits, opening a new bin if needed."""
        bin_slack = self.capacity - self._loads(packing)
        open_bins = _SizeIndex()
        num_bins = len(bin_slack)
        assignments = []
        for bin_id in np.flatnonzero(
            bin_slack >= self.sizes[items].min(initial=self.capacity)
        ).tolist():
            open_bins.add(int(bin_slack[bin_id]), bin_id)
        for size in self.sizes[items].tolist():
            if slack := open_bins.smallest_from(size):
                bin_id = open_bins.take(slack)
            else:
                slack = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            open_bins.add(slack - size, bin_id)
            assignments.append(bin_id)
        packing[items] = assignments
        return packing

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute the L2 lower bound on the number of bins (Martello and Toth, 1990).

    For each size threshold k, items smaller than k are ignored and items that leave less than k
    free capacity count as a full bin.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_sizes = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, (capacity + 1) // 2 + 1)
    volumes = (
        (cum_counts[-1] - cum_counts[capacity - k]) * capacity
        + cum_sizes[capacity - k]
        - cum_sizes[k - 1]
    )
    return int(
        max(-(-volumes.max() // capacity), cum_counts[-1] - cum_counts[capacity // 2])
    )


class _SizeIndex:
    """Values bucketed by small integer size, with a bitmask to find the nearest non-empty bucket."""

    def __init__(self):
        self._things, self._in_use = defaultdict(list), 0

    def add(self, size: int, value: int) -> None:
        self._things[size].append(value)
        self._in_use |= 1 << size

    def take(self, size: int) -> int:
        if len(self._things[size]) == 1:
            self._in_use ^= 1 << size
        return self._things[size].pop()

    def smallest_from(self, size: int) -> int:
        mask = self._in_use >> size
        return mask and size + (mask & -mask).bit_length() - 1

    def largest_up_to(self, size: int) -> int:
        return (self._in_use & ((2 << size) - 1)).bit_length() - 1


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    in_use = np.bincount(packing + 1) > 0
    in_use[0] = False
    return np.cumsum(in_use)[packing + 1] - 1


def _fitness_sort_key(entry: tuple[tuple[int, int], np.ndarray]) -> tuple[int, int]:
    return -entry[0][0], -entry[0][1]
