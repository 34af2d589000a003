"""Grouping genetic algorithm for bin packing on a single bounded pool of items.

A *packing* maps each item to a bin id. Its genes are whole bins, as in Falkenauer, "A Hybrid
Grouping Genetic Algorithm for Bin Packing", 1996. Items are sorted by descending length.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MOST_INJECTED_BINS = 12
_MUTATED_BINS = 12
# Approximate relative noise applied to lengths to vary the item order in the initial population.
_INITIAL_POPULATION_NOISE = 0.05


@dataclass(frozen=True)
class GeneticPacker:
    """Builds and optimises packings of ``lengths`` into bins of size ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants in perturbed order."""
        n_items = len(self.lengths)
        noise_factors = [
            np.ones(n_items),
            *self.random.lognormal(0, _INITIAL_POPULATION_NOISE, (count - 1, n_items)),
        ]
        orders = (
            np.argsort(-self.lengths * noise, kind="stable") for noise in noise_factors
        )
        return [self.best_fit(np.full(n_items, _UNPLACED), order) for order in orders]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, n_children: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution and return up to ``population_size`` packings, best first."""
        # Deduplicate by cost so that copies of one packing cannot take over the population.
        population = {self.cost(packing): packing for packing in packings}
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        for _ in range(n_children):
            sorted_costs = sorted(population)
            if sorted_costs[0][0] == min_bins:
                break
            recipient_rank, donor_rank = self.random.integers(
                len(sorted_costs), size=(2, 2)
            ).min(axis=1)
            child = self.crossover(
                population[sorted_costs[recipient_rank]],
                population[sorted_costs[donor_rank]],
            )
            child = self.mutate(child)
            population[self.cost(child)] = child
            if len(population) > population_size:
                del population[max(population)]
        return [population[cost] for cost in sorted(population)[:population_size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared bin loads. Lower is better."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, drop conflicting bins and repack displaced items."""
        loads = self._loads(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        count = self.random.integers(1, _MOST_INJECTED_BINS, endpoint=True)
        is_injected = _in_bins(donor, self.random.choice(well_filled, count))
        child = np.where(
            _in_bins(recipient, recipient[is_injected]), _UNPLACED, recipient
        )
        child[is_injected] = donor[is_injected] + recipient.max() + 1
        return self.best_fit(child, np.flatnonzero(child == _UNPLACED))

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack the items of the least-loaded bin and a random sample of underfilled bins.

        Best fit alone would rebuild the same bins, so each new bin starts with the longest
        remaining item and is completed with the subset that fills it best.
        """
        loads = self._loads(packing)
        open_bins = self.random.permutation(np.flatnonzero(loads < self.capacity))[
            :_MUTATED_BINS
        ]
        unplaced = np.flatnonzero(
            _in_bins(packing, np.append(open_bins, loads.argmin()))
        ).tolist()
        packing, bin_id = packing.copy(), len(loads)
        while unplaced:
            bin_items = self._fullest_bin(unplaced[0], unplaced[1:])
            packing[list(bin_items)], bin_id = bin_id, bin_id + 1
            unplaced = [item for item in unplaced if item not in bin_items]
        return _renumber_bins(packing)

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of the unplaced ``items`` to the fullest bin it fits in, or to a new bin."""
        loads = self._loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        next_bin_id, assignments = len(loads), []
        for length in self.lengths[items].tolist():
            index = bisect_left(bins_by_space, (length, 0))
            if index < len(bins_by_space):
                free_space, bin_id = bins_by_space.pop(index)
            else:
                free_space = self.capacity
                bin_id = next_bin_id
                next_bin_id = next_bin_id + 1
            assignments.append(bin_id)
            if free_space > length:
                insort(bins_by_space, (free_space - length, bin_id))
        packing = packing.copy()
        packing[items] = assignments
        return _renumber_bins(packing)

    def _fullest_bin(self, first_item: int, candidates: list[int]) -> set[int]:
        """Return ``first_item`` plus the subset of ``candidates`` that best fills its bin."""
        lengths = self.lengths[candidates].tolist()
        capacity_mask = (2 << self.capacity) - 1
        # Subset-sum bitsets: bit n of entry k is set if the first k candidates can reach load n.
        reachable = [1 << int(self.lengths[first_item])]
        for length in lengths:
            reachable.append((reachable[-1] | reachable[-1] << length) & capacity_mask)
        bin_items = {first_item}
        load = reachable[-1].bit_length() - 1
        for index in reversed(range(len(candidates))):
            if not reachable[index] >> load & 1:
                bin_items.add(candidates[index])
                load -= lengths[index]
        return bin_items

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self.lengths)[1:].astype(np.int64)


def _renumber_bins(packing: np.ndarray) -> np.ndarray:
    """Return an equivalent packing with consecutive bin ids."""
    return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def _in_bins(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the items assigned to any of ``bins``."""
    bin_mask = np.zeros(packing.max() + 1, bool)
    bin_mask[bins] = True
    return bin_mask[packing]
