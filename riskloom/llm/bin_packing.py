"""Bin packing for a single shard using linear grouping (Fernandez de la Vega and Lueker, 1981).

Large items are split into groups of equal cardinality and rounded up to their group's maximum length. This leaves few
enough distinct sizes to find the best mix of bin configurations by linear programming. The original items are then
assigned to the rounded slots, and any remaining items are packed using best fit.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import numpy as np

TOLERANCE = 1e-7
# The LP solver stops once it is provably within this gap of the optimum, or after STEPS_PER_SIZE iterations per size.
OPTIMALITY_GAP = 1e-4
STEPS_PER_SIZE = 30


def pack_lengths(
    lengths: np.ndarray, capacity: int, num_groups: int, small_item_ratio: float
) -> np.ndarray:
    """Return each item's zero-based bin ID. `lengths` must be in descending order and at most `capacity`."""
    num_large = int(np.count_nonzero(lengths > small_item_ratio * capacity))
    sizes, demands = round_up_lengths(lengths[:num_large], num_groups)
    bin_ids = np.full(len(lengths), -1)
    free_by_bin = []
    unassigned = _SizeBuckets()
    for item in reversed(range(num_large)):
        unassigned.put(int(lengths[item]), item)
    for configuration, num_bins in zip(
        *choose_configurations(sizes, demands, capacity)
    ):
        slots = np.repeat(sizes, configuration)[::-1].tolist()
        for _ in range(num_bins):
            items, free_space = _fill_bin_slots(slots, unassigned, capacity)
            if items:
                bin_ids[items] = len(free_by_bin)
                free_by_bin.append(free_space)
    _best_fit(lengths, bin_ids, free_by_bin, capacity)
    return bin_ids


def round_up_lengths(
    lengths: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round descending `lengths` up to their group's maximum. Return the distinct sizes, ascending, and counts."""
    group_size = max(1, -(-len(lengths) // num_groups))
    return np.unique(
        lengths[np.arange(len(lengths)) // group_size * group_size], return_counts=True
    )


def choose_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LP solution's configurations (rows of counts per size) and their bin counts, rounded down.

    Uses Gilmore-Gomory column generation: a simplex method that finds each entering column by solving a knapsack
    problem. Configurations with the longest items come first.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(STEPS_PER_SIZE * len(sizes)):
        inverse = np.linalg.inv(basis)
        dual_prices = inverse.sum(axis=0)
        entering = _best_configuration(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        ratios = np.divide(
            inverse @ demands,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > TOLERANCE,
        )
        basis[:, ratios.argmin()] = entering
    bin_counts = np.floor(np.linalg.solve(basis, demands) + TOLERANCE).astype(int)
    order = sorted(
        range(len(sizes)), key=lambda column: basis[::-1, column].tolist(), reverse=True
    )
    return basis.T[order].astype(int), bin_counts[order]


class _SizeBuckets:
    """A sorted multimap keyed by integer size, with removal by floor or ceiling lookup."""

    def __init__(self) -> None:
        self._sizes: list[int] = []
        self._values: dict[int, list[int]] = {}

    def put(self, size: int, value: int) -> None:
        if size not in self._values:
            insort(self._sizes, size)
        self._values.setdefault(size, []).append(value)

    def take_at_most(self, size: int) -> tuple[int, int] | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> tuple[int, int] | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, size_idx: int) -> tuple[int, int] | None:
        if not 0 <= size_idx < len(self._sizes):
            return None
        size = self._sizes[size_idx]
        value = self._values[size].pop()
        if not self._values[size]:
            del self._values[size], self._sizes[size_idx]
        return size, value


def _best_configuration(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem: return the counts per size that maximize one bin's total dual price."""
    best_values = np.zeros(capacity + 1)
    last_size_idx = np.zeros(capacity + 1, int)
    last_count = np.zeros(capacity + 1, int)
    for size_idx in np.flatnonzero(dual_prices > TOLERANCE).tolist():
        count = 1
        while (length := count * int(sizes[size_idx])) <= capacity:
            candidates = best_values[:-length] + count * dual_prices[size_idx]
            improved_idx = np.flatnonzero(
                candidates > best_values[length:] + TOLERANCE**2
            )
            best_values[improved_idx + length] = candidates[improved_idx]
            last_size_idx[improved_idx + length], last_count[improved_idx + length] = (
                size_idx,
                count,
            )
            count *= 2
    configuration = np.zeros(len(sizes))
    while last_count[capacity]:
        configuration[last_size_idx[capacity]] += last_count[capacity]
        capacity -= last_count[capacity] * sizes[last_size_idx[capacity]]
    return configuration


def _fill_bin_slots(
    slots: list[int], unassigned: _SizeBuckets, capacity: int
) -> tuple[list[int], int]:
    """Assign items to one bin's slots, and return the items and the remaining capacity.

    Each slot takes the longest item that fits its size plus the accumulated slack. Taking an item from a longer group
    frees that item's slot for a shorter one, so no item is displaced and space lost to rounding is reclaimed.
    """
    items, free_space = [], capacity - sum(slots)
    for slot in slots:
        free_space += slot
        if entry := unassigned.take_at_most(free_space):
            free_space -= entry[0]
            items.append(entry[1])
    return items, free_space


def _best_fit(
    lengths: np.ndarray, bin_ids: np.ndarray, free_by_bin: list[int], capacity: int
) -> None:
    """Assign each remaining item to the fullest bin it fits in, or to a new bin. Updates `bin_ids` in place."""
    open_bins = _SizeBuckets()
    num_bins = len(free_by_bin)
    for bin_id, free_space in enumerate(free_by_bin):
        open_bins.put(free_space, bin_id)
    for item in np.flatnonzero(bin_ids < 0).tolist():
        length = int(lengths[item])
        free_space, bin_id = open_bins.take_at_least(length) or (capacity, num_bins)
        bin_ids[item], num_bins = bin_id, max(num_bins, bin_id + 1)
        open_bins.put(free_space - length, bin_id)
