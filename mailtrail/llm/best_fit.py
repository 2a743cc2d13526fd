"""Best-fit-decreasing bin packing, using a segment tree indexed by free capacity.

The tree has one leaf per capacity value rather than per bin, so finding the best-fitting bin takes
O(log capacity) time regardless of the number of bins (Ding et al., 2024).
"""

from __future__ import annotations

from collections.abc import Iterable


class FreeCapacityTree:
    """Segment tree of open bins. Each node stores the maximum free capacity in its subtree."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._first_leaf)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_capacity: int) -> None:
        """Insert a bin with the given free capacity."""
        self._bins[free_capacity].append(bin_id)
        self._set_leaf(free_capacity, free_capacity)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size`; return its id and free capacity, or None if none fit."""
        if self._most[1] < size:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._most[2 * node] >= size else 2 * node + 1
        free_capacity = node - self._first_leaf
        bin_id = self._bins[free_capacity].pop()
        if not self._bins[free_capacity]:
            self._set_leaf(free_capacity, 0)
        return bin_id, free_capacity

    def _set_leaf(self, free_capacity: int, value: int) -> None:
        node = self._first_leaf + free_capacity
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """Return each item's bin id. Sizes must be 1 to `capacity` and should be sorted descending."""
    tree = FreeCapacityTree(capacity)
    assignments, num_bins = [], 0
    for size in sizes:
        bin_id, free_capacity = tree.take_tightest(size) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        tree.add(bin_id, free_capacity - size)
        assignments.append(bin_id)
    return assignments
