"""Best-fit decreasing bin packing with a segment tree (Ding et al., 2024)."""

import numpy as np


class OpenBins:
    """Open bins indexed by remaining capacity, with best-fit lookup in logarithmic time.

    Leaf c of the segment tree holds c if some bin has exactly that remaining capacity, and 0
    otherwise. Each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, remaining: int) -> None:
        """Register a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` as (id, remaining capacity), or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set(remaining, 0)
        return bin_id, remaining

    def _set(self, leaf: int, value: int) -> None:
        tree, node = self._most_room, self._leaves + leaf
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Equal-length items are placed in input order."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins, num_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, stable=True)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bins, offsets
