"""Exact set similarity join within a single task, using the Jaccard distance metric."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import isqrt

import numpy as np

from cartweave.llm.kernels.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    find_run_starts,
)

# Regions with at most this many pairs are compared by brute force.
_BRUTE_FORCE_MAX_PAIRS = 256
# A split is accepted only if at most this fraction of the pairs remains.
_MAX_SPLIT_COST_RATIO = 0.8
# Tolerance added to windows so that floating-point rounding never drops a pair.
_EPSILON = 1e-9
# Enumerating one pair that shares an item costs roughly this many multiplications.
_PAIR_ENUMERATION_COST = 500
_CHUNK_CELLS = 1_000_000


class SetCollection:
    """Sets addressed by index. Items unique to one set may be omitted if ``sizes`` counts them."""

    def __init__(
        self, items: np.ndarray, offsets: np.ndarray, sizes: np.ndarray | None = None
    ):
        distinct_items, self._items = np.unique(items, return_inverse=True)
        self._universe = len(distinct_items)
        self._starts = offsets[:-1]
        self._listed = np.diff(offsets)
        self.sizes = self._listed if sizes is None else sizes

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes between two lists of sets.

        Frequent items are counted by matrix multiplication, and rare ones by enumerating pairs.
        """
        incidences = self._incidences(left), self._incidences(right)
        left_counts, right_counts = (
            np.bincount(items, minlength=self._universe) for _, items in incidences
        )
        pair_counts = left_counts * right_counts
        shape = (len(left), len(right))
        is_frequent = pair_counts * _PAIR_ENUMERATION_COST >= len(left) * len(right)
        is_rare = (pair_counts > 0) & ~is_frequent
        overlaps = _count_overlaps_by_matmul(incidences, is_frequent, shape)
        return (
            overlaps + _listed(incidences, is_rare, shape)
            if is_rare.any()
            else overlaps
        )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of Jaccard distances, which satisfy the triangle inequality."""
        intersection = self.overlaps(left, right)
        return 1 - intersection / (
            self.sizes[left, None] + self.sizes[right] - intersection
        )

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of pairs with Jaccard similarity >= ``threshold``, using integer math."""
        intersection = self.overlaps(left, right)
        union = self.sizes[left, None] + self.sizes[right] - intersection
        return threshold.denominator * intersection >= threshold.numerator * union

    def _incidences(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._listed[set_ids]
        return (
            owners(lengths),
            self._items[concat_ranges(self._starts[set_ids], lengths)],
        )


def compute_voronoi_windows(
    distances: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot and a mask of the regions it must be replicated to.

    Let x be nearest to pivot p, and y within the radius r of x. For any pivot q, the triangle
    inequality gives d(y, p) <= d(x, p) + r <= d(x, q) + r <= d(y, q) + 2r.
    """
    excess = distances - distances.min(axis=1, keepdims=True)
    return distances.argmin(axis=1), excess <= 2 * float(1 - threshold) + _EPSILON


def iter_leaf_regions(
    sets: SetCollection, inner: np.ndarray, outer: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``inner`` x ``outer`` recursively. Every similar pair falls in exactly one region."""
    num_pairs = len(inner) * len(outer)
    if num_pairs > _BRUTE_FORCE_MAX_PAIRS:
        pivots = np.random.default_rng(num_pairs).choice(
            inner, isqrt(len(inner)), replace=False
        )
        regions = list(_split_by_pivots(pivots, sets, inner, outer, threshold))
        if (
            sum(len(left) * len(right) for left, right in regions)
            <= _MAX_SPLIT_COST_RATIO * num_pairs
        ):
            for region in regions:
                yield from iter_leaf_regions(sets, *region, threshold)
            return
    if num_pairs:
        yield inner, outer


def merge_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find in which ``root`` maps each element to its component's minimum."""
    while (is_unmerged := root[left] != root[right]).any():
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _split_by_pivots(
    pivots: np.ndarray,
    sets: SetCollection,
    inner: np.ndarray,
    outer: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield Voronoi regions, capping each window at one radius beyond its farthest inner set."""
    inner_distances = sets.distances(inner, pivots)
    outer_distances = sets.distances(outer, pivots)
    (nearest_pivot, _), (_, windows) = compute_voronoi_windows(
        inner_distances, threshold
    ), compute_voronoi_windows(outer_distances, threshold)
    for pivot in np.unique(nearest_pivot):
        max_distance = (
            inner_distances[nearest_pivot == pivot, pivot].max()
            + float(1 - threshold)
            + _EPSILON
        )
        yield inner[nearest_pivot == pivot], outer[
            windows[:, pivot] & (outer_distances[:, pivot] <= max_distance)
        ]


def _count_overlaps_by_matmul(
    incidences: tuple, item_mask: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    item_to_column = np.where(item_mask, np.cumsum(item_mask) - 1, -1)
    num_columns = int(item_mask.sum())
    chunk_size = max(_CHUNK_CELLS // max(shape), 1)
    overlaps = np.zeros(shape, np.int64)
    for start in range(0, num_columns, chunk_size):
        matrices = [
            np.zeros((num_rows, min(chunk_size, num_columns - start)), np.float32)
            for num_rows in shape
        ]
        for matrix, (rows, items) in zip(matrices, incidences):
            columns = item_to_column[items] - start
            in_chunk = (columns >= 0) & (columns < chunk_size)
            matrix[rows[in_chunk], columns[in_chunk]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _listed(
    incidences: tuple, item_mask: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    (left, left_items), (right, right_items) = (
        (rows[item_mask[items]], items[item_mask[items]]) for rows, items in incidences
    )
    right_counts = np.bincount(right_items, minlength=len(item_mask))
    right = right[np.argsort(right_items)]
    right_offsets = lengths_to_offsets(right_counts)
    match_counts = right_counts[left_items]
    overlaps = np.zeros(shape[0] * shape[1], np.int64)
    for start, stop in pairwise(
        [*find_run_starts(np.cumsum(match_counts) // _CHUNK_CELLS), len(left_items)]
    ):
        chunk = slice(start, stop)
        flat_indices = np.repeat(left[chunk] * shape[1], match_counts[chunk])
        flat_indices += right[
            concat_ranges(right_offsets[left_items[chunk]], match_counts[chunk])
        ]
        overlaps += np.bincount(flat_indices, minlength=len(overlaps))
    return overlaps.reshape(shape)
