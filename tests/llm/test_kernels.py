"""Tests for the array kernels that run inside tasks, checked against pure-Python references."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartweave.llm.kernels.arrays import (
    decode_varints,
    lengths_to_offsets,
    encode_varints,
)
from cartweave.llm.kernels.best_fit import best_fit_decreasing
from cartweave.llm.kernels.routing import balanced_partition, build_knn_graph
from cartweave.llm.kernels.voronoi import (
    SetCollection,
    iter_leaf_regions,
    merge_components,
)
from cartweave.llm.kernels.words import RollingHash, split_words, iter_text_slices
from tests.llm.corpus import replace_random_words, random_text, words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \n\x00\x08\x0eé", max_size=40), max_size=8
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_matches_reference_and_hashes_consistently(texts):
    actual = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words(text)]
    assert [
        bytes(actual.data[start:end]).decode()
        for start, end in zip(actual.starts, actual.ends)
    ] == expected
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    hashes = actual.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_slices_cover_every_text_once(texts):
    column = pa.array(texts, pa.string())
    assert [
        text
        for text_slice in iter_text_slices(column, 30)
        for text in texts[text_slice]
    ] == texts


def test_rolling_hash_is_position_independent():
    rolling_hash = RollingHash(split_words(pa.array(["a b c a b c b a"])).hashes())
    ab, bc, ca, ab_repeat, bc_repeat, cb, ba = rolling_hash.of(np.arange(7), 2)
    assert (ab, bc) == (ab_repeat, bc_repeat) and len({ab, bc, ca, cb, ba}) == 5


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    assert (
        decode_varints(encode_varints(np.array(values, np.int64))[0]).tolist() == values
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60), st.integers(16, 20))
def test_best_fit_selects_tightest_bin(lengths, capacity):
    bins, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    bin_loads = {}
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        feasible_loads = [
            load for load in bin_loads.values() if load + lengths[item] <= capacity
        ]
        assert (
            offsets[item]
            == max(feasible_loads, default=0)
            == bin_loads.get(bins[item], 0)
        )
        bin_loads[bins[item]] = offsets[item] + lengths[item]


def test_best_fit_rejects_item_larger_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        best_fit_decreasing(np.array([9]), 8)


def test_leaf_regions_prune_most_pairs_and_yield_each_similar_pair_once():
    texts = [
        replace_random_words(random_text(n % 30, 60, stem=f"f{n % 30}-"), n, n % 7)
        for n in range(300)
    ]
    hash_sets = [set(map(hash, text.split())) for text in texts]
    items = np.array([item for hash_set in hash_sets for item in hash_set])
    sets = SetCollection(items, lengths_to_offsets([*map(len, hash_sets)]))
    all_ids = np.arange(300)
    regions = list(iter_leaf_regions(sets, all_ids, all_ids, Fraction(4, 5)))
    similar_pairs = [
        (inner[a], outer[b])
        for inner, outer in regions
        for a, b in np.argwhere(sets.are_similar(inner, outer, Fraction(4, 5)))
    ]
    overlaps = [[len(a & b) for b in hash_sets] for a in hash_sets]
    unions = np.array([[len(a | b) for b in hash_sets] for a in hash_sets])
    assert sets.overlaps(all_ids, all_ids).tolist() == overlaps
    assert sorted(similar_pairs) == [
        *map(tuple, np.argwhere(5 * np.array(overlaps) >= 4 * unions))
    ]
    assert sum(len(inner) * len(outer) for inner, outer in regions) < 300 * 300 / 4


def test_merge_components_uses_smallest_node_as_root():
    roots = merge_components(np.arange(7), np.array([5, 3]), np.array([6, 4]))
    assert merge_components(roots, np.array([6, 4]), np.array([4, 1])).tolist() == [
        0,
        1,
        2,
        1,
        1,
        1,
        1,
    ]


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = np.random.default_rng(0).normal(size=(1200, 3))
    graph = build_knn_graph(points)
    partition_ids = balanced_partition(points, graph, 6)
    assert np.bincount(partition_ids).tolist() == [200] * 6
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.2
