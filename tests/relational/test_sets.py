import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from cartweave.operators.relational import cooccurrence, sets
from tests.support.results import frame, rows


def random_sets(seed, count, largest=7):
    """Generate sets keyed by (scope, id) from a small item domain skewed towards item 0."""
    rng = random.Random(seed)
    return {
        (set_id % 2, set_id): frozenset(
            rng.choices(range(14), [8] + [1] * 13, k=rng.randint(1, largest))
        )
        for set_id in range(count)
    }


def create_sets_df(spark, sets_by_key, id_col="set_id"):
    records = [(*key, item) for key, items in sets_by_key.items() for item in items]
    return frame(spark, records, f"scope long, {id_col} long, item long")


def test_fingerprint_ignores_order_counts_duplicates_and_matches_array_fingerprint(
    spark,
):
    records = enumerate([[1, 2], [2, 1], [1, 2, 2], [3], [0, 3]])
    groups_df = frame(spark, records, "g long, items array<long>")
    exploded_df = groups_df.select("g", F.explode("items").alias("item"))
    aggregated_rows = rows(exploded_df.groupBy("g").agg(sets.fingerprint("item")))
    assert aggregated_rows == rows(
        groups_df.select("g", sets.array_fingerprint(F.col("items")))
    )
    fingerprints = [fingerprint for _, fingerprint in aggregated_rows]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 4


def test_containment_join_returns_exactly_the_subset_pairs(spark):
    small_sets = random_sets(1, 60, largest=4)
    large_sets = random_sets(2, 80)
    small_sets[0, 1000] = frozenset({0, 99})
    expected = sorted(
        (a, b)
        for (scope_a, a), (scope_b, b) in product(small_sets, large_sets)
        if scope_a == scope_b and small_sets[scope_a, a] <= large_sets[scope_a, b]
    )
    assert (
        rows(
            sets.containment_join(
                create_sets_df(spark, small_sets), create_sets_df(spark, large_sets)
            )
        )
        == expected
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_similarity_join_returns_all_pairs_meeting_jaccard_threshold(spark, threshold):
    sets_by_key = random_sets(3, 120, largest=16)
    expected = sorted(
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for ((scope_a, a), set_a), ((scope_b, b), set_b) in combinations(
            sets_by_key.items(), 2
        )
        if scope_a == scope_b
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    )
    actual = rows(sets.similarity_join(create_sets_df(spark, sets_by_key), threshold))
    assert expected
    assert (
        sorted((min(a, b), max(a, b), jaccard) for a, b, jaccard in actual) == expected
    )


@pytest.mark.parametrize(
    ("min_support", "max_size", "tile_rows"),
    [(2, 3, 256), (2, 3, 3), (3, 4, 3), (1, 2, 3)],
)
def test_frequent_set_support_is_exact_with_large_baskets(
    spark, min_support, max_size, tile_rows
):
    baskets = random_sets(4, 60) | {(0, 1000): range(30), (0, 1002): range(9, 18)}
    counts = Counter(
        (scope, items)
        for (scope, _), basket in baskets.items()
        for size in range(2, max_size + 1)
        for items in combinations(sorted(basket), size)
    )
    expected = [
        (scope, list(items), n)
        for (scope, items), n in counts.items()
        if n >= min_support
    ]
    baskets_df = create_sets_df(spark, baskets, "basket")
    itemsets_df = cooccurrence.mine_frequent_sets(
        baskets_df, "scope", min_support, max_size, tile_rows
    )
    assert rows(itemsets_df) == sorted(expected)


def test_frequent_set_mining_avoids_self_join_of_oversized_basket(spark):
    oversized_df = spark.range(100_000).selectExpr(
        "0L AS scope", "0L AS basket", "id AS item"
    )
    baskets_df = oversized_df.union(
        create_sets_df(spark, {(0, 1): {5, 6, 7}}, "basket")
    )
    actual = rows(
        cooccurrence.mine_frequent_sets(baskets_df, "scope", 2, 3), "items", "support"
    )
    assert actual == [([5, 6], 2), ([5, 6, 7], 2), ([5, 7], 2), ([6, 7], 2)]
