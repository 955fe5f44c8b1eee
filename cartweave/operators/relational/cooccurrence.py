"""Exact co-occurrence counts for items in baskets.

Both operators expect distinct, non-null rows of the scope columns, ``basket`` and ``item``, and
read the input several times.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.operators.relational.joins import (
    TILE_ROWS,
    JoinKeys,
    flag_matches,
    to_key_list,
    skew_join,
    tiled_join,
)
from cartweave.sources.scratch import materialize


def mine_frequent_sets(
    baskets: DataFrame,
    scope: JoinKeys,
    min_support: int,
    max_size: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` ascending ``items`` with ``support`` of at least ``min_support``.

    Uses Apriori candidate generation, joining frequent itemsets in the same basket that differ only
    in their last item (Agrawal and Srikant, "Fast algorithms for mining association rules").
    Baskets with more than ``tile_rows`` items are still counted exactly, but are split across tasks.
    """
    if max_size < 2:
        raise ValueError("a set has at least two items")
    scope = to_key_list(scope)
    basket_sizes = baskets.groupBy(*scope, "basket").agg(F.count("*").alias("size"))
    large_baskets = basket_sizes.where(F.col("size") > tile_rows)
    occurrences = baskets.withColumn("aside", F.lit(False))
    join_fn = DataFrame.join
    if not large_baskets.isEmpty():
        join_fn = partial(tiled_join, spread_by="item", tile_rows=tile_rows)
        if min_support > 1:
            occurrences = _split_off_largest_basket(baskets, large_baskets, scope)
    # Represent each itemset as its last item plus a prefix array of the preceding items.
    item_type = baskets.schema["item"].dataType.simpleString()
    occurrences = occurrences.withColumn(
        "prefix", F.array().cast(f"array<{item_type}>")
    )

    itemset_key = [*scope, "prefix", "item"]
    levels = [_filter_by_min_support(occurrences, itemset_key, min_support)]
    for size in range(2, max_size + 1):
        if min_support > 1:
            occurrences = materialize(
                skew_join(occurrences, levels[-1], itemset_key, "left_semi")
            )
        occurrences = _extend_itemsets(occurrences, scope, join_fn)
        frequent_itemsets = _filter_by_min_support(
            occurrences, itemset_key, min_support
        )
        levels.append(
            frequent_itemsets if size == max_size else materialize(frequent_itemsets)
        )
    items = F.concat("prefix", F.array("item")).alias("items")
    return reduce(DataFrame.unionByName, levels[1:]).select(*scope, items, "support")


def compute_pair_statistics(
    baskets: DataFrame, scope: JoinKeys, min_support: int
) -> DataFrame:
    """Compute ``support``, per-item support and lift for each frequent pair ``item_a < item_b``.

    Lift is the ratio of observed co-occurrence to that expected if the items were independent.
    """
    scope = to_key_list(scope)
    items = F.col("items")
    pairs = mine_frequent_sets(baskets, scope, min_support, max_size=2).select(
        *scope, items[0].alias("item_a"), items[1].alias("item_b"), "support"
    )
    item_counts = baskets.groupBy(*scope, "item").count()
    for suffix in "ab":
        item_support = item_counts.withColumnsRenamed(
            {"item": f"item_{suffix}", "count": f"support_{suffix}"}
        )
        pairs = skew_join(pairs, item_support, [*scope, f"item_{suffix}"])
    basket_counts = baskets.groupBy(scope).agg(
        F.count_distinct("basket").alias("baskets")
    )
    lift = (F.col("support") / F.col("support_a")) * (
        F.col("baskets") / F.col("support_b")
    )
    return (
        skew_join(pairs, basket_counts, scope).withColumn("lift", lift).drop("baskets")
    )


def _filter_by_min_support(
    occurrences: DataFrame, itemset_key: list[str], min_support: int
) -> DataFrame:
    support = F.count("*") + F.max(F.col("aside").cast("int"))
    support_counts = occurrences.groupBy(itemset_key).agg(support.alias("support"))
    return support_counts.where(F.col("support") >= min_support)


def _extend_itemsets(
    occurrences: DataFrame, scope: list[str], join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Self-join itemsets on basket and prefix to generate candidates that are one item larger."""
    next_occurrences = occurrences.withColumnsRenamed(
        {"item": "next_item", "aside": "next_aside"}
    )
    joined = join_fn(occurrences, next_occurrences, [*scope, "basket", "prefix"])
    return joined.where(F.col("item") < F.col("next_item")).select(
        *scope,
        "basket",
        F.concat("prefix", F.array("item")).alias("prefix"),
        F.col("next_item").alias("item"),
        (F.col("aside") & F.col("next_aside")).alias("aside"),
    )


def _split_off_largest_basket(
    baskets: DataFrame, large_baskets: DataFrame, scope: list[str]
) -> DataFrame:
    """Remove each scope's largest basket and flag its items as ``aside`` in the remaining baskets.

    An itemset that occurs at least twice also occurs outside the largest basket, so that basket
    never needs a self-join: it adds one to the support of each itemset it fully contains.
    """
    size_order = F.struct("size", "basket")
    largest_baskets = large_baskets.groupBy(scope).agg(
        F.max_by("basket", size_order).alias("basket")
    )
    flagged = materialize(
        flag_matches(baskets, largest_baskets, [*scope, "basket"], "is_largest")
    )
    remaining_baskets = flagged.where(~F.col("is_largest")).drop("is_largest")
    return flag_matches(
        remaining_baskets, flagged.where("is_largest"), [*scope, "item"], "aside"
    )
