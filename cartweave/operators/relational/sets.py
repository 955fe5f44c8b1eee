"""Equality, containment and similarity of sets stored as one row per item.

The joins take DataFrames of distinct, non-null ``scope``, ``set_id`` and ``item``. Sets are
compared only within a scope, and a set id belongs to one scope. Sets are never collected into
arrays, and sharing a frequent item is not in itself enough to generate a candidate pair.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.operators.relational.joins import semi_join, skew_join, tiled_join
from cartweave.operators.relational.ordering import rank_within_group
from cartweave.sources.scratch import materialize

_HASH_LANES = 4


def fingerprint(item: str) -> Column:
    """Aggregate a group's items, including duplicates, into an order-independent 128-bit hash.

    It is built from sums of hashes, so partial aggregation applies regardless of group size.
    """
    return _pack_lanes(
        [F.sum(_lane_hash(F.col(item), lane)) for lane in range(_HASH_LANES)]
    )


def array_fingerprint(items: Column) -> Column:
    """Compute the :func:`fingerprint` of the items in an array column."""

    def sum_lane_hashes(lane: int) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(items, zero, lambda acc, item: acc + _lane_hash(item, lane))

    return _pack_lanes([sum_lane_hashes(lane) for lane in range(_HASH_LANES)])


def deduplicate_sets(
    memberships: DataFrame, scope: list[str], group: str, item: str
) -> DataFrame:
    """Deduplicate groups with identical items within a scope, keeping the lowest group id."""
    fingerprints = memberships.groupBy(*scope, group).agg(
        fingerprint(item).alias("content")
    )
    canonical_groups = fingerprints.groupBy(*scope, "content").agg(
        F.min(group).alias(group)
    )
    return materialize(semi_join(memberships, canonical_groups, [*scope, group]))


def containment_join(sets: DataFrame, containers: DataFrame) -> DataFrame:
    """Return the ``set_id`` and ``container_id`` pairs where the set is a subset of the container.

    Only containers with the set's rarest item are candidates, and the join is tiled if even that
    item is frequent. Both inputs are scanned several times.
    """
    containers = containers.withColumnRenamed("set_id", "container_id")
    item_frequencies = containers.groupBy("scope", "item").agg(
        F.count("*").alias("holders")
    )
    rarest_items = materialize(
        skew_join(sets, item_frequencies, ["scope", "item"], "left")
        .groupBy("scope", "set_id")
        .agg(
            F.min_by("item", F.zeroifnull("holders")).alias("item"),
            F.count("*").alias("size"),
        )
    )
    matches = tiled_join(
        rarest_items, containers, ["scope", "item"], spread_by="set_id"
    )
    candidates = matches.drop("scope", "item")
    overlaps = _count_shared_items(candidates, sets, containers, "container_id")
    return overlaps.where(F.col("shared") == F.col("size")).select(
        "set_id", "container_id"
    )


def similarity_join(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each unordered ``set_id``, ``other_id`` pair whose ``jaccard`` meets the threshold.

    Uses prefix filtering: with items sorted by ascending frequency, two similar sets must share an
    item in their prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection").
    Only those pairs are verified, with no false negatives. The input is scanned several times.
    """
    item_frequencies = sets.groupBy("scope", "item").agg(F.count("*").alias("holders"))
    set_sizes = sets.groupBy("set_id").agg(F.count("*").alias("size"))
    enriched = skew_join(
        skew_join(sets, item_frequencies, ["scope", "item"]), set_sizes, "set_id"
    )
    ranked = rank_within_group(enriched, "set_id", ["holders", "item"], "position")
    suffix_length = F.col("size") - F.col("position") + 1
    shared_items = materialize(
        ranked.where(F.col("holders") > 1).withColumn("left", suffix_length)
    )

    def meets_threshold(overlap: Column, size_col: str, other_size_col: str) -> Column:
        union_size = F.col(size_col) + F.col(other_size_col) - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    index_prefixes = shared_items.where(meets_threshold(F.col("left"), "size", "size"))
    probe_prefixes = shared_items.where(
        meets_threshold(F.col("left"), "size", "left")
    ).select(
        "scope",
        "item",
        F.col("set_id").alias("other_id"),
        F.col("size").alias("other_size"),
        F.col("left").alias("other_left"),
    )
    is_smaller = F.array("size", "set_id") < F.array("other_size", "other_id")
    candidates = (
        tiled_join(
            index_prefixes, probe_prefixes, ["scope", "item"], spread_by="set_id"
        )
        .where(
            is_smaller
            & meets_threshold(F.least("left", "other_left"), "size", "other_size")
        )
        .select("set_id", "other_id", "size", "other_size")
        .distinct()
    )
    others = sets.withColumnRenamed("set_id", "other_id")
    jaccard = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    return (
        _count_shared_items(candidates, sets, others, "other_id")
        .where(meets_threshold(F.col("shared"), "size", "other_size"))
        .select("set_id", "other_id", jaccard.alias("jaccard"))
    )


def _count_shared_items(
    candidates: DataFrame, sets: DataFrame, others: DataFrame, other_id_col: str
) -> DataFrame:
    candidate_items = skew_join(candidates, sets.select("set_id", "item"), "set_id")
    shared_items = candidate_items.join(others, [other_id_col, "item"], "left_semi")
    return shared_items.groupBy(candidates.columns).agg(F.count("*").alias("shared"))


def _lane_hash(item: Column, lane: int) -> Column:
    # With 32 bits per lane, summing billions of hashes does not overflow a bigint.
    return F.shiftright(F.xxhash64(F.lit(lane), item), 32)


def _pack_lanes(lane_sums: list[Column]) -> Column:
    return F.struct(
        [value.alias(f"lane{lane}") for lane, value in enumerate(lane_sums)]
    )
