"""Bundle catalog maintenance: duplicates, overlaps, stale purchase counts and unsellable bundles."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import ACTIVE, INACTIVE, is_active, is_sellable
from cartweave.functions.shoppers import is_accepted_order
from cartweave.operators.bundle_generation import add_bundle_content_keys
from cartweave.operators.entities import (
    PRODUCT_ID_COL,
    get_active_members,
    get_bundle_checkouts,
    members,
)
from cartweave.operators.relational.joins import skew_join, tiled_join
from cartweave.operators.relational.sets import containment_join, similarity_join
from cartweave.sources.schemas import CLIENT_ORDER_KEY
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables

MIN_BUNDLE_SIZE = 2


def group_duplicate_bundles(bundles: DataFrame, bundle_items: DataFrame) -> DataFrame:
    """Assign each active, non-empty bundle to a duplicate group by config and member set.

    ``set_id`` is the ID of the group's oldest bundle, ``twins`` is the number of bundles in the
    group, and ``best_count`` is their maximum purchase count.
    """
    active_bundles = bundles.where(is_active()).select(
        "bundle_id", "config_id", "purchase_count"
    )
    keyed_bundles = materialize(add_bundle_content_keys(active_bundles, bundle_items))
    groups = keyed_bundles.groupBy("config_id", "content").agg(
        F.min("bundle_id").alias("set_id"),
        F.count("*").alias("twins"),
        F.max("purchase_count").alias("best_count"),
    )
    return skew_join(keyed_bundles, groups, ["config_id", "content"]).drop("content")


def build_duplicate_bundle_updates(
    bundles: DataFrame, bundle_items: DataFrame
) -> DataFrame:
    """Build updates that deactivate all but the oldest duplicate, which gets the maximum count."""
    is_survivor = F.col("bundle_id") == F.col("set_id")
    purchase_count = F.when(is_survivor, F.col("best_count")).otherwise(
        F.col("purchase_count")
    )
    return (
        group_duplicate_bundles(bundles, bundle_items)
        .where(F.col("twins") > 1)
        .select(
            "bundle_id",
            "config_id",
            F.col("set_id").alias("survivor_id"),
            F.when(is_survivor, ACTIVE).otherwise(INACTIVE).alias("status_code"),
            purchase_count.alias("purchase_count"),
        )
    )


def find_subsumed_bundles(bundles: DataFrame, bundle_items: DataFrame) -> DataFrame:
    """Find active bundles with proper supersets, with the superset count and best-selling one."""
    grouped_bundles, member_sets = _get_distinct_member_sets(bundles, bundle_items)
    ranking_key = F.struct(
        "purchase_count", (-F.col("bundle_id")).alias("age"), "bundle_id"
    )
    container_stats = grouped_bundles.groupBy(
        F.col("set_id").alias("container_id")
    ).agg(F.count("*").alias("bundles"), F.max(ranking_key).alias("best"))
    proper_subsets = containment_join(member_sets, member_sets).where(
        F.col("set_id") != F.col("container_id")
    )
    supersets = (
        skew_join(proper_subsets, container_stats, "container_id")
        .groupBy("set_id")
        .agg(
            F.sum("bundles").alias("superset_count"),
            F.max("best")["bundle_id"].alias("best_superset_id"),
        )
    )
    return skew_join(grouped_bundles, supersets, "set_id").select(
        "bundle_id", "config_id", "superset_count", "best_superset_id"
    )


def find_similar_bundles(
    bundles: DataFrame, bundle_items: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Find pairs of active bundles in a config whose ``jaccard`` index is at least the threshold."""
    grouped_bundles, member_sets = _get_distinct_member_sets(bundles, bundle_items)
    self_pairs = grouped_bundles.where(
        (F.col("twins") > 1) & (F.col("bundle_id") == F.col("set_id"))
    ).select("set_id", F.col("set_id").alias("other_id"), F.lit(1.0).alias("jaccard"))
    set_pairs = similarity_join(member_sets, threshold).unionByName(self_pairs)
    bundle_matches = skew_join(grouped_bundles, set_pairs, "set_id")
    other_bundles = grouped_bundles.select("set_id", "bundle_id").toDF(
        "other_id", "other_bundle"
    )
    pair_ids = F.col("bundle_id"), F.col("other_bundle")
    return (
        tiled_join(other_bundles, bundle_matches, "other_id", spread_by="other_bundle")
        .where((F.col("set_id") != F.col("other_id")) | (pair_ids[0] < pair_ids[1]))
        .select(
            F.least(*pair_ids).alias("bundle_a"),
            F.greatest(*pair_ids).alias("bundle_b"),
            "config_id",
            "jaccard",
        )
    )


def recount_purchases(tables: Tables) -> DataFrame:
    """Recompute ``purchase_count`` and ``last_action_date`` for bundles on accepted orders."""
    grouped_orders = tables.sale_orders.where(is_accepted_order()).groupBy(
        CLIENT_ORDER_KEY
    )
    purchase_counts = (
        skew_join(
            get_bundle_checkouts(tables),
            grouped_orders.agg(F.max("order_time").alias("bought_at")),
            CLIENT_ORDER_KEY,
        )
        .groupBy("bundle_id")
        .agg(
            F.count("*").alias("purchase_count"), F.max("bought_at").alias("bought_at")
        )
    )
    last_action_date = F.greatest("last_action_date", "bought_at").alias(
        "last_action_date"
    )
    existing_dates = tables.bundles.select("bundle_id", "last_action_date")
    return purchase_counts.join(existing_dates, "bundle_id").select(
        "bundle_id", "purchase_count", last_action_date
    )


def find_unsellable_bundles(
    bundles: DataFrame, bundle_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Find active bundles with fewer than two distinct sellable products."""
    member_counts = (
        skew_join(
            get_active_members(bundles, bundle_items), products, PRODUCT_ID_COL, "left"
        )
        .groupBy("bundle_id")
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(is_sellable()).alias("sellable_count"),
        )
    )
    active_bundles = bundles.where(is_active()).select("bundle_id", "config_id")
    with_counts = active_bundles.join(member_counts, "bundle_id", "left").fillna(
        0, ["member_count", "sellable_count"]
    )
    return with_counts.where(F.col("sellable_count") < MIN_BUNDLE_SIZE)


def _get_distinct_member_sets(
    bundles: DataFrame, bundle_items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the grouped bundles with at least two members, and one member set per group."""
    grouped_bundles = materialize(
        group_duplicate_bundles(bundles, bundle_items).where(
            F.col("size") >= MIN_BUNDLE_SIZE
        )
    )
    oldest_bundles = grouped_bundles.where(F.col("bundle_id") == F.col("set_id"))
    group_members = skew_join(members(bundle_items), oldest_bundles, "bundle_id")
    member_sets = group_members.select("config_id", "set_id", PRODUCT_ID_COL)
    return grouped_bundles, materialize(member_sets.toDF("scope", "set_id", "item"))
