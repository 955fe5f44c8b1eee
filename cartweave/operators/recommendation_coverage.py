"""Catalog coverage of cross-sell recommendations, reasons for gaps and sensitivity to price limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import (
    effective_price,
    is_enabled,
    is_excluded,
    has_list_price,
    price_ceiling,
)
from cartweave.functions.logic import null_as_false
from cartweave.operators.entities import PRODUCT_ID_COL, select_config_columns
from cartweave.operators.recommendations import (
    ANCHOR_KEY,
    get_anchor_memberships,
    is_affordable_pair,
    find_large_bundles,
    get_partner_memberships,
    get_sellable_members,
)
from cartweave.operators.relational.joins import (
    semi_join,
    anti_join,
    skew_join,
    tiled_join,
)
from cartweave.operators.relational.ordering import (
    rank_within_group,
    running_max,
    top_k_per_group,
)
from cartweave.operators.relational.sets import deduplicate_sets
from cartweave.settings import CrossSellSettings
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables


def compute_catalog_coverage(
    tables: Tables, rules: CrossSellSettings = CrossSellSettings()
) -> DataFrame:
    """Label each product in a config's feed with the first ``reason`` it has no recommendations.

    Products with recommendations are labelled ``covered``. A bundle's two cheapest members
    determine coverage for all its anchors, so no other pairs are generated.
    """
    sellable = materialize(get_sellable_members(tables, rules))
    order_by = ["partner_price", "partner_id"]
    cheapest_partners = top_k_per_group(
        get_partner_memberships(sellable), "bundle_id", order_by, 2
    )
    anchor_flags = (
        skew_join(get_anchor_memberships(sellable), cheapest_partners, "bundle_id")
        .groupBy("config_id", F.col("anchor_id").alias(PRODUCT_ID_COL))
        .agg(
            F.bool_or(F.col("partner_id") != F.col("anchor_id")).alias("has_partner"),
            F.bool_or(is_affordable_pair(F.col("ceiling"))).alias("can_afford"),
        )
    )
    reason = (
        F.when(~null_as_false(is_enabled()), "inactive")
        .when(~null_as_false(has_list_price()), "unpriced")
        .when(is_excluded(), "excluded")
        .when(F.col("has_partner").isNull(), "unbundled")
        .when(~F.col("has_partner"), "no_partner")
        .when(~F.col("can_afford"), "unaffordable")
        .otherwise("covered")
    )
    return (
        tables.products.join(
            select_config_columns(tables.configs, "feed_id"), "feed_id"
        )
        .join(anchor_flags, ["config_id", PRODUCT_ID_COL], "left")
        .select(
            "config_id",
            PRODUCT_ID_COL,
            effective_price().alias("effective_price"),
            reason.alias("reason"),
        )
    )


def sweep_price_limits(
    tables: Tables,
    limits: Sequence[int],
    rules: CrossSellSettings = CrossSellSettings(),
) -> DataFrame:
    """Count anchors with any or a full set of recommendations, per config and ``price_limit``."""
    sellable = materialize(get_sellable_members(tables, rules))
    anchors = get_anchor_memberships(sellable)
    partners = get_partner_memberships(sellable)
    large_bundles = find_large_bundles(sellable)
    if large_bundles.isEmpty():
        partner_counts = _count_partners_from_pairs(
            anchors.join(partners, "bundle_id"), limits
        )
    else:
        # Deduplicate bundles with identical members, since duplicates add no partners.
        partners = get_partner_memberships(
            deduplicate_sets(sellable, ["config_id"], "bundle_id", PRODUCT_ID_COL)
        )
        anchors = semi_join(anchors, partners, "bundle_id")
        partner_counts = _count_partners_with_large_bundles(
            anchors, partners, large_bundles, limits
        )
    coverage = partner_counts.groupBy("config_id", "price_limit").agg(
        F.count("*").alias("anchors"),
        F.count_if(F.col("partners") > 0).alias("covered_anchors"),
        F.count_if(F.col("partners") >= rules.partners).alias("full_anchors"),
        F.sum("partners").alias("pairs"),
    )
    limit_grid = tables.configs.select(
        "config_id", F.explode(F.lit(list(limits))).alias("price_limit")
    )
    return limit_grid.join(coverage, limit_grid.columns, "left").fillna(0)


def _count_partners_from_pairs(pairs: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count each anchor's affordable ``partners`` in the given pairs, for each ``price_limit``.

    Anchors are also paired with themselves, which keeps those without partners in the result.
    """

    def count_partners_within_limit(limit: int) -> Column:
        ceiling = price_ceiling(F.col("anchor_price"), F.lit(limit))
        partner_count = F.count_if(is_affordable_pair(ceiling))
        return F.struct(
            F.lit(limit).alias("price_limit"), partner_count.alias("partners")
        )

    return (
        pairs.select(*ANCHOR_KEY, "partner_id", "anchor_price", "partner_price")
        .distinct()
        .groupBy(ANCHOR_KEY)
        .agg(
            F.array([count_partners_within_limit(limit) for limit in limits]).alias(
                "trials"
            )
        )
        .select(*ANCHOR_KEY, F.inline("trials"))
    )


def _count_partners_with_large_bundles(
    anchors: DataFrame,
    partners: DataFrame,
    large_bundles: DataFrame,
    limits: Sequence[int],
) -> DataFrame:
    """Count affordable partners without generating pairs for an anchor's largest bundle (``home``)."""
    largest_bundle_id = F.max_by("bundle_id", F.struct("count", "bundle_id")).alias(
        "home"
    )
    largest_per_anchor = (
        skew_join(anchors, large_bundles, "bundle_id")
        .groupBy(ANCHOR_KEY)
        .agg(largest_bundle_id)
    )
    memberships = materialize(
        skew_join(anchors, largest_per_anchor, ANCHOR_KEY, "left")
    )
    is_largest = null_as_false(F.col("bundle_id") == F.col("home"))
    large_bundle_members = materialize(semi_join(partners, large_bundles, "bundle_id"))
    remaining_pairs = anti_join(
        tiled_join(
            partners,
            memberships.where(~is_largest),
            "bundle_id",
            spread_by="partner_id",
        ),
        large_bundle_members.withColumnRenamed("bundle_id", "home"),
        ["home", "partner_id"],
    )
    return (
        _count_partners_by_price_rank(
            memberships.where(is_largest), large_bundle_members, limits
        )
        .unionByName(_count_partners_from_pairs(remaining_pairs, limits))
        .groupBy(*ANCHOR_KEY, "price_limit")
        .agg(F.sum("partners").alias("partners"))
    )


def _count_partners_by_price_rank(
    anchors: DataFrame, members: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Count affordable partners from the rank of the most expensive member within the price ceiling."""
    ranked = rank_within_group(
        members, "bundle_id", ["partner_price", "partner_id"], "rank"
    )
    ceilings = anchors.withColumn(
        "price_limit", F.explode(F.lit(list(limits)))
    ).withColumn(
        "partner_price", price_ceiling(F.col("anchor_price"), F.col("price_limit"))
    )
    prices_and_ceilings = ranked.unionByName(ceilings, allowMissingColumns=True)
    is_ceiling = F.isnull("rank")
    self_count = (F.col("anchor_price") <= F.col("partner_price")).cast("int")
    return (
        running_max(
            prices_and_ceilings, "bundle_id", ["partner_price", is_ceiling], "rank"
        )
        .where(is_ceiling)
        .select(
            *ANCHOR_KEY,
            "price_limit",
            (F.zeroifnull("running_max") - self_count).alias("partners")
        )
    )
