"""Prepare staged itemsets for bundle generation: pruning, matching, per-config rules and scoring."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import is_sellable
from cartweave.functions.logic import null_as_false
from cartweave.functions.text import collect_comma_separated, format_id_list, parse_ids
from cartweave.operators.entities import PRODUCT_ID_COL
from cartweave.operators.relational.changes import delete_where, insert_rows
from cartweave.operators.relational.joins import semi_join, skew_join
from cartweave.operators.relational.sets import array_fingerprint, fingerprint
from cartweave.settings import GenerationSettings, ItemsetLimits
from cartweave.sources.tables import Tables

# A client-specific rule: takes the itemsets of one config and returns those to keep.
ItemsetRule = Callable[[DataFrame], DataFrame]


def is_oversized(limits: ItemsetLimits) -> Column:
    """Return whether an itemset's ``item_count`` exceeds the maximum for its config."""
    oversized = F.lit(False)
    for config_id, max_items in limits.max_items.items():
        oversized |= (F.col("config_id") == config_id) & (
            F.col("item_count") > max_items
        )
    return oversized


def is_pruned(limits: ItemsetLimits) -> Column:
    """Return whether an itemset is infrequent or oversized. A null count triggers neither rule."""
    return (F.col("purchase_count") < limits.min_support) | is_oversized(limits)


def prune_itemsets(
    itemsets: DataFrame, limits: ItemsetLimits = ItemsetLimits()
) -> DataFrame:
    """Drop itemsets that are below the minimum support or above the size limit."""
    return delete_where(itemsets, is_pruned(limits))


def bundle_signatures(bundle_items: DataFrame) -> DataFrame:
    """Return each bundle's ``signature`` (ascending member ids) and size, including duplicates."""
    non_null_items = bundle_items.where(F.col(PRODUCT_ID_COL).isNotNull())
    return non_null_items.groupBy("bundle_id").agg(
        collect_comma_separated(PRODUCT_ID_COL, PRODUCT_ID_COL).alias("signature"),
        F.count("*").alias("member_count"),
    )


def match_existing_bundles(
    itemsets: DataFrame, bundles: DataFrame, bundle_items: DataFrame
) -> DataFrame:
    """Match each itemset to the oldest bundle in its config whose signature equals its id string.

    Order matters, since the first id is the anchor. Unmatched itemsets keep their
    ``existing_bundle_id``. Only ``bundles`` whose config has an itemset are fingerprinted.
    """
    bundles = semi_join(bundles.select("bundle_id", "config_id"), itemsets, "config_id")
    candidate_items = bundle_items.where(F.col(PRODUCT_ID_COL).isNotNull())
    candidate_items = skew_join(candidate_items, bundles, "bundle_id", "left_semi")
    oldest_bundles = (
        candidate_items.groupBy("bundle_id")
        .agg(fingerprint(PRODUCT_ID_COL).alias("content"))
        .join(bundles, "bundle_id")
        .groupBy("config_id", "content")
        .agg(F.min("bundle_id").alias("match"))
    )
    product_ids = F.split("frequent_item_set", ",").try_cast("array<bigint>")
    is_signature = format_id_list(product_ids) == F.col("frequent_item_set")
    fingerprinted = itemsets.withColumn(
        "content", F.when(is_signature, array_fingerprint(product_ids))
    )
    return (
        skew_join(fingerprinted, oldest_bundles, ["config_id", "content"], "left")
        .withColumn("existing_bundle_id", F.coalesce("match", "existing_bundle_id"))
        .select(itemsets.columns)
    )


def apply_config_rules(
    itemsets: DataFrame, rules: Mapping[int, ItemsetRule]
) -> DataFrame:
    """Apply each config's rule to its itemsets. Configs without a rule are left unchanged."""
    result = delete_where(itemsets, F.col("config_id").isin(list(rules)))
    for config_id, rule in rules.items():
        result = insert_rows(
            result, rule(itemsets.where(F.col("config_id") == config_id))
        )
    return result


def make_sellable_members_rule(products: DataFrame) -> ItemsetRule:
    """Create a rule that keeps itemsets with at least two distinct products, all of them sellable."""

    def filter_sellable_itemsets(itemsets: DataFrame) -> DataFrame:
        valid_itemsets = (
            skew_join(explode_itemsets(itemsets), products, PRODUCT_ID_COL, "left")
            .groupBy("fbp_id")
            .agg(
                F.bool_and(null_as_false(is_sellable())).alias("all_sellable"),
                (F.min(PRODUCT_ID_COL) < F.max(PRODUCT_ID_COL)).alias("has_two"),
            )
            .where(F.col("all_sellable") & F.col("has_two"))
        )
        return itemsets.join(valid_itemsets, "fbp_id", "left_semi")

    return filter_sellable_itemsets


def explode_itemsets(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets into one row per valid id, with its ``position``. Position 1 is the anchor."""
    exploded_ids = F.posexplode(parse_ids("frequent_item_set")).alias(
        "index", PRODUCT_ID_COL
    )
    return itemsets.select("fbp_id", "config_id", exploded_ids).select(
        "fbp_id", (F.col("index") + 1).alias("position"), "config_id", PRODUCT_ID_COL
    )


def score_itemsets(
    itemsets: DataFrame,
    tables: Tables,
    settings: GenerationSettings = GenerationSettings(),
) -> DataFrame:
    """Add each itemset's ``anchor_id`` and ``score``, the anchor's top bundle count plus an increment.

    Only bundles that contain the anchor and another catalog product count; if there are none, the
    score is null. All itemsets are scored against the same bundle snapshot, so increments do not
    compound and itemset order does not matter. Bundles without an anchor are not aggregated.
    """
    with_anchor = itemsets.withColumn(
        "anchor_id", F.get(parse_ids("frequent_item_set"), 0)
    )
    anchor_items = semi_join(
        tables.bundle_items,
        with_anchor.select("anchor_id").toDF(PRODUCT_ID_COL),
        PRODUCT_ID_COL,
    )
    candidate_items = semi_join(tables.bundle_items, anchor_items, "bundle_id")
    catalog_items = skew_join(
        candidate_items, tables.products, PRODUCT_ID_COL, "left_semi"
    )
    eligible_bundles = tables.bundles.where(
        F.col("bundle_type_id") != settings.ignored_type
    )
    bundle_stats = (
        catalog_items.groupBy("bundle_id")
        .agg(
            F.min(PRODUCT_ID_COL).alias("lowest"),
            F.max(PRODUCT_ID_COL).alias("highest"),
        )
        .join(eligible_bundles, "bundle_id")
    )
    has_other_product = (F.col("lowest") != F.col(PRODUCT_ID_COL)) | (
        F.col("highest") != F.col(PRODUCT_ID_COL)
    )
    scores = (
        skew_join(anchor_items, bundle_stats, "bundle_id")
        .where(has_other_product)
        .groupBy(F.col(PRODUCT_ID_COL).alias("anchor_id"))
        .agg((F.max("purchase_count") + settings.increment).alias("score"))
    )
    return skew_join(with_anchor, scores, "anchor_id", "left").select(
        *with_anchor.columns, "score"
    )
