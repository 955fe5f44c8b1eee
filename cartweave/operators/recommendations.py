"""Generate cross-sell recommendations for each product from the bundles that contain it.

An *anchor* is a product that gets recommendations. Its *partners* are the other sellable members
of its active bundles whose price exceeds its own by at most the config's limit. Products with the
same URL and name are indistinguishable to a shopper and are treated as one *listing*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import (
    PRICE_LIMIT,
    effective_price,
    is_active,
    is_sellable,
    price_ceiling,
)
from cartweave.functions.text import digest
from cartweave.operators.entities import PRODUCT_ID_COL, select_config_columns, members
from cartweave.operators.relational.joins import (
    PAIRWISE_LIMIT,
    semi_join,
    anti_join,
    skew_join,
    tiled_join,
)
from cartweave.operators.relational.ordering import top_k_per_group
from cartweave.operators.shortlists import (
    ANCHOR_KEY,
    PAIR_COLUMNS,
    shortlist_candidate_pairs,
)
from cartweave.settings import CrossSellSettings
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables


def get_sellable_members(
    tables: Tables, rules: CrossSellSettings = CrossSellSettings()
) -> DataFrame:
    """Return one row per active bundle and sellable member, with the member's effective price.

    ``makes_anchor`` flags members from the config's own feed in bundles within the size limit.
    """
    configs = select_config_columns(tables.configs, "feed_id", PRICE_LIMIT)
    bundles = tables.bundles.where(is_active()).join(configs, "config_id")
    bundles = bundles.withColumnRenamed("feed_id", "own_feed_id")
    # Hash the URL and name, which are too long to repeat in every pair.
    products = tables.products.withColumn(
        "listing", digest("product_url", "product_name")
    )
    is_within_size_limit = F.col("product_count") <= rules.max_bundle_size
    return (
        skew_join(
            skew_join(members(tables.bundle_items), bundles, "bundle_id"),
            products,
            PRODUCT_ID_COL,
        )
        .where(is_sellable())
        .select(
            "config_id",
            "bundle_id",
            "purchase_count",
            PRODUCT_ID_COL,
            "listing",
            effective_price().alias("price"),
            F.col(PRICE_LIMIT).alias("price_limit"),
            (is_within_size_limit & (F.col("feed_id") == F.col("own_feed_id"))).alias(
                "makes_anchor"
            ),
        )
    )


def get_anchor_products(sellable: DataFrame) -> DataFrame:
    """Return each config's anchors and their prices from the output of :func:`get_sellable_members`."""
    anchors = sellable.where("makes_anchor").withColumnRenamed(
        PRODUCT_ID_COL, "anchor_id"
    )
    return anchors.select(*ANCHOR_KEY, "price").distinct()


def get_anchor_memberships(sellable: DataFrame) -> DataFrame:
    """Return one row per anchor and bundle, including large ones, with the partner price ``ceiling``."""
    return semi_join(
        sellable, sellable.where("makes_anchor"), ["config_id", PRODUCT_ID_COL]
    ).select(
        "config_id",
        "bundle_id",
        "purchase_count",
        F.col(PRODUCT_ID_COL).alias("anchor_id"),
        F.col("price").alias("anchor_price"),
        price_ceiling(F.col("price"), F.col("price_limit")).alias("ceiling"),
    )


def get_partner_memberships(sellable: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each bundle's members as candidate partners, passing through ``extra_cols``."""
    return sellable.select(
        *extra_cols,
        "bundle_id",
        "listing",
        F.col(PRODUCT_ID_COL).alias("partner_id"),
        F.col("price").alias("partner_price"),
    )


def find_large_bundles(sellable: DataFrame) -> DataFrame:
    """Return the bundles whose member ``count`` is too high for a pairwise self-join."""
    return sellable.groupBy("bundle_id").count().where(F.col("count") > PAIRWISE_LIMIT)


def is_affordable_pair(ceiling: Column) -> Column:
    """Return whether the partner differs from the anchor and costs at most ``ceiling``."""
    is_different_product = F.col("partner_id") != F.col("anchor_id")
    return is_different_product & (F.col("partner_price") <= ceiling)


def find_affordable_partners(sellable: DataFrame) -> DataFrame:
    """Return all affordable pairs with their number of shared bundles and highest purchase count.

    ``sellable`` is read several times, so materialize it first.
    """
    return (
        tiled_join(
            get_partner_memberships(sellable),
            get_anchor_memberships(sellable),
            "bundle_id",
            "partner_id",
        )
        .where(is_affordable_pair(F.col("ceiling")))
        .groupBy(*ANCHOR_KEY, "partner_id", "anchor_price", "partner_price")
        .agg(
            F.count("*").alias("shared_bundles"),
            F.max("purchase_count").alias("best_purchase_count"),
        )
    )


def candidate_pairs(sellable: DataFrame, top_k: int) -> DataFrame:
    """Return affordable pairs, including all those needed to rank each anchor's ``top_k`` listings.

    ``sellable`` is read several times, so materialize it first.
    """
    anchors = get_anchor_memberships(sellable)
    partners = get_partner_memberships(sellable)
    large_bundles = find_large_bundles(sellable)

    def build_affordable_pairs(partner_memberships: DataFrame) -> DataFrame:
        pairs = anchors.join(partner_memberships, "bundle_id")
        return pairs.where(is_affordable_pair(F.col("ceiling"))).select(PAIR_COLUMNS)

    if large_bundles.isEmpty():
        return build_affordable_pairs(partners)
    small_bundle_pairs = materialize(
        build_affordable_pairs(anti_join(partners, large_bundles, "bundle_id"))
    )
    scored_partners = get_partner_memberships(sellable, "config_id", "purchase_count")
    large_bundle_pairs = shortlist_candidate_pairs(
        anchors, scored_partners, materialize(large_bundles), small_bundle_pairs, top_k
    )
    return small_bundle_pairs.union(
        large_bundle_pairs.where(F.col("partner_id") != F.col("anchor_id"))
    )


def rank_partners(
    tables: Tables, rules: CrossSellSettings = CrossSellSettings()
) -> DataFrame:
    """Return each anchor's top listings as ``rank``, ``partner_id`` and ``score``.

    A listing's score is the highest purchase count among the bundles it shares with the anchor.
    Each listing is represented by its lowest partner id, which is also the tiebreaker.
    """
    listings = (
        candidate_pairs(
            materialize(get_sellable_members(tables, rules)), rules.partners
        )
        .groupBy(*ANCHOR_KEY, "listing")
        .agg(
            F.min("partner_id").alias("partner_id"),
            F.max("purchase_count").alias("score"),
        )
    )
    top_listings = top_k_per_group(
        listings, ANCHOR_KEY, [F.desc("score"), "partner_id"], rules.partners
    )
    return top_listings.select(*ANCHOR_KEY, "rank", "partner_id", "score")


def top_recommendations(
    tables: Tables, rules: CrossSellSettings = CrossSellSettings()
) -> DataFrame:
    """Build the serving table: the output of :func:`rank_partners` with each partner's URL and name."""
    display_cols = ["product_url", "product_name"]
    listings = tables.products.select(
        F.col(PRODUCT_ID_COL).alias("partner_id"), *display_cols
    )
    enriched = skew_join(rank_partners(tables, rules), listings, "partner_id")
    return enriched.select(*ANCHOR_KEY, "rank", "partner_id", *display_cols, "score")


def recommendation_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two snapshots of the serving table, labelling each changed row with its ``change`` type."""
    join_keys = [*ANCHOR_KEY, "partner_id"]
    before, after = (
        df.select(*join_keys, "rank", "score").toDF(
            *join_keys, f"{prefix}_rank", f"{prefix}_score"
        )
        for prefix, df in (("old", old), ("new", new))
    )
    change_type = (
        F.when(F.isnull("old_rank"), "added")
        .when(F.isnull("new_rank"), "removed")
        .when(F.col("old_rank") != F.col("new_rank"), "moved")
        .when(~F.col("old_score").eqNullSafe(F.col("new_score")), "rescored")
    )
    value_cols = ["old_rank", "new_rank", "old_score", "new_score"]
    diff = before.join(after, join_keys, "full").select(
        *join_keys, change_type.alias("change"), *value_cols
    )
    return diff.dropna(subset="change")
