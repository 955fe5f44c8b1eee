"""Cold-start bundle recommendations for new products with no sales history.

Existing bundles are used to estimate how often members share a brand (the first word of the name),
a category, both or neither, and how close their prices are. These statistics give the likelihood
of each product in the feed being bundled with a new product.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import (
    PRICE_LIMIT,
    effective_price,
    is_sellable,
    price_ceiling,
)
from cartweave.functions.text import words
from cartweave.functions.times import timestamp_ntz_lit
from cartweave.learning.features import main_category
from cartweave.operators.entities import (
    PRODUCT_ID_COL,
    get_active_members,
    get_bundled_products,
    select_config_columns,
)
from cartweave.operators.recommendations import ANCHOR_KEY
from cartweave.operators.relational.joins import (
    broadcast_if_small,
    flag_matches,
    skew_join,
)
from cartweave.operators.relational.ordering import rank_within_group, top_k_per_group
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables

# Similarity levels, most specific first, mapped to the attributes that two products must share.
SIMILARITY_LEVELS = {
    "brand_and_category": ("brand", "category"),
    "brand": ("brand",),
    "category": ("category",),
    "feed": (),
}

_PEER_GROUP_KEYS = ["config_id", "kinship", "traits"]


def cold_start_bundles(
    tables: Tables, created_since: datetime, k: int = 3
) -> DataFrame:
    """Return the top ``k`` partners within the price limit for new, sellable, unbundled products.

    Products with the same attributes form a peer group. Within a group, the likelihood decreases
    with price distance, so only the ``k`` nearest products on each side by price are candidates.
    """
    products_df = materialize(_build_product_profiles(tables, created_since))
    members_df = get_active_members(tables.bundles, tables.bundle_items)
    model_df = _fit_similarity_levels(products_df, members_df)

    peer_groups = F.inline(
        F.array(
            [
                _peer_group(level, attributes)
                for level, attributes in SIMILARITY_LEVELS.items()
            ]
        )
    )
    peers_df = products_df.select("*", peer_groups).where(F.isnotnull("traits"))
    peers_df = rank_within_group(
        peers_df, _PEER_GROUP_KEYS, ["price", PRODUCT_ID_COL], "place"
    )
    peer_counts_df = peers_df.groupBy(_PEER_GROUP_KEYS).agg(
        (F.count("*") - 1).alias("others")
    )
    price_rank = F.col("place")
    anchors_df = skew_join(
        peers_df.where("needs_bundle"), peer_counts_df, _PEER_GROUP_KEYS
    ).select(
        *_PEER_GROUP_KEYS,
        F.explode(
            F.array_remove(F.sequence(price_rank - k, price_rank + k), price_rank)
        ).alias("place"),
        F.col(PRODUCT_ID_COL).alias("anchor_id"),
        F.col("price").alias("anchor_price"),
        "ceiling",
        "others",
    )
    price_similarity = F.exp(
        -_log_price_distance("price", "anchor_price") / F.col("price_spread")
    )
    likelihood = F.col("share") / F.col("others") * price_similarity
    candidates_df = (
        anchors_df.join(
            peers_df.select(*_PEER_GROUP_KEYS, "place", PRODUCT_ID_COL, "price"),
            [*_PEER_GROUP_KEYS, "place"],
        )
        .where(F.col("price") <= F.col("ceiling"))
        .join(broadcast_if_small(model_df), "kinship")
        .groupBy(*ANCHOR_KEY, F.col(PRODUCT_ID_COL).alias("partner_id"))
        .agg(F.max(F.struct(likelihood.alias("score"), "kinship")).alias("best"))
        .select(*ANCHOR_KEY, "partner_id", "best.*")
    )
    top_partners_df = top_k_per_group(
        candidates_df, ANCHOR_KEY, [F.desc("score"), "partner_id"], k
    )
    return top_partners_df.select(*ANCHOR_KEY, "rank", "partner_id", "kinship", "score")


def _build_product_profiles(tables: Tables, created_since: datetime) -> DataFrame:
    """Return the sellable products in each config's feed with their brand, category and price."""
    configs_df = select_config_columns(tables.configs, "feed_id", PRICE_LIMIT)
    sellable_df = tables.products.join(configs_df, "feed_id").where(is_sellable())
    bundled_df = get_bundled_products(tables.bundles, tables.bundle_items)
    is_new = F.col("created_date") >= timestamp_ntz_lit(created_since)
    return flag_matches(
        sellable_df, bundled_df, ["config_id", PRODUCT_ID_COL], "is_bundled"
    ).select(
        "config_id",
        PRODUCT_ID_COL,
        F.get(words("product_name"), 0).alias("brand"),
        main_category().cast("string").alias("category"),
        effective_price().alias("price"),
        price_ceiling(effective_price(), F.col(PRICE_LIMIT)).alias("ceiling"),
        (is_new & ~F.col("is_bundled")).alias("needs_bundle"),
    )


def _fit_similarity_levels(products_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Estimate ``share`` and ``price_spread`` for each similarity level.

    Each bundle member is paired with the member that has the lowest product id in its bundle.
    """
    member_profiles_df = skew_join(
        members_df, products_df, ["config_id", PRODUCT_ID_COL]
    )
    profile = F.struct(PRODUCT_ID_COL, "brand", "category", "price")
    first_members_df = member_profiles_df.groupBy("bundle_id").agg(
        F.min(profile).alias("first")
    )

    def matches_first_member(attributes: tuple[str, ...]) -> Column:
        all_match = F.lit(True)
        for attribute in attributes:
            all_match &= F.col(attribute) == F.col("first")[attribute]
        return all_match

    closest_level = F.coalesce(
        *(
            F.when(matches_first_member(attributes), level)
            for level, attributes in SIMILARITY_LEVELS.items()
        )
    )
    # Add-one smoothing keeps the spread positive even if all prices are equal.
    price_spread = (F.sum(_log_price_distance("price", "first.price")) + 1) / (
        F.count("*") + 1
    )
    level_stats_df = (
        skew_join(member_profiles_df, first_members_df, "bundle_id")
        .where(F.col(PRODUCT_ID_COL) != F.col("first")[PRODUCT_ID_COL])
        .groupBy(closest_level.alias("kinship"))
        .agg(F.count("*").alias("pairs"), price_spread.alias("price_spread"))
    )
    level_stats_df = materialize(level_stats_df)
    return level_stats_df.withColumn(
        "share", F.col("pairs") / level_stats_df.agg(F.sum("pairs")).scalar()
    )


def _peer_group(level: str, attributes: tuple[str, ...]) -> Column:
    """Build the peer group key for a similarity level. ``traits`` is null if any attribute is."""
    values = F.array(*attributes).cast("array<string>")
    is_complete = F.forall(values, lambda value: value.isNotNull())
    return F.struct(
        F.lit(level).alias("kinship"), F.when(is_complete, values).alias("traits")
    )


def _log_price_distance(price_col: str, other_price_col: str) -> Column:
    return F.abs(F.log(price_col) - F.log(other_price_col))
