"""Generate top-k candidate pairs for large bundles without a full self-join.

The price range up to a ceiling decomposes into aligned power-of-two bands, one per set bit of the
ceiling. Each band keeps only its top entries, and an anchor joins to the bands within its ceiling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.operators.relational.joins import (
    semi_join,
    anti_join,
    skew_join,
    tiled_join,
)
from cartweave.operators.relational.ordering import running_max, top_k_per_group
from cartweave.operators.relational.sets import fingerprint
from cartweave.sources.scratch import materialize

ANCHOR_KEY = ["config_id", "anchor_id"]
PAIR_COLUMNS = [*ANCHOR_KEY, "listing", "partner_id", "purchase_count"]

# Upper bound on any decimal(12,4) price, in ten-thousandths.
_MAX_PRICE_UNITS = 2**40 - 1
_LISTING_KEY = ["config_id", "listing"]
_BAND_KEY = ["bit", "band"]


def shortlist_candidate_pairs(
    anchors: DataFrame,
    partners: DataFrame,
    large_bundles: DataFrame,
    other_pairs: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return enough pairs from ``large_bundles`` to rank each anchor's ``top_k`` listings.

    ``other_pairs`` holds the pairs from the remaining bundles. Each shortlist keeps one extra
    entry, because it may include the anchor itself.
    """
    has_multiple_products = F.min("partner_id") != F.max("partner_id")
    shared_listings = (
        partners.groupBy(_LISTING_KEY)
        .agg(has_multiple_products.alias("is_shared"))
        .where("is_shared")
    )
    large_anchors, large_partners = (
        semi_join(df, large_bundles, "bundle_id") for df in (anchors, partners)
    )

    # Members of a bundle have the same score, so only the lowest ids matter for unshared listings.
    band_key = ["bundle_id", *_BAND_KEY]
    unshared_bands = _get_partner_price_bands(
        anti_join(large_partners, shared_listings, _LISTING_KEY)
    )
    top_partners = top_k_per_group(unshared_bands, band_key, ["partner_id"], top_k + 1)
    pairs = skew_join(
        _get_anchor_ceiling_bands(large_anchors),
        top_partners.select(*band_key, "listing", "partner_id"),
        band_key,
    )
    shared_partners = materialize(
        semi_join(large_partners, shared_listings, _LISTING_KEY)
    )
    if shared_partners.isEmpty():
        return pairs.select(PAIR_COLUMNS)
    return pairs.select(PAIR_COLUMNS).union(
        _get_shared_listing_pairs(
            large_anchors, shared_partners, other_pairs, top_k + 1
        )
    )


def _get_shared_listing_pairs(
    anchors: DataFrame, shared_partners: DataFrame, other_pairs: DataFrame, top_k: int
) -> DataFrame:
    """Return candidate pairs for listings that are shared by several products.

    A shared listing can get its id from one bundle and its score from another, so each anchor's
    large bundles are pooled into one set, whose fingerprint is ``circle``. Listings are shortlisted
    first, and the lowest ids and highest scores are looked up only for those candidates.
    """
    bundle_sets = anchors.groupBy(*ANCHOR_KEY, "ceiling").agg(
        fingerprint("bundle_id").alias("circle")
    )
    bundle_sets = materialize(bundle_sets)
    pooled_bundles = (
        skew_join(anchors, bundle_sets, ANCHOR_KEY)
        .select("circle", "bundle_id")
        .distinct()
    )
    pooled_partners = materialize(
        tiled_join(shared_partners, pooled_bundles, "bundle_id", spread_by="partner_id")
        .groupBy("circle", "listing", "partner_id", "partner_price")
        .agg(F.max("purchase_count").alias("purchase_count"))
    )
    anchor_bands = _get_anchor_ceiling_bands(bundle_sets)
    listing_band_key = ["circle", "listing", *_BAND_KEY]
    band_matches = skew_join(
        anchor_bands,
        _get_band_representatives(pooled_partners, top_k),
        ["circle", *_BAND_KEY],
    )
    candidates = _get_top_listings(band_matches, ANCHOR_KEY, top_k).select(
        *ANCHOR_KEY, "listing"
    )
    candidates = candidates.union(other_pairs.select(*ANCHOR_KEY, "listing")).distinct()
    top_by_id, top_by_score = (
        top_k_per_group(
            _get_partner_price_bands(pooled_partners), listing_band_key, order_by, 2
        )
        for order_by in (["partner_id"], [F.desc("purchase_count"), "partner_id"])
    )
    candidate_bands = skew_join(candidates, anchor_bands, ANCHOR_KEY)
    return skew_join(
        candidate_bands, top_by_id.union(top_by_score), listing_band_key
    ).select(PAIR_COLUMNS)


def _get_band_representatives(pooled_partners: DataFrame, top_k: int) -> DataFrame:
    """Return the top listings per band, using each listing's cumulative best score and lowest id.

    A ceiling that covers a product also covers the cheaper products of the same listing, so the
    product can represent them.
    """

    def apply_running_max(df: DataFrame, column: str) -> DataFrame:
        with_max = running_max(
            df, ["circle", "listing"], ["partner_price", "partner_id"], column
        )
        return with_max.withColumn(column, F.col("running_max")).drop("running_max")

    inverted = pooled_partners.withColumn("inverted_id", F.bitwise_not("partner_id"))
    cumulative = apply_running_max(
        apply_running_max(inverted, "purchase_count"), "inverted_id"
    )
    entries = _get_partner_price_bands(
        cumulative.withColumn("partner_id", F.bitwise_not("inverted_id"))
    )
    return _get_top_listings(entries, ["circle", *_BAND_KEY], top_k)


def _get_top_listings(entries: DataFrame, keys: Sequence[str], top_k: int) -> DataFrame:
    listings = entries.groupBy(*keys, "listing").agg(
        F.min("partner_id").alias("partner_id"),
        F.max("purchase_count").alias("purchase_count"),
    )
    return top_k_per_group(
        listings, keys, [F.desc("purchase_count"), "partner_id"], top_k
    )


def _get_partner_price_bands(partners: DataFrame) -> DataFrame:
    return _explode_price_bands(partners, F.col("partner_price") * 10_000, bit_value=0)


def _get_anchor_ceiling_bands(anchors: DataFrame) -> DataFrame:
    exclusive_ceiling = F.least(
        F.greatest(F.col("ceiling") * 10_000 + 1, F.lit(0)), F.lit(_MAX_PRICE_UNITS)
    )
    return _explode_price_bands(anchors, exclusive_ceiling, bit_value=1)


def _explode_price_bands(
    df: DataFrame, price_units: Column, bit_value: int
) -> DataFrame:
    """Return one row per price ``bit`` equal to ``bit_value``, with the higher bits as ``band``.

    ``a < b`` if and only if they share a ``(bit, band)`` where ``a`` has a 0 and ``b`` has a 1.
    """
    bit_positions = F.explode(
        F.sequence(F.lit(0), F.lit(_MAX_PRICE_UNITS.bit_length() - 1))
    )
    return (
        df.withColumn("_units", price_units.cast("long"))
        .withColumn("bit", bit_positions)
        .where(F.getbit("_units", "bit") == bit_value)
        .withColumn("band", F.expr("shiftright(_units, bit + 1)"))
        .drop("_units")
    )
