"""Create and update bundles from scored itemsets, mined itemsets and other configs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import ACTIVE, effective_price, is_active
from cartweave.functions.text import parse_ids
from cartweave.functions.times import audit_time
from cartweave.operators.entities import PRODUCT_ID_COL, select_config_columns, members
from cartweave.operators.relational.changes import delete_where
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.ordering import (
    AvailableIds,
    assign_surrogate_keys,
    get_latest_per_key,
)
from cartweave.operators.relational.sets import array_fingerprint, fingerprint


def build_bundle_updates(
    scored_itemsets: DataFrame, bundle_type: int, run_time: datetime | None
) -> DataFrame:
    """Build updates for existing bundles from matched itemsets, one row per bundle and config.

    Each bundle takes the highest score among its itemsets and is reactivated.
    """
    matched_itemsets = scored_itemsets.where(_is_bundle_update())
    return (
        matched_itemsets.groupBy(
            F.col("existing_bundle_id").alias("bundle_id"), "config_id"
        )
        .agg(F.max("score").alias("purchase_count"))
        .withColumns(
            {
                **_active_bundle_defaults(bundle_type),
                "last_action_date": audit_time(run_time),
            }
        )
    )


def build_bundles_from_itemsets(
    scored_itemsets: DataFrame, bundle_type: int, available_ids: AvailableIds
) -> DataFrame:
    """Create a bundle for each itemset that does not update an existing one.

    This includes matched itemsets without a positive score. IDs are assigned in itemset order, and
    the rows retain their ``fbp_id`` and ``frequent_item_set``.
    """
    new_bundles = delete_where(scored_itemsets, _is_bundle_update()).select(
        "fbp_id",
        "frequent_item_set",
        "config_id",
        F.col("item_count").alias("product_count"),
        F.col("score").alias("purchase_count"),
    )
    bundles_with_ids = assign_surrogate_keys(
        new_bundles, "bundle_id", available_ids, ["fbp_id"]
    )
    return bundles_with_ids.withColumns(_active_bundle_defaults(bundle_type))


def get_itemset_members(new_bundles: DataFrame) -> DataFrame:
    """Explode each new bundle's ``frequent_item_set`` into member rows, with the config ID."""
    member_id = F.explode(parse_ids("frequent_item_set")).alias(PRODUCT_ID_COL)
    return new_bundles.select("bundle_id", member_id, "config_id")


def match_mined_itemsets(
    mined_itemsets: DataFrame, bundles: DataFrame, bundle_items: DataFrame
) -> DataFrame:
    """Add the ``bundle_id`` of the config's oldest bundle with the same member set, if any."""
    oldest_bundles = (
        add_bundle_content_keys(bundles, bundle_items)
        .groupBy("config_id", "content")
        .agg(F.min("bundle_id").alias("bundle_id"))
    )
    keyed_itemsets = mined_itemsets.withColumn(
        "content", array_fingerprint(parse_ids("frequent_item_set"))
    )
    return keyed_itemsets.join(oldest_bundles, ["config_id", "content"], "left").drop(
        "content"
    )


def add_mined_bundle_values(matched_itemsets: DataFrame, bundle_type: int) -> DataFrame:
    """Add the bundle columns used for both inserts and updates to the mined itemsets."""
    with_product_count = matched_itemsets.withColumnRenamed(
        "item_count", "product_count"
    )
    return with_product_count.withColumns(_active_bundle_defaults(bundle_type))


def add_bundle_content_keys(bundles: DataFrame, bundle_items: DataFrame) -> DataFrame:
    """Add each bundle's member set ``size`` and ``content`` fingerprint, dropping empty bundles."""
    content_keys = (
        members(bundle_items)
        .groupBy("bundle_id")
        .agg(fingerprint(PRODUCT_ID_COL).alias("content"), F.count("*").alias("size"))
    )
    return bundles.join(content_keys, "bundle_id")


def cloned_bundles(
    bundles: DataFrame, target_configs: DataFrame, available_ids: AvailableIds
) -> DataFrame:
    """Clone the active bundles of each target config's ``source_config_id``.

    IDs are assigned in order of target config and source bundle. Clones retain their
    ``source_bundle_id`` and the target's ``feed_id``. ``product_count`` is copied unchanged, even
    if some members are missing from the target feed.
    """
    source_bundles = bundles.where(is_active()).select(
        F.col("bundle_id").alias("source_bundle_id"),
        F.col("config_id").alias("source_config_id"),
        "bundle_type_id",
        "product_count",
        "purchase_count",
        "status_code",
    )
    target_configs = select_config_columns(
        target_configs, "source_config_id", "feed_id"
    )
    clones = source_bundles.join(target_configs, "source_config_id")
    return assign_surrogate_keys(
        clones, "bundle_id", available_ids, ["config_id", "source_bundle_id"]
    )


def clone_bundle_members(
    clones: DataFrame, bundle_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Map source members to target feed products by shop product ID, with each clone's config."""
    source_items = bundle_items.withColumnRenamed("bundle_id", "source_bundle_id")
    cloned_items = skew_join(source_items, clones, "source_bundle_id")
    member_keys = skew_join(
        cloned_items, products.select(PRODUCT_ID_COL, "product_id"), PRODUCT_ID_COL
    )
    join_keys = ["feed_id", "product_id"]
    member_keys = member_keys.select("bundle_id", "config_id", *join_keys).distinct()
    return skew_join(member_keys, products, join_keys).select(
        "bundle_id", PRODUCT_ID_COL, "config_id"
    )


def diff_feed_catalogs(configs: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each cloned config's feed with its source, giving a ``state`` per shop product ID.

    Duplicate IDs within a feed are resolved to the latest product.
    """
    feed_products = products.where(F.col("product_id").isNotNull()).select(
        "feed_id", "product_id", PRODUCT_ID_COL, effective_price().alias("price")
    )
    source_feeds = configs.select("config_id", "feed_id").toDF(
        "source_config_id", "source_feed"
    )
    target_configs = configs.withColumnRenamed("feed_id", "target_feed")
    feed_pairs = target_configs.join(source_feeds, "source_config_id")
    join_keys = ["config_id", "product_id"]

    def get_catalog(side: str) -> DataFrame:
        catalog = feed_products.join(
            feed_pairs, F.col("feed_id") == F.col(f"{side}_feed")
        )
        latest = get_latest_per_key(
            catalog.select(*join_keys, PRODUCT_ID_COL, "price"),
            join_keys,
            PRODUCT_ID_COL,
        )
        return latest.toDF(*join_keys, f"{side}_id", f"{side}_price")

    state = (
        F.when(F.isnull("target_id"), "only_source")
        .when(F.isnull("source_id"), "only_target")
        .when(F.col("source_price") != F.col("target_price"), "price_differs")
        .otherwise("same")
    )
    return (
        get_catalog("source")
        .join(get_catalog("target"), join_keys, "full")
        .select(*join_keys, "source_id", "target_id", "source_price", "target_price")
        .withColumn("state", state)
    )


def _is_bundle_update() -> Column:
    return (F.col("existing_bundle_id") > 0) & (F.col("score") > 0)


def _active_bundle_defaults(bundle_type: int) -> dict[str, Column]:
    return {"bundle_type_id": F.lit(bundle_type), "status_code": F.lit(ACTIVE)}
