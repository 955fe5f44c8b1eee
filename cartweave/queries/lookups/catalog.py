"""Lookup queries for products and bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.catalog import (
    PRICE_LIMIT,
    effective_price,
    has_product_type,
    is_active,
    is_enabled,
    has_list_price,
)
from cartweave.functions.money import coalesce_zero, percentage
from cartweave.functions.text import collect_comma_separated
from cartweave.functions.times import audit_time
from cartweave.operators.entities import (
    ORDER_ID_COL,
    PRODUCT_ID_COL,
    select_config_columns,
    members,
)
from cartweave.operators.relational.changes import update_rows
from cartweave.operators.relational.joins import semi_join, anti_join, skew_join
from cartweave.operators.relational.ordering import top_k_per_group
from cartweave.queries.season import AS_OF
from cartweave.sources.schemas import CLIENT_PRODUCT_KEY
from cartweave.sources.tables import Tables


def bundle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``bundles`` table as stored."""
    return Tables.from_folder(spark, data_dir).bundles


def bundles_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bundles, sorted by config and then by descending purchase count."""
    bundles = bundle_catalog(spark, data_dir).select(
        "config_id", "purchase_count", "bundle_id"
    )
    return bundles.orderBy("config_id", F.desc("purchase_count"), "bundle_id")


def top_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each config's top five active bundles by purchase count."""
    active_bundles = bundle_catalog(spark, data_dir).where(is_active())
    ranked_bundles = top_k_per_group(
        active_bundles, "config_id", [F.desc("purchase_count"), "bundle_id"], 5
    )
    return ranked_bundles.select("config_id", "rank", "bundle_id", "purchase_count")


def bundle_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days since a job last updated each bundle, or null if it was never updated."""
    checked_at = audit_time(AS_OF).alias("checked_at")
    idle_days = F.datediff(F.to_date(checked_at), F.to_date("last_action_date")).alias(
        "idle_days"
    )
    return bundle_catalog(spark, data_dir).select("bundle_id", checked_at, idle_days)


def bundle_price_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's price limit, defaulting to 0 if its config is unknown or has no limit."""
    tables = Tables.from_folder(spark, data_dir)
    bundles = tables.bundles.join(
        select_config_columns(tables.configs, PRICE_LIMIT), "config_id", "left"
    )
    return bundles.select("bundle_id", coalesce_zero(PRICE_LIMIT).alias("price_limit"))


def corrected_bundle_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bundles, setting ``product_count`` to the actual count for those with members."""
    tables = Tables.from_folder(spark, data_dir)
    member_counts = members(tables.bundle_items).groupBy("bundle_id").count()
    return update_rows(
        tables.bundles, member_counts.toDF("bundle_id", "product_count"), "bundle_id"
    )


def bundle_member_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and effective price of each bundle member that exists in the catalog."""
    tables = Tables.from_folder(spark, data_dir)
    bundle_members = skew_join(
        members(tables.bundle_items), tables.bundles, "bundle_id"
    )
    return skew_join(bundle_members, tables.products, PRODUCT_ID_COL).select(
        "config_id",
        "bundle_id",
        PRODUCT_ID_COL,
        "product_name",
        effective_price().alias("price"),
    )


def bundle_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bundle's title from its comma-separated member names, ordered by product id."""
    members_by_bundle = bundle_member_details(spark, data_dir).groupBy("bundle_id")
    return members_by_bundle.agg(
        collect_comma_separated("product_name", PRODUCT_ID_COL).alias("title")
    )


def bundle_upsells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each bundle's cheapest member with every higher-priced member."""
    member_prices = bundle_member_details(spark, data_dir).select(
        "bundle_id", PRODUCT_ID_COL, "price"
    )
    cheapest_members = top_k_per_group(
        member_prices, "bundle_id", ["price", PRODUCT_ID_COL], 1
    ).drop("rank")
    pairs = skew_join(
        member_prices,
        cheapest_members.toDF("bundle_id", "entry_id", "entry_price"),
        "bundle_id",
    )
    return pairs.where(F.col("price") > F.col("entry_price"))


def itemset_leading_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text before each itemset's first comma, for debugging unexpected anchors."""
    return Tables.from_folder(spark, data_dir).itemsets.select(
        "fbp_id",
        F.locate(",", "frequent_item_set").alias("first_comma"),
        F.substring_index("frequent_item_set", ",", 1).alias("leading_token"),
    )


def bundleable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enabled products with a list price and a bundleable type (simple or configurable)."""
    products = Tables.from_folder(spark, data_dir).products
    is_bundleable = (
        is_enabled() & has_list_price() & has_product_type("simple", "configurable")
    )
    return products.where(is_bundleable).select(PRODUCT_ID_COL, "product_type", "price")


def products_in_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that belong to at least one bundle."""
    tables = Tables.from_folder(spark, data_dir)
    return semi_join(tables.products, tables.bundle_items, PRODUCT_ID_COL).select(
        PRODUCT_ID_COL, *CLIENT_PRODUCT_KEY
    )


def never_ordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that appear in none of their client's order lines."""
    tables = Tables.from_folder(spark, data_dir)
    order_lines = tables.order_items.join(tables.sale_orders, ORDER_ID_COL)
    return anti_join(tables.products, order_lines, CLIENT_PRODUCT_KEY).select(
        PRODUCT_ID_COL, *CLIENT_PRODUCT_KEY
    )


def shop_product_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative SKU and the catalog row count for each client product id."""
    grouped_products = Tables.from_folder(spark, data_dir).products.groupBy(
        CLIENT_PRODUCT_KEY
    )
    min_sku = F.min("product_sku").alias("product_sku")
    return grouped_products.agg(min_sku, F.count("*").alias("listings"))


def numeric_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-digit client product ids and whether each can be cast to long losslessly."""
    numeric_id = F.col("product_id").try_cast("long")
    is_lossless = numeric_id.cast("string").eqNullSafe(F.col("product_id"))
    products = Tables.from_folder(spark, data_dir).products
    return products.where(F.col("product_id").rlike(r"\A[0-9]+\z")).select(
        PRODUCT_ID_COL,
        "product_id",
        numeric_id.alias("as_number"),
        is_lossless.alias("survives"),
    )


def product_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's maximum product name length in characters and bytes, to size export fields."""
    products_by_feed = Tables.from_folder(spark, data_dir).products.groupBy("feed_id")
    return products_by_feed.agg(
        F.max(F.char_length("product_name")).alias("max_characters"),
        F.max(F.octet_length("product_name")).alias("max_bytes"),
    )


def special_price_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markdown from list price to special price, negative if the special price is higher."""
    special_price_products = Tables.from_folder(spark, data_dir).products.where(
        F.col("special_price") > 0
    )
    markdown = F.col("price") - F.col("special_price")
    markdown_pct = percentage(markdown, F.col("price"))
    return special_price_products.select(
        PRODUCT_ID_COL, markdown.alias("markdown"), markdown_pct.alias("markdown_pct")
    )
