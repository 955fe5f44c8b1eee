"""Identify candidate products for bundling from visitor browsing activity."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartweave.functions.catalog import has_product_type, is_enabled
from cartweave.functions.logic import null_as_false
from cartweave.functions.shoppers import CART_PAGE, is_accepted_order, is_page_type
from cartweave.functions.text import is_non_empty, tokens
from cartweave.functions.times import timestamp_ntz_lit, week_start
from cartweave.operators.entities import (
    PRODUCT_ID_COL,
    VISITOR_KEY,
    get_bundled_products,
    select_config_columns,
    get_last_order_times,
    get_product_views,
    get_visitor_requests,
)
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.ordering import get_latest_per_key, top_k_per_group
from cartweave.operators.relational.temporal import with_predecessors
from cartweave.settings import SESSION_GAP
from cartweave.sources.schemas import CLIENT_PRODUCT_KEY
from cartweave.sources.tables import Tables


def count_product_impressions(requests: DataFrame) -> DataFrame:
    """Count all-time views per shop product, with the first and last view times.

    Supports both batch and streaming DataFrames.
    """
    return (
        get_product_views(requests)
        .groupBy(CLIENT_PRODUCT_KEY)
        .agg(
            F.count("*").alias("impression_count"),
            F.min("search_date").alias("first_seen"),
            F.max("search_date").alias("last_seen"),
        )
    )


def new_unbundled_products(
    tables: Tables, created_since: datetime, limit: int = 100
) -> DataFrame:
    """Return each config's most viewed new products that are eligible but not yet bundled.

    Products excluded by any config are dropped. A product must have at least one allowed category.
    """
    configurable_flag = F.col("configurable_product_bundles_allowed")
    is_allowed_type = ((configurable_flag == 0) & has_product_type("simple")) | (
        (configurable_flag == 1) & has_product_type("simple", "configurable")
    )
    excluded_categories = F.coalesce("excluded_category_ids", F.array())
    allowed_categories = F.array_except(
        F.array_compact("category_ids"), excluded_categories
    )
    configs = select_config_columns(
        tables.configs,
        "client_id",
        "feed_id",
        "configurable_product_bundles_allowed",
        "excluded_category_ids",
    )
    candidates = (
        tables.products.where(
            is_enabled() & (F.col("created_date") >= timestamp_ntz_lit(created_since))
        )
        .where(F.zeroifnull(F.array_size(F.array_compact("excluded_config_ids"))) == 0)
        .join(configs, ["client_id", "feed_id"])
        .where(is_allowed_type & (F.array_size(allowed_categories) > 0))
    )
    bundled = get_bundled_products(tables.bundles, tables.bundle_items)
    unbundled = candidates.join(bundled, ["config_id", PRODUCT_ID_COL], "left_anti")
    output_columns = ["product_name", "product_url", "impression_count"]
    viewed = skew_join(
        unbundled, count_product_impressions(tables.bundle_requests), CLIENT_PRODUCT_KEY
    )
    sort_order = [F.desc("impression_count"), "product_url", "product_name"]
    top_products = top_k_per_group(
        viewed.select("config_id", *output_columns).distinct(),
        "config_id",
        sort_order,
        limit,
    )
    return top_products.select("config_id", "rank", *output_columns)


def find_trending_products(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Find the products with the largest week-over-week increase in views, per shop and week."""
    views = get_product_views(requests).where(
        is_non_empty("product_id") & F.isnotnull("search_date")
    )
    week = week_start(F.to_date("search_date")).alias("week_start")
    weekly_views = views.groupBy(*CLIENT_PRODUCT_KEY, week).agg(
        F.count("*").alias("view_count")
    )
    product_window = Window.partitionBy(CLIENT_PRODUCT_KEY).orderBy(
        F.unix_date("week_start")
    )
    previous_count = F.zeroifnull(
        F.sum("view_count").over(product_window.rangeBetween(-7, -7))
    )
    trending = (
        weekly_views.withColumn("previous_count", previous_count)
        .withColumn("gain", F.col("view_count") - F.col("previous_count"))
        .where(F.col("gain") > 0)
    )
    shop_week_key = ["client_id", "week_start"]
    top_products = top_k_per_group(
        trending, shop_week_key, [F.desc("gain"), "product_id"], limit
    )
    return top_products.select(
        *shop_week_key, "rank", "product_id", "view_count", "previous_count", "gain"
    )


def count_abandoned_products(requests: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Count total and ``abandoned`` ``carts`` per shop product, using each visitor's latest cart.

    Frequently abandoned products are candidates for a bundle discount.
    """
    carts = get_visitor_requests(
        requests.where(is_page_type(CART_PAGE) & F.isnotnull("search_date"))
    )
    latest_carts = get_latest_per_key(
        carts.select(*VISITOR_KEY, "id", "search_date", "product_ids"),
        VISITOR_KEY,
        F.struct("search_date", "id"),
    )
    was_ordered = null_as_false(F.col("last_order") >= F.col("search_date"))
    return (
        latest_carts.join(
            get_last_order_times(sale_orders.where(is_accepted_order())),
            VISITOR_KEY,
            "left",
        )
        .withColumn("product_id", F.explode(F.array_distinct(tokens("product_ids"))))
        .groupBy(CLIENT_PRODUCT_KEY)
        .agg(F.count("*").alias("carts"), F.count_if(~was_ordered).alias("abandoned"))
    )


def get_identified_views(requests: DataFrame) -> DataFrame:
    """Return product views that have a shop, visitor, product and timestamp."""
    views = get_visitor_requests(get_product_views(requests))
    valid_views = views.where(is_non_empty("product_id") & F.isnotnull("search_date"))
    return valid_views.select("id", *VISITOR_KEY, "search_date", "product_id")


def get_view_transitions(
    views: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return views whose product differs from the visitor's ``previous`` one within ``max_gap``."""
    with_previous = with_predecessors(
        views, VISITOR_KEY, "search_date", "id", "product_id", max_gap
    )
    return with_previous.where(F.col("previous") != F.col("product_id"))


def rank_next_viewed_products(
    requests: DataFrame, limit: int = 5, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Rank the products viewed immediately after each product by distinct visitor count."""
    transition_counts = (
        get_view_transitions(get_identified_views(requests), max_gap)
        .select(*VISITOR_KEY, "previous", "product_id")
        .toDF(*VISITOR_KEY, "product_id", "next_product_id")
        .groupBy(*CLIENT_PRODUCT_KEY, "next_product_id")
        .agg(F.count_distinct("visitor_id").alias("visitors"))
    )
    top_products = top_k_per_group(
        transition_counts,
        CLIENT_PRODUCT_KEY,
        [F.desc("visitors"), "next_product_id"],
        limit,
    )
    return top_products.select(
        *CLIENT_PRODUCT_KEY, "rank", "next_product_id", "visitors"
    )
