"""Merchandising reports on cross-sell recommendations.

``recommendations`` is always the result of :func:`.recommendations.top_recommendations`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import is_sellable, is_visible
from cartweave.functions.money import line_total, total
from cartweave.functions.text import collect_comma_separated
from cartweave.operators.entities import (
    ORDER_ID_COL,
    PRODUCT_ID_COL,
    select_config_columns,
)
from cartweave.operators.recommendations import ANCHOR_KEY
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.ordering import rank_within_group
from cartweave.sources.schemas import CLIENT_PRODUCT_KEY
from cartweave.sources.tables import Tables


def compute_shop_product_revenue(
    sale_orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Compute all-time ``revenue`` per shop product id, including orders of any status."""
    line_items = order_items.where(F.col("product_id").isNotNull())
    sales = line_items.join(sale_orders.select(ORDER_ID_COL, "client_id"), ORDER_ID_COL)
    return sales.groupBy(CLIENT_PRODUCT_KEY).agg(total(line_total()).alias("revenue"))


def compute_product_revenue(tables: Tables) -> DataFrame:
    """Compute ``revenue`` per config for each sellable, visible product that has been ordered."""
    config_feeds = select_config_columns(tables.configs, "client_id", "feed_id")
    config_products = tables.products.join(config_feeds, ["client_id", "feed_id"])
    revenue = compute_shop_product_revenue(tables.sale_orders, tables.order_items)
    return skew_join(
        config_products.where(is_sellable() & is_visible()), revenue, CLIENT_PRODUCT_KEY
    ).select(
        "config_id",
        PRODUCT_ID_COL,
        "product_id",
        "product_name",
        "product_url",
        "revenue",
    )


def build_url_report(recommendations: DataFrame, products: DataFrame) -> DataFrame:
    """List each anchor's URL with its partners' URLs in rank order."""
    partner_lists = _collect_partner_lists(recommendations, "product_url")
    return partner_lists.join(products, PRODUCT_ID_COL).select(
        "config_id", PRODUCT_ID_COL, "product_url", "bundle_list"
    )


def build_name_report(recommendations: DataFrame, products: DataFrame) -> DataFrame:
    """List partner names per shop product. Anchors duplicated in a feed are merged into one row."""
    partner_names = recommendations.select(
        "config_id",
        F.col("anchor_id").alias(PRODUCT_ID_COL),
        "rank",
        F.col("product_name").alias("partner_name"),
    )
    return (
        partner_names.join(products, PRODUCT_ID_COL)
        .groupBy("config_id", "product_id", "product_name", "product_url")
        .agg(
            F.min("product_sku").alias("product_sku"),
            collect_comma_separated("partner_name", PRODUCT_ID_COL, "rank").alias(
                "bundle_list"
            ),
        )
        .select(
            "config_id",
            "product_id",
            "product_sku",
            "product_name",
            "product_url",
            "bundle_list",
        )
    )


def revenue_coverage_report(
    revenue: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Rank :func:`compute_product_revenue` rows per config and add partner names (null if none)."""
    partner_lists = _collect_partner_lists(recommendations, "product_name")
    enriched = revenue.join(partner_lists, ["config_id", PRODUCT_ID_COL], "left")
    return rank_within_group(
        enriched, "config_id", [F.desc("revenue"), PRODUCT_ID_COL], "revenue_rank"
    ).select(
        "config_id",
        PRODUCT_ID_COL,
        "revenue_rank",
        "product_id",
        "product_name",
        "product_url",
        "revenue",
        "bundle_list",
    )


def _collect_partner_lists(recommendations: DataFrame, value_col: str) -> DataFrame:
    partner_lists = recommendations.groupBy(ANCHOR_KEY).agg(
        collect_comma_separated(value_col, "rank").alias("bundle_list")
    )
    return partner_lists.withColumnRenamed("anchor_id", PRODUCT_ID_COL)
