"""Queries for cross-sell recommendations and their reports."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.functions import catalog
from cartweave.operators import (
    recommendation_baskets,
    recommendation_coverage,
    recommendation_reports,
    recommendations,
)
from cartweave.operators.entities import PRODUCT_ID_COL
from cartweave.plans import reporting
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import dry_run

# Price limits, in percent, evaluated by the parameter sweep.
TRIAL_PRICE_LIMITS = (0, 10, 20, 50, 100)


def effective_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price a shopper pays for each product."""
    products = Tables.from_folder(spark, data_dir).products
    return products.select(
        PRODUCT_ID_COL, catalog.effective_price().alias("effective_price")
    )


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time revenue of each sellable, visible product in each config's catalog."""
    revenue = recommendation_reports.compute_product_revenue(
        Tables.from_folder(spark, data_dir)
    )
    return revenue.select("config_id", PRODUCT_ID_COL, "revenue")


def anchor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each config's anchor products, for which recommendations are computed."""
    sellable_members = recommendations.get_sellable_members(
        Tables.from_folder(spark, data_dir)
    )
    return recommendations.get_anchor_products(sellable_members)


def affordable_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every anchor-partner pair that satisfies the price rule, before ranking."""
    sellable_members = recommendations.get_sellable_members(
        Tables.from_folder(spark, data_dir)
    )
    return recommendations.find_affordable_partners(materialize(sellable_members))


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of each product's top five affordable partners."""
    return dry_run(
        spark, data_dir, reporting.publish_recommendations
    ).top_recommendations


def recommendation_url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's partners as a list of URLs, for export to clients."""
    return dry_run(
        spark, data_dir, reporting.publish_url_report
    ).recommendation_url_report


def recommendation_name_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner names for each client product, for merchandisers to review."""
    return dry_run(
        spark, data_dir, reporting.publish_name_report
    ).recommendation_name_report


def revenue_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling products with their recommendations."""
    return dry_run(
        spark, data_dir, reporting.publish_cross_sell_reports
    ).revenue_coverage_report


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each catalog product has recommendations and, if not, the reason."""
    return recommendation_coverage.compute_catalog_coverage(
        Tables.from_folder(spark, data_dir)
    )


def price_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendation coverage at each price limit in ``TRIAL_PRICE_LIMITS``."""
    tables = Tables.from_folder(spark, data_dir)
    return recommendation_coverage.sweep_price_limits(tables, TRIAL_PRICE_LIMITS)


def cart_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five add-on products for each logged cart."""
    return recommendation_baskets.recommend_cart_add_ons(
        Tables.from_folder(spark, data_dir)
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often an order contains a product recommended for its first line."""
    return recommendation_baskets.compute_recommendation_hit_rate(
        Tables.from_folder(spark, data_dir)
    )
