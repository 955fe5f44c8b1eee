"""Queries that identify candidate products for bundling from browsing behavior."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.operators import discovery
from cartweave.plans import reporting
from cartweave.queries.season import LAST_WEEK_START
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import dry_run


def product_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the all-time page views of each client product."""
    requests = Tables.from_folder(spark, data_dir).bundle_requests
    return discovery.count_product_impressions(requests).drop("first_seen", "last_seen")


def new_unbundled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each config's 100 most viewed unbundled products created in the last week."""
    output_tables = dry_run(
        spark, data_dir, reporting.publish_new_products, created_since=LAST_WEEK_START
    )
    return output_tables.new_unbundled_products


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by growth in views, per client and week."""
    return discovery.find_trending_products(
        Tables.from_folder(spark, data_dir).bundle_requests
    )


def abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each product was in a visitor's last cart and how often it was abandoned."""
    tables = Tables.from_folder(spark, data_dir)
    return discovery.count_abandoned_products(
        tables.bundle_requests, tables.sale_orders
    )


def next_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often viewed next after each product."""
    return discovery.rank_next_viewed_products(
        Tables.from_folder(spark, data_dir).bundle_requests
    )
