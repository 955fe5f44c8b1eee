"""Queries that return machine learning model predictions."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.learning import categories, cold_start, demand, segments, uptake
from cartweave.queries.season import AS_OF, HOLDOUT_START, LAST_WEEK_START
from cartweave.sources.tables import Tables


def learn_bundle_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted purchase probability and actual outcome of each holdout offer."""
    return uptake.bundle_uptake(Tables.from_folder(spark, data_dir), HOLDOUT_START)


def learn_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every named product, so reports can cover uncategorized ones."""
    return categories.predict_categories(Tables.from_folder(spark, data_dir).products)


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments for bundle and coupon targeting."""
    return segments.customer_segments(
        Tables.from_folder(spark, data_dir).sale_orders, AS_OF
    )


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-ahead forecasts and actual orders per product for the season's last week."""
    tables = Tables.from_folder(spark, data_dir)
    return demand.forecast_demand(
        tables.sale_orders, tables.order_items, LAST_WEEK_START
    )


def learn_cold_start_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three initial bundle partners for each unbundled product added in the last week."""
    return cold_start.cold_start_bundles(
        Tables.from_folder(spark, data_dir), LAST_WEEK_START
    )
