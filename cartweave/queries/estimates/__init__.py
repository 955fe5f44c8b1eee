"""Approximate queries with stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.operators import experiment_statistics, sketches
from cartweave.plans import reporting
from cartweave.queries.season import EXPERIMENT
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import dry_run


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per product, a metric that repeated crawler views cannot inflate."""
    return sketches.estimate_product_reach(
        Tables.from_folder(spark, data_dir).bundle_requests
    )


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's distinct visitors per day and over a rolling seven-day window."""
    return dry_run(spark, data_dir, reporting.summarize_visitors).rolling_visitors


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's median and tail order value quantiles, which are robust to outliers."""
    return sketches.estimate_order_value_quantiles(
        Tables.from_folder(spark, data_dir).sale_orders
    )


def approx_heavy_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (likely crawlers): visitors who send at least 1% of a client's requests."""
    return sketches.find_heavy_hitter_visitors(
        Tables.from_folder(spark, data_dir).bundle_requests
    )


def bootstrap_aov_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the cohorts' difference in average order value."""
    orders = Tables.from_folder(spark, data_dir).sale_orders
    return experiment_statistics.bootstrap_order_value_interval(orders, EXPERIMENT)
