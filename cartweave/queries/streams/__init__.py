"""Queries that replay stored tables through the streaming jobs and return the final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Warehouse
from cartweave.streaming import sales, sessions, traffic, uploads
from cartweave.streaming.replay import replay


def stream_product_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running impression counts per product."""
    after = _replay_stream(
        spark, data_dir, traffic.start_product_impressions, "bundle_requests"
    )
    return traffic.IMPRESSIONS.read(after)


def stream_cohort_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated visitor-product exposures."""
    after = _replay_stream(
        spark, data_dir, traffic.start_cohort_exposures, "bundle_requests"
    )
    return traffic.EXPOSURES.read(after)


def stream_hourly_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundle fill rate of treatment-group product pages by client and hour."""
    after = _replay_stream(
        spark, data_dir, traffic.start_hourly_fill_rate, "bundle_requests"
    )
    return traffic.FILL_RATES.read(after)


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor sessions with the number of times bundles were shown in each."""
    after = _replay_stream(
        spark, data_dir, sessions.start_visitor_sessions, "bundle_requests"
    )
    return sessions.SESSIONS.read(after)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each uploaded order."""
    after = _replay_stream(spark, data_dir, uploads.start_order_upsert, "staged_orders")
    return uploads.ORDER_STATES.read(after)


def stream_upload_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded order is complete or still missing its header or line items."""
    after = _replay_stream(
        spark, data_dir, uploads.start_upload_assembly, "staged_orders", "staged_items"
    )
    return uploads.ASSEMBLED_UPLOADS.read(after)


def stream_offer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the bundle offers its visitor saw in the preceding 24 hours."""
    source_tables = "bundle_requests", "sale_orders"
    after = _replay_stream(
        spark, data_dir, sales.start_offer_attribution, *source_tables
    )
    return after[sales.OFFER_MATCHES]


def stream_bundle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and discount totals per bundle."""
    after = _replay_stream(spark, data_dir, sales.start_bundle_sales, "bundle_orders")
    return sales.BUNDLE_TOTALS.read(after)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    start_queries: Callable[..., list[StreamingQuery]],
    *table_names: str
) -> Tables:
    return replay(
        Warehouse.scratch(spark, data_dir), start_queries, data_dir, table_names
    )
