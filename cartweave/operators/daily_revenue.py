"""Aggregate revenue per shop and business day, using only the latest version of each order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.money import sum_or_zero
from cartweave.functions.shoppers import is_accepted_order
from cartweave.functions.times import business_date
from cartweave.operators.entities import ORDER_ID_COL
from cartweave.operators.relational.joins import semi_join, anti_join
from cartweave.operators.relational.ordering import get_latest_per_key
from cartweave.sources.schemas import CLIENT_ORDER_KEY
from cartweave.sources.scratch import materialize

SHOP_DAY_KEY = ["client_id", "order_date"]


def daily_revenue(sale_orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` and ``revenue`` per shop and day from the loaded orders."""
    return _aggregate_daily_revenue(
        _get_order_versions(sale_orders, ORDER_ID_COL, is_upload=False)
    )


def recompute_daily_revenue(
    existing_revenue: DataFrame, sale_orders: DataFrame, staged_orders: DataFrame
) -> DataFrame:
    """Update the revenue table for every day affected by any version of an uploaded order.

    Days are recomputed rather than adjusted, so reapplying the same uploads is idempotent.
    """
    uploads = _get_order_versions(staged_orders, "id", is_upload=True)
    versions = _get_order_versions(
        sale_orders, ORDER_ID_COL, is_upload=False
    ).unionByName(uploads)
    affected_days = (
        semi_join(versions, uploads, CLIENT_ORDER_KEY)
        .select(SHOP_DAY_KEY)
        .dropna()
        .distinct()
    )
    affected_days = materialize(affected_days)
    affected_versions = semi_join(
        versions, semi_join(versions, affected_days, SHOP_DAY_KEY), CLIENT_ORDER_KEY
    )
    recomputed = semi_join(
        _aggregate_daily_revenue(affected_versions), affected_days, SHOP_DAY_KEY
    )
    return anti_join(existing_revenue, affected_days, SHOP_DAY_KEY).unionByName(
        recomputed
    )


def _get_order_versions(
    orders: DataFrame, id_column: str, is_upload: bool
) -> DataFrame:
    """Return each order version with its ``order_date``, or null if it does not count as revenue."""
    return orders.dropna(subset=CLIENT_ORDER_KEY).select(
        *CLIENT_ORDER_KEY,
        F.array(F.lit(int(is_upload)), id_column).alias("version"),
        F.when(is_accepted_order(), business_date("order_time")).alias("order_date"),
        "order_amount",
    )


def _aggregate_daily_revenue(versions: DataFrame) -> DataFrame:
    return (
        get_latest_per_key(versions, CLIENT_ORDER_KEY, "version")
        .where(F.isnotnull("order_date"))
        .groupBy(SHOP_DAY_KEY)
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("order_amount").alias("revenue"),
        )
    )
