"""Erase the personal data of lapsed customers while retaining all order and request rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.logic import null_as_false
from cartweave.functions.shoppers import has_customer
from cartweave.functions.times import timestamp_ntz_lit
from cartweave.operators.entities import (
    VISITOR_KEY,
    get_visitor_orders,
    get_visitor_requests,
)
from cartweave.operators.ingestion import GUEST_CUSTOMER_ID
from cartweave.operators.relational.joins import flag_matches, semi_join, skew_join


def find_lapsed_customers(
    customers: DataFrame, sale_orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Find customers whose orders all predate ``cutoff``, with their order count and last order time."""
    orders_by_customer = sale_orders.where(has_customer()).groupBy("customer_id")
    order_stats = orders_by_customer.agg(
        F.max("order_time").alias("last_order_time"),
        F.count("*").alias("orders_cleared"),
        F.bool_and(
            null_as_false(F.col("order_time") < timestamp_ntz_lit(cutoff))
        ).alias("has_lapsed"),
    )
    customer_ids = customers.select(F.col("id").alias("customer_id"))
    return (
        order_stats.where("has_lapsed")
        .drop("has_lapsed")
        .join(customer_ids, "customer_id", "left_semi")
    )


def get_customer_visitors(
    lapsed_customers: DataFrame, sale_orders: DataFrame
) -> DataFrame:
    """Return the distinct visitor keys on each lapsed customer's orders."""
    orders = semi_join(get_visitor_orders(sale_orders), lapsed_customers, "customer_id")
    return orders.select("customer_id", *VISITOR_KEY).distinct()


def erasure_record(
    lapsed_customers: DataFrame, visitors: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build a per-customer audit record of what is erased, using only non-identifying aggregates."""
    request_counts = (
        semi_join(get_visitor_requests(requests), visitors, VISITOR_KEY)
        .groupBy(VISITOR_KEY)
        .count()
    )
    erasure_counts = (
        skew_join(visitors, request_counts, VISITOR_KEY, "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("visitors"), F.sum("count").alias("requests_cleared"))
    )
    return lapsed_customers.join(erasure_counts, "customer_id", "left").fillna(
        0, ["visitors", "requests_cleared"]
    )


def anonymize_orders(sale_orders: DataFrame, lapsed_customers: DataFrame) -> DataFrame:
    """Return all orders, converting those of lapsed customers to anonymous guest orders."""
    mask_values = {
        "customer_id": GUEST_CUSTOMER_ID,
        "visitor_id": "",
        "user_ip": None,
        "user_agent": None,
    }
    return _mask_flagged_rows(
        flag_matches(sale_orders, lapsed_customers, "customer_id", "is_erased"),
        mask_values,
    )


def flag_requests_for_erasure(requests: DataFrame, visitors: DataFrame) -> DataFrame:
    """Add an ``is_erased`` flag that is true for requests made by the given visitors."""
    keyed_requests = requests.withColumn("visitor_id", F.lower("client_visitor_id"))
    return flag_matches(keyed_requests, visitors, VISITOR_KEY, "is_erased").drop(
        "visitor_id"
    )


def anonymize_requests(requests: DataFrame, visitors: DataFrame) -> DataFrame:
    """Return all requests, clearing the visitor ID on those made by the given visitors."""
    return _mask_flagged_rows(
        flag_requests_for_erasure(requests, visitors), {"client_visitor_id": ""}
    )


def _mask_flagged_rows(
    flagged_df: DataFrame, mask_values: dict[str, object]
) -> DataFrame:
    is_erased = F.col("is_erased")
    masked_columns = {
        name: F.when(is_erased, value).otherwise(F.col(name))
        for name, value in mask_values.items()
    }
    return flagged_df.withColumns(masked_columns).drop("is_erased")
