"""Streaming jobs that track the state of uploaded orders from headers, updates and line items."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartweave.functions.money import line_total, sum_or_zero
from cartweave.functions.text import is_non_empty
from cartweave.sources.schemas import CLIENT_ORDER_KEY
from cartweave.sources.warehouse import Warehouse
from cartweave.streaming.sinks import (
    ChangeLog,
    start_append_stream,
    start_upsert_stream,
)
from cartweave.streaming.sources import without_repeats

ORDER_STATES = ChangeLog("live_orders", CLIENT_ORDER_KEY)
ASSEMBLED_UPLOADS = ChangeLog("live_uploads", CLIENT_ORDER_KEY)


def start_order_upsert(
    warehouse: Warehouse, staged_orders: DataFrame, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Upsert the latest version of each order, by staged ID, into ``live_orders``.

    Rows missing a client ID or order ID are appended to ``rejected_orders``.
    """
    has_valid_key = F.isnotnull("client_id") & is_non_empty("client_order_id")
    state = F.struct(
        F.col("id").alias("staged_id"),
        "order_status",
        "order_amount",
        "order_time",
        "discount_amount",
        "email",
    )
    orders_df = (
        staged_orders.where(has_valid_key)
        .groupBy(CLIENT_ORDER_KEY)
        .agg(F.max_by(state, "id").alias("state"), F.count("*").alias("versions"))
        .select(*CLIENT_ORDER_KEY, "state.*", "versions")
    )
    return [
        start_upsert_stream(orders_df, warehouse, ORDER_STATES, every),
        start_append_stream(
            staged_orders.where(~has_valid_key), warehouse, "rejected_orders", every
        ),
    ]


def start_upload_assembly(
    warehouse: Warehouse,
    staged_orders: DataFrame,
    staged_items: DataFrame,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Track in ``live_uploads`` whether each order has received its header and line items.

    The streams are unioned and aggregated rather than joined, so either may arrive first.
    """
    headers_df = staged_orders.select(*CLIENT_ORDER_KEY, "id")
    deduped_items_df = without_repeats(
        staged_items.withColumn("task", F.spark_partition_id()), "task"
    )
    lines_df = deduped_items_df.select(
        *CLIENT_ORDER_KEY, line_total().alias("line_total")
    )
    state = (
        F.when(F.isnull("staged_id"), "awaiting_header")
        .when(F.col("line_count") == 0, "awaiting_lines")
        .otherwise("assembled")
    )
    orders_df = (
        headers_df.unionByName(lines_df, allowMissingColumns=True)
        .dropna(subset=CLIENT_ORDER_KEY)
        .groupBy(CLIENT_ORDER_KEY)
        .agg(
            F.max("id").alias("staged_id"),
            F.count_if(F.isnull("id")).alias("line_count"),
            sum_or_zero("line_total").alias("basket_total"),
        )
        .select(
            *CLIENT_ORDER_KEY,
            state.alias("state"),
            "staged_id",
            "line_count",
            "basket_total"
        )
    )
    return [start_upsert_stream(orders_df, warehouse, ASSEMBLED_UPLOADS, every)]
