"""Streaming attribution of orders to bundle offers, and running sales totals per bundle."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartweave.functions.money import coalesce_zero, sum_or_zero
from cartweave.functions.shoppers import bundles_shown
from cartweave.functions.times import interval_lit, seconds_between, time_bucket
from cartweave.operators.entities import (
    ORDER_ID_COL,
    VISITOR_KEY,
    get_visitor_orders,
    get_visitor_requests,
)
from cartweave.operators.relational.joins import (
    flag_matches,
    filter_to_partitions,
    semi_join,
)
from cartweave.sources.scratch import materialize
from cartweave.sources.warehouse import Warehouse
from cartweave.streaming.sinks import (
    ChangeLog,
    start_append_stream,
    start_upsert_stream,
)
from cartweave.streaming.sources import with_event_time, without_repeats

OFFER_MATCHES = "live_offer_matches"
BUNDLE_TOTALS = ChangeLog("live_bundle_totals", ["bundle_id"])
REVISED_SALES = ChangeLog(
    "live_revised_sales", ["bundle_id", "client_order_id"], ["bundle_range"]
)
# Time buckets per lookback window and salts per bucket, used to spread out a visitor's offers.
SLOTS, SALTS = 4, 2

_BUNDLE_KEY = ["bundle_id", "config_id"]
# Each partition of revised sales covers 2**_RANGE_BITS consecutive bundle ids.
_RANGE_BITS = 12


def start_offer_attribution(
    warehouse: Warehouse,
    bundle_requests: DataFrame,
    sale_orders: DataFrame,
    every: timedelta | None = None,
    max_lateness: timedelta | None = None,
    lookback: timedelta = timedelta(days=1),
    slots: int = SLOTS,
    salts: int = SALTS,
) -> list[StreamingQuery]:
    """Match orders to their visitor's recent offers and append them to ``live_offer_matches``."""
    matches_df = match_offers(
        bundle_requests, sale_orders, lookback, slots, salts, max_lateness
    )
    return [start_append_stream(matches_df, warehouse, OFFER_MATCHES, every)]


def match_offers(
    bundle_requests: DataFrame,
    sale_orders: DataFrame,
    lookback: timedelta,
    slots: int = SLOTS,
    salts: int = SALTS,
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Join each order to every offer that its visitor saw up to ``lookback`` before it.

    AQE does not handle skew in streaming joins, so a visitor's offers are spread over ``slots``
    time buckets per lookback window and ``salts`` salt values per bucket. Each order is replicated
    to every bucket and salt that it could match.
    """
    join_keys = [*VISITOR_KEY, "slot", "salt"]
    offer_time = F.col("search_date")
    order_time = F.col("order_time")
    offers_df = (
        get_visitor_requests(bundle_requests.where(bundles_shown()))
        .select(*VISITOR_KEY, F.col("id").alias("request_id"), offer_time)
        .withColumn("slot", time_bucket(offer_time, lookback / slots))
        .withColumn("salt", F.pmod(F.hash("request_id"), salts))
        .transform(with_event_time, "search_date", "offered_at", max_lateness)
    )
    order_slot = time_bucket(order_time, lookback / slots)
    orders_df = (
        get_visitor_orders(sale_orders)
        .select(*VISITOR_KEY, ORDER_ID_COL, order_time)
        .withColumn("slot", F.explode(F.sequence(order_slot - slots, order_slot)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        .transform(with_event_time, "order_time", "ordered_at", max_lateness)
    )
    # Spark derives state eviction from the event-time columns. Arithmetic on them follows the
    # session time zone's DST rules, so this bound is padded and the exact check uses the NTZ columns.
    state_bound = F.col("ordered_at") - interval_lit(lookback + timedelta(hours=2))
    join_conditions = [
        *(offers_df[key] == orders_df[key] for key in join_keys),
        F.col("offered_at").between(state_bound, F.col("ordered_at")),
        order_time - offer_time <= interval_lit(lookback),
    ]
    return offers_df.join(orders_df, join_conditions).select(
        ORDER_ID_COL,
        "request_id",
        orders_df["client_id"],
        seconds_between(offer_time, order_time).alias("seconds_before"),
    )


def start_bundle_sales(
    warehouse: Warehouse, bundle_orders: DataFrame, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Maintain each bundle's sale count and total discount in ``live_bundle_totals``.

    Duplicate messages count as one sale, at their highest discount. Messages with no order number,
    or for a bundle that is not in the warehouse at startup, go to ``rejected_checkouts``.

    A stateful aggregation counts and sums the distinct messages per bundle and per sale. These
    aggregates differ from the true totals only when a sale was sent with several discounts.
    Corrections for such sales are stored in ``live_revised_sales``, and the only stored data a
    micro-batch reads is the corrections for the bundles it updates.
    """
    bundles_df = warehouse.tables().bundles.select(_BUNDLE_KEY)
    with_order_id_df = bundle_orders.dropna(subset="client_order_id")
    deduplicated_df = without_repeats(
        with_order_id_df.withColumn("task", F.spark_partition_id()), "task"
    )
    sale_key = [*_BUNDLE_KEY, "client_order_id"]
    aggregates_df = (
        deduplicated_df.join(bundles_df, "bundle_id")
        .groupingSets([sale_key, _BUNDLE_KEY], *sale_key)
        .agg(
            F.count("*").alias("sale_count"),
            sum_or_zero("discount_amount").alias("discount_total"),
            coalesce_zero(F.max("discount_amount")).alias("highest"),
        )
        .withColumn("bundle_range", F.shiftright("bundle_id", _RANGE_BITS))
    )

    def compute_updated_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        updated_df = materialize(batch_df)
        REVISED_SALES.publish(
            warehouse, batch_id, lambda: _compute_corrections(updated_df)
        )
        return _apply_corrections(updated_df, REVISED_SALES.changes(warehouse))

    rejected_df = (
        flag_matches(bundle_orders, bundles_df, "bundle_id", "is_known")
        .where(F.isnull("client_order_id") | ~F.col("is_known"))
        .select(bundle_orders.columns)
    )
    return [
        start_upsert_stream(
            aggregates_df, warehouse, BUNDLE_TOTALS, every, compute_updated_totals
        ),
        start_append_stream(rejected_df, warehouse, "rejected_checkouts", every),
    ]


def _compute_corrections(aggregates_df: DataFrame) -> DataFrame:
    """Compute the deltas that make each revised sale count once, at its highest discount."""
    revised_df = aggregates_df.where(
        F.isnotnull("client_order_id") & (F.col("sale_count") > 1)
    )
    delta_cols = {
        "sale_count": 1 - F.col("sale_count"),
        "discount_total": F.col("highest") - F.col("discount_total"),
    }
    return (
        revised_df.withColumns(delta_cols)
        .drop("highest")
        .hint("rebalance", "bundle_range")
    )


def _apply_corrections(aggregates_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    totals_df = aggregates_df.where(F.isnull("client_order_id"))
    pruned_df = filter_to_partitions(
        revisions_df, materialize(totals_df.select("bundle_range").distinct())
    )
    corrections_df = REVISED_SALES.resolve(semi_join(pruned_df, totals_df, "bundle_id"))
    return (
        totals_df.unionByName(corrections_df, allowMissingColumns=True)
        .groupBy(_BUNDLE_KEY)
        .agg(
            F.sum("sale_count").alias("sale_count"),
            sum_or_zero("discount_total").alias("discount_total"),
        )
    )
