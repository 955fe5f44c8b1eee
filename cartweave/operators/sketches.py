"""Approximate aggregations using bounded-size sketches that are merged before the shuffle."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.shoppers import assign_cohort, is_accepted_order
from cartweave.functions.text import is_non_empty
from cartweave.operators.entities import get_product_views, get_visitor_requests
from cartweave.sources.schemas import CLIENT_PRODUCT_KEY

# A visitor theta sketch keeps the 2 ** 13 lowest hashes (at most 64 KiB). It is exact up to that
# many visitors, has a standard error of 1.1% above that, and does not depend on row order.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_product_reach(requests: DataFrame) -> DataFrame:
    """Return the exact ``view_count`` and approximate distinct ``visitors`` per client product."""
    views = get_visitor_requests(get_product_views(requests)).where(
        is_non_empty("product_id")
    )
    return views.groupBy(CLIENT_PRODUCT_KEY).agg(
        F.count("*").alias("view_count"),
        F.theta_sketch_estimate(_visitor_sketch()).alias("visitors"),
    )


def build_daily_visitor_sketches(requests: DataFrame) -> DataFrame:
    """Build one visitor ``sketch`` per client, cohort and day. Sketches contain no visitor ids."""
    dated_requests = get_visitor_requests(requests.where(F.isnotnull("search_date")))
    cohort = assign_cohort("visitor_id")
    day = F.to_date("search_date")
    daily_groups = dated_requests.groupBy(
        "client_id", cohort.alias("cohort"), day.alias("request_date")
    )
    return daily_groups.agg(_visitor_sketch().alias("sketch"))


def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two tables of daily sketches. A visitor present in both is counted once."""
    daily_groups = existing.unionByName(incoming).groupBy(
        "client_id", "cohort", "request_date"
    )
    return daily_groups.agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))


def rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct visitors using only the daily sketches."""
    is_same_day = F.col("days_later") == 0

    def estimate_visitors(sketch: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, SKETCH_BITS))

    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("request_date", F.date_add("request_date", "days_later"))
        .groupBy("client_id", "cohort", "request_date")
        .agg(
            estimate_visitors(F.when(is_same_day, F.col("sketch"))).alias(
                "day_visitors"
            ),
            estimate_visitors(F.col("sketch")).alias("week_visitors"),
        )
        .where(F.col("day_visitors") > 0)
    )


def estimate_order_value_quantiles(
    sale_orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Estimate order value percentiles per client and cohort, as columns ``p25``, ``p50``, etc.

    Anonymous orders are assigned to the cohort ``none``.
    """
    cohort = F.coalesce(assign_cohort("visitor_id"), F.lit("none")).alias("cohort")
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("order_amount", fractions, QUANTILE_ACCURACY)
    return (
        sale_orders.where(is_accepted_order() & F.isnotnull("order_amount"))
        .groupBy("client_id", cohort)
        .agg(
            F.count("*").alias("order_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_visitors(
    requests: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every visitor who sent at least ``min_share`` of a client's requests.

    False positives are possible, but never below half of ``min_share``. The frequent-items sketch
    is sized to overestimate by less than a quarter of ``min_share``, and it never underestimates.
    """
    max_items_tracked = ceil(20 / min_share)
    top_visitors = F.call_function(
        "approx_top_k",
        F.col("visitor_id"),
        F.lit(ceil(2 / min_share)),
        F.lit(max_items_tracked),
    )
    return (
        get_visitor_requests(requests)
        .groupBy("client_id")
        .agg(top_visitors.alias("busiest"), F.count("*").alias("client_requests"))
        .select(
            "client_id",
            F.inline("busiest").alias("visitor_id", "requests"),
            "client_requests",
        )
        .where(F.col("requests") / F.col("client_requests") >= min_share)
    )


def _visitor_sketch() -> Column:
    return F.theta_sketch_agg("visitor_id", SKETCH_BITS)
