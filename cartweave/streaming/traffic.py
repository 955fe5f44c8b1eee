"""Streaming traffic metrics computed from the request log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartweave.functions.shoppers import (
    PRODUCT_PAGE,
    TREATMENT,
    bundles_shown,
    assign_cohort,
    is_page_type,
)
from cartweave.functions.times import hour_start
from cartweave.operators.attribution import filter_exposure_requests
from cartweave.operators.discovery import count_product_impressions
from cartweave.operators.entities import VISITOR_KEY, get_visitor_requests
from cartweave.sources.schemas import CLIENT_PRODUCT_KEY
from cartweave.sources.warehouse import Warehouse
from cartweave.streaming.sinks import ChangeLog, start_upsert_stream
from cartweave.streaming.sources import with_event_time, without_repeats

IMPRESSIONS = ChangeLog("live_impressions", CLIENT_PRODUCT_KEY)
EXPOSURES = ChangeLog("live_exposures", [*VISITOR_KEY, "product_ids"])
FILL_RATES = ChangeLog("live_fill_rates", ["client_id", "hour_start"])


def start_product_impressions(
    warehouse: Warehouse, bundle_requests: DataFrame, every: timedelta | None = None
) -> list[StreamingQuery]:
    """Upsert each client product's view count and first and last view into ``live_impressions``."""
    return [
        start_upsert_stream(
            count_product_impressions(bundle_requests), warehouse, IMPRESSIONS, every
        )
    ]


def start_cohort_exposures(
    warehouse: Warehouse,
    bundle_requests: DataFrame,
    every: timedelta | None = None,
    max_lateness: timedelta | None = None,
) -> list[StreamingQuery]:
    """Upsert the first exposure and exposure count per visitor and product into ``live_exposures``.

    Duplicate requests are counted once, even if they arrive in different micro-batches.
    """
    valid_df = bundle_requests.dropna(subset=["search_date", "product_ids"])
    exposures_df = (
        with_event_time(
            filter_exposure_requests(valid_df),
            "search_date",
            "event_time",
            max_lateness,
        )
        .transform(without_repeats, origin="id")
        .groupBy(*EXPOSURES.keys, "cohort")
        .agg(
            F.min("search_date").alias("first_exposed"), F.count("*").alias("exposures")
        )
    )
    return [start_upsert_stream(exposures_df, warehouse, EXPOSURES, every)]


def start_hourly_fill_rate(
    warehouse: Warehouse,
    bundle_requests: DataFrame,
    every: timedelta | None = None,
    max_lateness: timedelta | None = None,
) -> list[StreamingQuery]:
    """Upsert the hourly share of treatment product pages served a bundle into ``live_fill_rates``."""
    product_pages_df = get_visitor_requests(
        bundle_requests.where(is_page_type(PRODUCT_PAGE))
    )
    treatment_df = product_pages_df.where(
        F.isnotnull("search_date") & (assign_cohort("visitor_id") == TREATMENT)
    )
    fill_rates_df = (
        with_event_time(treatment_df, "search_date", "event_time", max_lateness)
        .withColumn("hour_start", hour_start("search_date"))
        .groupBy(*FILL_RATES.keys, F.window("event_time", "1 hour"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(bundles_shown()).alias("served"),
            F.count_if(F.isnull("bundle_id_list")).alias("unanswered"),
        )
        .drop("window")
        .withColumn("fill_rate", F.col("served") / F.col("requests"))
    )
    return [start_upsert_stream(fill_rates_df, warehouse, FILL_RATES, every)]
