"""Sessionization of the streaming request log.

Spark's session windows finalize a session once the watermark passes. Here an arbitrarily late
request can extend a stored session or merge two, so each micro-batch is merged with the stored
sessions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartweave.functions.shoppers import bundles_shown
from cartweave.functions.times import interval_lit, time_bucket
from cartweave.operators.entities import VISITOR_KEY, get_visitor_requests
from cartweave.operators.relational.joins import semi_join
from cartweave.settings import SESSION_GAP
from cartweave.sources.scratch import materialize
from cartweave.sources.warehouse import Warehouse
from cartweave.streaming.sinks import TOMBSTONE_COLUMN, ChangeLog, start_upsert_stream

SESSIONS = ChangeLog(
    "live_sessions", [*VISITOR_KEY, "session_start"], partition_by=["end_date"]
)


def start_visitor_sessions(
    warehouse: Warehouse,
    bundle_requests: DataFrame,
    every: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
) -> list[StreamingQuery]:
    """Upsert sessions into ``live_sessions``, counting all requests and those served bundles."""

    def merge_batch(batch_df: DataFrame, _: int) -> DataFrame:
        spans_df = _build_activity_spans(batch_df, gap).withColumn(
            "is_new", F.lit(True)
        )
        if (changes_df := SESSIONS.changes(warehouse)) is not None:
            spans_df = materialize(spans_df)
            existing_df = _read_candidate_sessions(changes_df, spans_df, gap)
            spans_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
                spans_df
            )
        changes_df = _compute_session_changes(spans_df, gap).withColumn(
            "end_date", F.to_date("session_end")
        )
        return changes_df.hint("rebalance", "end_date")

    valid_df = get_visitor_requests(bundle_requests.where(F.isnotnull("search_date")))
    requests_df = valid_df.select(
        *VISITOR_KEY, "search_date", bundles_shown().alias("was_served")
    )
    return [start_upsert_stream(requests_df, warehouse, SESSIONS, every, merge_batch)]


def _build_activity_spans(requests_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate requests into one span per visitor and ``gap``-sized time bucket.

    Requests in one bucket always share a session, so even a high-volume visitor has few spans.
    """
    slot = time_bucket(F.col("search_date"), gap).alias("slot")
    return (
        requests_df.groupBy(*VISITOR_KEY, slot)
        .agg(
            F.min("search_date").alias("session_start"),
            F.max("search_date").alias("session_end"),
            F.count("*").alias("requests"),
            F.count_if("was_served").alias("served"),
        )
        .drop("slot")
    )


def _read_candidate_sessions(
    changes_df: DataFrame, spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Read the stored sessions of the spans' visitors, pruning partitions too old to merge."""
    min_end_date = spans_df.agg(
        F.to_date(F.min("session_start") - interval_lit(gap))
    ).first()[0]
    # A session's end never decreases, so this filter cannot drop a change and keep an older one.
    recent_df = changes_df.where(F.col("end_date") >= min_end_date)
    return SESSIONS.resolve(semi_join(recent_df, spans_df, VISITOR_KEY))


def _compute_session_changes(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Return new and updated sessions, plus tombstones for stored sessions merged into others."""
    visitor_window = Window.partitionBy(VISITOR_KEY).orderBy("session_start", "is_new")
    max_prior_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_prior_end.isNull() | (
        F.col("session_start") > max_prior_end + interval_lit(gap)
    )
    session_window = Window.partitionBy(*VISITOR_KEY, "number")
    merged_cols = {
        "session_end": F.max("session_end").over(session_window),
        "requests": F.sum("requests").over(session_window),
        "served": F.sum("served").over(session_window),
        "has_changed": F.bool_or("is_new").over(session_window),
        TOMBSTONE_COLUMN: ~F.col("opens") & ~F.col("is_new"),
    }
    return (
        spans_df.withColumn("opens", is_session_start)
        .withColumn("number", F.count_if("opens").over(visitor_window))
        .withColumns(merged_cols)
        .where((F.col("opens") & F.col("has_changed")) | F.col(TOMBSTONE_COLUMN))
        .select(*SESSIONS.keys, "session_end", "requests", "served", TOMBSTONE_COLUMN)
    )
