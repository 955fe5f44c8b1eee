"""As-of joins and lag lookups that handle skewed keys."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartweave.functions.times import interval_lit, time_bucket
from cartweave.operators.relational.joins import JoinKeys, to_key_list
from cartweave.operators.relational.ordering import (
    ROWS_PER_SLICE,
    SLICE_COL,
    has_skewed_group,
    rank_within_group,
    running_max,
)

# Wider time buckets replicate fewer events; narrower ones spread a hot key across more tasks.
_GAPS_PER_TIME_BUCKET = 8


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    on: JoinKeys,
    row_time_col: str,
    event_time_col: str,
    max_age: timedelta,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add an ``event`` struct with the latest same-key event up to ``max_age`` before each row.

    Timestamp ties are broken by the highest values in the remaining event columns. Rows and events
    are unioned into one timeline, so the cost grows with their sum rather than their product.
    """
    keys = to_key_list(on)
    payload_cols = [
        name for name in events.columns if name not in (*keys, event_time_col)
    ]
    event_structs = events.dropna(subset=[*keys, event_time_col]).select(
        *keys,
        F.col(event_time_col).alias(row_time_col),
        F.struct(event_time_col, *payload_cols).alias("event")
    )
    # Rows with a null key never match, so salt them to keep them from landing in one task.
    has_null_key = F.array_contains(F.array([F.isnull(key) for key in keys]), True)
    salted = rows.withColumn("_scatter", F.when(has_null_key, F.hash(*rows.columns)))
    timeline = salted.unionByName(event_structs, allowMissingColumns=True)

    is_left_row = F.isnull("event")
    latest_event = F.col("running_max")
    is_recent = latest_event[event_time_col] >= F.col(row_time_col) - interval_lit(
        max_age
    )
    return (
        running_max(
            timeline,
            [*keys, "_scatter"],
            [row_time_col, is_left_row],
            "event",
            rows_per_slice,
        )
        .where(is_left_row)
        .select(*rows.columns, F.when(is_recent, latest_event).alias("event"))
    )


def with_predecessors(
    events: DataFrame,
    keys: JoinKeys,
    time_col: str,
    tiebreaker_col: str,
    value_col: str,
    max_gap: timedelta,
    depth: int = 1,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Pair each event with the value of each of its ``depth`` preceding events, as ``previous``.

    Events more than ``max_gap`` apart are not paired. Each key's events are sliced by time bucket,
    or by row count if the buckets are skewed. Events near a slice's end are replicated to the next.
    """
    keys, gap = to_key_list(keys), interval_lit(max_gap)
    bucket = time_bucket(F.col(time_col), _GAPS_PER_TIME_BUCKET * max_gap)
    if has_skewed_group(events, [*keys, bucket], rows_per_slice):
        numbered = rank_within_group(
            events, keys, [time_col, tiebreaker_col], "_number"
        )
        first_slice, last_slice = (
            F.floor((F.col("_number") + offset) / rows_per_slice)
            for offset in (0, depth)
        )
        replicated = _replicate_into_slices(numbered, first_slice, last_slice)
    else:
        last_slice = time_bucket(F.col(time_col) + gap, _GAPS_PER_TIME_BUCKET * max_gap)
        replicated = _replicate_into_slices(events, bucket, last_slice)

    def lag_within_gap(offset: int) -> Column:
        window = Window.partitionBy(*keys, SLICE_COL).orderBy(time_col, tiebreaker_col)
        is_within_gap = F.lag(time_col, offset).over(window) >= F.col(time_col) - gap
        return F.when(is_within_gap, F.lag(value_col, offset).over(window))

    return (
        replicated.withColumn(
            "_earlier", F.array([lag_within_gap(n + 1) for n in range(depth)])
        )
        .where(F.col(SLICE_COL) == F.col("_own_slice"))
        .select(*events.columns, F.explode("_earlier").alias("previous"))
        .where(F.isnotnull("previous"))
    )


def _replicate_into_slices(
    events: DataFrame, first_slice: Column, last_slice: Column
) -> DataFrame:
    sliced = events.withColumn("_own_slice", first_slice)
    return sliced.withColumn(SLICE_COL, F.explode(F.sequence("_own_slice", last_slice)))
