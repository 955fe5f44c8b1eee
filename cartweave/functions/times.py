"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartweave.settings import DAY_OFFSET

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def audit_time(run_time: datetime | None) -> Column:
    """Return the audit timestamp: ``run_time`` if given, else the session's current local time."""
    return F.localtimestamp() if run_time is None else timestamp_ntz_lit(run_time)


def interval_lit(value: timedelta) -> Column:
    """Create an interval literal."""
    return F.expr(f"INTERVAL '{value.total_seconds():.6f}' SECOND")


def in_time_range(col_name: str, start: datetime, end: datetime) -> Column:
    """Check whether the timestamp falls in the half-open range ``[start, end)``."""
    return (F.col(col_name) >= timestamp_ntz_lit(start)) & (
        F.col(col_name) < timestamp_ntz_lit(end)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-duration time bucket that contains the timestamp."""
    return F.floor(
        seconds_between(timestamp_ntz_lit(datetime.min), timestamp)
        / duration.total_seconds()
    )


def as_utc_timestamp(col_name: str) -> Column:
    """Convert a ``timestamp_ntz`` column to ``timestamp``, interpreting it as UTC."""
    return F.timestamp_seconds(
        (F.col(col_name) - timestamp_ntz_lit(_EPOCH)).cast("decimal(18,6)")
    )


def hour_start(col_name: str) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = F.to_date(col_name).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(col_name))


def business_date(col_name: str, offset: timedelta = DAY_OFFSET) -> Column:
    """Return the date in the shops' local time, which is ``offset`` ahead of the stored time."""
    return F.to_date(F.col(col_name) + interval_lit(offset))


def week_start(date: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def day_label(date: Column | str) -> Column:
    """Format the date for reports, e.g. ``01 Jan 17``."""
    return F.date_format(date, "dd MMM yy")
