"""Payment time expressions. ``time_sec`` is the number of seconds since a fixed origin, in UTC."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGIN = datetime(2025, 3, 3)
HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY


def period_index(period_seconds: int) -> Column:
    """Return the index of the payment's hour, day or other period; null if ``time_sec`` is null."""
    return F.floor(F.col("time_sec") / period_seconds)


def hour_of_day() -> Column:
    """Return the hour of day (0 to 23), even for times before the origin; null if ``time_sec`` is null."""
    return F.pmod(period_index(HOUR), F.lit(24)).cast("int")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone, matching the tables' timestamp columns."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_since_origin(timestamp_col: str) -> Column:
    """Convert a timestamp column to the ``time_sec`` scale, regardless of the session time zone."""
    return (
        (F.col(timestamp_col) - timestamp_ntz_literal(ORIGIN))
        .cast("decimal(20, 6)")
        .cast("double")
    )
