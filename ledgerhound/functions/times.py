"""Expressions on ``TIMESTAMP_NTZ`` columns that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    elapsed = f"CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND)"
    return expr(f"CAST(CAST({elapsed} AS DECIMAL(19, 6)) * 1000000 AS BIGINT)")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + micros * to_interval(
        timedelta(microseconds=1)
    )


def to_calendar_day(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def format_timestamp_minutes(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with minute precision, e.g. ``2025-03-30T02:15``."""
    return regexp_replace(timestamp.cast("string"), r" (\d\d:\d\d).*", "T$1")
