"""UTC time bucketing, computed from epoch time so that results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_micros, trunc

# Durations in microseconds, the unit used for all time arithmetic.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_epoch_micros(timestamp_col: str = "event_timestamp") -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return expr(f"unix_micros({timestamp_col})")


def add_micros(timestamp_col: str, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(to_epoch_micros(timestamp_col) + micros)


def utc_day(timestamp_col: str = "event_timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return expr(utc_day_sql(timestamp_col))


def utc_day_sql(timestamp_col: str) -> str:
    """Return the SQL expression for ``utc_day``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"


def utc_week(timestamp_col: str = "event_timestamp") -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp_col), "week")


def utc_month(timestamp_col: str = "event_timestamp") -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp_col), "month")


def utc_hour(timestamp_col: str = "event_timestamp") -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return expr(
        f"timestamp_seconds(floor(unix_seconds({timestamp_col}) / 3600) * 3600)"
    )


def utc_midnight(timestamp_col: str, days_back: int = 0) -> Column:
    """Truncate a timestamp to midnight UTC and subtract ``days_back`` days."""
    return expr(
        f"timestamp_seconds((floor(unix_seconds({timestamp_col}) / 86400) - {days_back}) * 86400)"
    )
