"""Exact epoch arithmetic, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    unix_micros,
)

from quotegauge.functions.numbers import as_column, floor_div

NANOS_PER_MICRO = 1_000
MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000

# Durations in seconds.
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def nanos_to_timestamp(nanos: Column | str) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to stay within the same second."""
    return timestamp_micros(floor_div(nanos, NANOS_PER_MICRO))


def timestamp_to_nanos(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch nanoseconds, or null on overflow (outside 1677 to 2262)."""
    return try_multiply(unix_micros(timestamp), lit(NANOS_PER_MICRO))


def nanos_to_period(nanos: Column | str, seconds: int = 1) -> Column:
    """Return the index of the epoch-aligned period of ``seconds`` containing ``nanos``."""
    return floor_div(nanos, seconds * NANOS_PER_SECOND)


def timestamp_to_period(timestamp: Column | str, seconds: int = 1) -> Column:
    """Return the index of the epoch-aligned period of ``seconds`` containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def period_start(period: Column | str, seconds: int = 1) -> Column:
    """Return the start timestamp for a period index."""
    return timestamp_seconds(as_column(period) * seconds)


def truncate_nanos(nanos: Column | str, seconds: int = 1) -> Column:
    """Convert epoch nanoseconds to a timestamp rounded down to a multiple of ``seconds``."""
    return period_start(nanos_to_period(nanos, seconds), seconds)


def truncate_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return period_start(timestamp_to_period(timestamp, seconds), seconds)


def nanos_to_utc_date(nanos: Column | str) -> Column:
    """Convert epoch nanoseconds to a UTC date."""
    return date_from_unix_date(nanos_to_period(nanos, DAY).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(timestamp_to_period(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp. Adding an interval would use local wall-clock time."""
    if seconds == 0:
        return as_column(timestamp)
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)
