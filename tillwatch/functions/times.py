"""Arithmetic on timezone-naive timestamps interpreted as UTC."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def timestamp_literal(value: datetime) -> Column:
    """Build a timestamp literal that, unlike ``lit(datetime)``, ignores the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp").cast("timestamp_ntz")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.unix_micros(_to_column(timestamp).cast("timestamp"))


def from_micros(micros: Column | str) -> Column:
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of ``duration`` containing ``timestamp``."""
    return floor_divide(to_micros(timestamp), duration // MICROSECOND)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    return from_micros(period_number(timestamp, duration) * (duration // MICROSECOND))


def period_end(timestamp: Column | str, duration: timedelta) -> Column:
    return from_micros(
        (period_number(timestamp, duration) + 1) * (duration // MICROSECOND)
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return F.trunc(F.to_date(timestamp), "week")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference after truncating both timestamps to seconds: 00.9 to 01.1 gives 1."""
    return period_number(end, SECOND) - period_number(start, SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (to_micros(end) - to_micros(start)) / 1e6
