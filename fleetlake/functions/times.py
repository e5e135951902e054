"""Date and time arithmetic. Source timestamps have no time zone, so nothing here depends on the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def as_timestamp_ntz(column: Column | str) -> Column:
    """Cast a date or timestamp column to ``timestamp_ntz``. Dates map to midnight."""
    return (F.col(column) if isinstance(column, str) else column).cast("timestamp_ntz")


def timestamp_literal(value: date) -> Column:
    """Convert a Python date or naive datetime to a ``timestamp_ntz`` literal."""
    return as_timestamp_ntz(F.lit(value.isoformat()))


def interval_literal(duration: timedelta) -> Column:
    """Convert a Python timedelta to an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return seconds from ``start`` to ``end``, both truncated to whole seconds; negative if ``end`` is earlier."""
    origin = timestamp_literal(date.min)
    return (as_timestamp_ntz(end) - origin).cast("long") - (
        as_timestamp_ntz(start) - origin
    ).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def month_index(column: Column | str) -> Column:
    """Return a sequential calendar month index for computing differences in months."""
    return F.year(column) * 12 + F.month(column)
