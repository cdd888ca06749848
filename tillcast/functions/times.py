"""Arithmetic on ``timestamp_ntz`` values without time zone conversion."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def as_datetime(value: datetime | str) -> datetime:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def timestamp_literal(value: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal. ``lit(datetime)`` would apply the system time zone."""
    return lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, using integer microseconds to round only once."""
    return (seconds_between(start, end) * 1_000_000).cast("bigint") / 3_600_000_000


def is_within_interval(
    start: Column, end: Column, duration: timedelta | None
) -> Column:
    """Check that ``start`` is in ``[end - duration, end]``. A None duration means no lower bound."""
    if duration is None:
        return start <= end
    return start.between(end - interval_literal(duration), end)
