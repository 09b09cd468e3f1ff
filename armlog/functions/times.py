"""Arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    make_dt_interval,
    trunc,
    unix_micros,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_MICROSECOND = "INTERVAL 1 MICROSECOND"


def micros_between(start: Column, end: Column) -> Column:
    """Return the integer number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr(_MICROSECOND))


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_HOUR


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00."""
    return micros_between(expr(_EPOCH), timestamp)


def as_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return expr(_EPOCH) + expr(_MICROSECOND) * unix_micros(timestamp)


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def truncate_to_week(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the Monday of its week, as a date."""
    return trunc(timestamp.cast("date"), "week")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
