"""Arithmetic on device timestamps.

Device timestamps have no time zone, but most Spark time functions interpret them in the session
time zone, which shifts values that fall in a daylight-saving gap. Plans use epoch microseconds
instead, so results are the same in every time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, pmod, to_date, when, year

from screentally.functions.numbers import integer_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to epoch microseconds."""
    return integer_divide(col(column) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(column: str) -> Column:
    """Convert epoch microseconds to ``TIMESTAMP_NTZ``; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + col(column) * expr(_MICROSECOND)


def floor_to(value: Column, step: int) -> Column:
    """Return the largest multiple of ``step`` that does not exceed ``value``."""
    return value - pmod(value, lit(step))


def timestamp_error_reason(column: str, arrival_date: Column) -> Column:
    """Return the reason a timestamp is invalid given its arrival date, or null if it is valid."""
    event_date = to_date(column)
    return (
        when(event_date.isNull(), "missing")
        .when(year(event_date) <= 1970, "reset")
        .when(event_date > to_date(arrival_date), "future")
    )
