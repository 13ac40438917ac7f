"""Date helpers for Python values and Spark columns.

Tables are partitioned by date strings, so filters compare strings to allow partition pruning.
Aggregations use the date type, which Spark can store in its fixed-width hash tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, substring, to_date, trunc, when

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(day: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, raising ``ValueError`` for any other input."""
    if not re.fullmatch(DAY_PATTERN, day):
        raise ValueError(f"{day!r} is not a day of the form yyyy-MM-dd")
    return date.fromisoformat(day)


def shift_day(day: str, offset: int) -> str:
    """Return the date ``offset`` days after ``day``."""
    return (parse_day(day) + timedelta(days=offset)).isoformat()


def compact_day(day: str) -> str:
    """Format a date as ``yyyyMMdd``, the client log's partition format."""
    return parse_day(day).strftime("%Y%m%d")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range, empty if ``end`` is before ``start``."""

    start: str
    end: str

    def __post_init__(self) -> None:
        parse_day(self.start)
        parse_day(self.end)

    @classmethod
    def single(cls, day: str) -> DayRange:
        """Return a range containing only ``day``."""
        return cls(day, day)

    @property
    def day_count(self) -> int:
        """The number of days in the range."""
        return max(0, (parse_day(self.end) - parse_day(self.start)).days + 1)

    def each(self, step: int = 1) -> list[str]:
        """List every ``step``-th date in the range, beginning with ``start``."""
        return [
            shift_day(self.start, offset) for offset in range(0, self.day_count, step)
        ]

    def chunks(self, size: int) -> list[DayRange]:
        """Split the range into chunks of ``size`` days; the last chunk may be shorter."""
        return [
            DayRange(day, min(shift_day(day, size - 1), self.end))
            for day in self.each(size)
        ]

    def widen(self, before: int = 0, after: int = 0) -> DayRange:
        """Return the range extended by the given number of days on each side."""
        return DayRange(shift_day(self.start, -before), shift_day(self.end, after))

    def from_month_start(self) -> DayRange:
        """Return the range with its start moved back to the first of the month."""
        return DayRange(parse_day(self.start).replace(day=1).isoformat(), self.end)

    def covers(self, day: Column | str) -> Column:
        """Check whether a date or ``yyyy-MM-dd`` string column falls within the range."""
        return (col(day) if isinstance(day, str) else day).between(self.start, self.end)


def day_literal(day: str) -> Column:
    """Return ``day`` as a date literal."""
    return lit(day).cast("date")


def format_day(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return to_date(day).cast("string")


def parse_compact_day(day: Column | str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, avoiding the overhead of a format parser."""
    year, month, day_of_month = (
        substring(day, position, length).cast("int")
        for position, length in ((1, 4), (5, 2), (7, 2))
    )
    return make_date(year, month, day_of_month)


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a string's leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    prefix = substring(text, 1, len("yyyy-MM-dd"))
    return when(prefix.rlike(DAY_PATTERN), prefix.try_cast("date"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_id(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(format_day(day), 1, len("yyyy-MM"))


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
