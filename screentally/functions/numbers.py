"""Column expressions for counts, monetary amounts and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, try_divide, zeroifnull
from pyspark.sql.types import DecimalType

MONEY = DecimalType(28, 2)


def sum_money(amount: Column | str) -> Column:
    """Sum an amount and cast to ``MONEY``, so precision stays fixed across repeated sums."""
    return F.sum(amount).cast(MONEY)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(value))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact, truncating integer division without converting to floating point."""
    return call_function("div", dividend, divisor)
