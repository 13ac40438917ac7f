"""Column expressions for device MAC addresses, account ids and package names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, upper, when

from screentally.rules import PLACEHOLDER_MAC


def is_present(column: str) -> Column:
    """Match ids that are neither null nor empty; for the inverse, use :func:`is_blank`."""
    return col(column) != ""


def is_blank(column: str) -> Column:
    """Match ids that are null or empty."""
    return col(column).isNull() | (col(column) == "")


def is_valid_device_id(column: str) -> Column:
    """Match MAC addresses that identify one device: not blank or the firmware placeholder."""
    return is_present(column) & (col(column) != PLACEHOLDER_MAC)


def normalize_id(value: Column | str) -> Column:
    """Normalize an id by uppercasing it and removing spaces and colons."""
    return replace(replace(upper(value), lit(" ")), lit(":"))


def resolve_id(primary: str, fallback: str) -> Column:
    """Return the primary id, or the fallback id if the primary is an empty string.

    Empty means that the buyer used the other wallet. Null means that the buyer is unknown, so a
    null primary id stays null.
    """
    return when(col(primary) == "", col(fallback)).otherwise(col(primary))
