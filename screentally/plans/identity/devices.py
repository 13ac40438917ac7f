"""Device-to-account mapping: daily canonical accounts and ownership history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    row_number,
    upper,
)

from screentally.functions.ids import is_present, is_valid_device_id
from screentally.sources.catalog import replace_table
from screentally.sources.tables import load
from screentally.workspace import Workspace


def normalize_sign_ins(sign_ins: DataFrame) -> DataFrame:
    """Return each sign-in's ``dt`` with its upper-cased ``mac`` and ``open_id``."""
    return sign_ins.select(
        "dt", upper("mac").alias("mac"), upper("third_open_id").alias("open_id")
    )


def get_valid_sign_ins(sign_ins: DataFrame) -> DataFrame:
    """Apply :func:`normalize_sign_ins` to sign-ins with an account id and a valid device id."""
    return normalize_sign_ins(
        sign_ins.where(is_present("third_open_id") & is_valid_device_id("mac"))
    )


def canonical_id(sign_ins: DataFrame) -> DataFrame:
    """Select the minimum account id per device and day, so downstream joins do not fan out."""
    return (
        normalize_sign_ins(sign_ins)
        .groupBy("mac", "dt")
        .agg(
            F.min("open_id").alias("open_id"),
            count_distinct("open_id").alias("candidates"),
        )
        .select("dt", "mac", "open_id", "candidates")
    )


def device_owner_history(sign_ins: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of device ownership. Days without sign-ins do not end a period.

    Window partitions stay small because each device has at most one row per day.
    """
    device_window = Window.partitionBy("mac")
    ordered_window = device_window.orderBy("dt")
    owner_changes = (
        canonical_id(sign_ins.dropna(subset=["mac", "third_open_id"]))
        .withColumns(
            {
                "before": lag("open_id").over(ordered_window),
                "position": row_number().over(ordered_window),
                "past_last": count("dt").over(device_window) + 1,
            }
        )
        .where(~col("before").eqNullSafe(col("open_id")))
    )
    next_position = coalesce(lead("position").over(ordered_window), "past_last")
    return owner_changes.select(
        "mac",
        col("dt").alias("valid_from"),
        lead("dt").over(ordered_window).alias("valid_to"),
        "open_id",
        (next_position - col("position")).alias("days_seen"),
    )


def run_canonical_id(spark: SparkSession, source: str) -> DataFrame:
    """Select one canonical account per device and day.

    One row per ``dt`` and upper-cased ``mac``, with the minimum upper-cased id as ``open_id`` and
    the number of distinct ids as ``candidates``.
    """
    return canonical_id(load(spark, source, "device_accounts"))


def run_device_owner_history(
    spark: SparkSession,
    source: str,
    *,
    workspace: Workspace | None = None,
    table: str = "device_owner_history",
) -> DataFrame:
    """Write each device's ownership history as an SCD Type 2 table.

    One row per ``mac`` and validity period. ``valid_to`` is the first day of the next period, or
    null for the current one. ``days_seen`` counts the days with sign-ins in the period.
    """
    history = device_owner_history(load(spark, source, "device_accounts"))
    return replace_table(history, (workspace or Workspace.fresh(spark)).table(table))
