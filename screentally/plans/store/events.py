"""App store events extracted from the raw client log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, upper

from screentally.functions.days import (
    DayRange,
    compact_day,
    format_day,
    parse_compact_day,
)
from screentally.functions.ids import is_present
from screentally.rules import STORE_PRODUCT
from screentally.sources.catalog import replace_table
from screentally.sources.tables import load
from screentally.workspace import Workspace


def filter_log_by_day(log: DataFrame, day: str) -> DataFrame:
    """Filter the log to one ``yyyy-MM-dd`` arrival date, pruning all other partitions."""
    return log.where(col("log_day") == compact_day(day))


def filter_log_by_date_range(log: DataFrame, days: DayRange) -> DataFrame:
    """Filter the log to rows that arrived within ``days``."""
    return log.where(
        col("log_day").between(compact_day(days.start), compact_day(days.end))
    )


def filter_log_through_day(log: DataFrame, day: str) -> DataFrame:
    """Filter the log to rows that arrived on or before a ``yyyy-MM-dd`` date."""
    return log.where(col("log_day") <= compact_day(day))


def store_events(log: DataFrame, *event_names: str) -> DataFrame:
    """Flatten the app store events with the given names, or all of them if none are given.

    ``day`` is the arrival date, ``mac`` and ``apk`` (the package name) are uppercased, and ``app``
    (the title) and ``page`` are unchanged. Missing payload fields are null.
    """
    events = log.where(col("productid") == STORE_PRODUCT)
    if event_names:
        events = events.where(col("event_name").isin(*event_names))
    payload = col("payload")
    flattened_columns = {
        "day": parse_compact_day("log_day"),
        "mac": upper("mac"),
        "apk": upper(payload["app_package_name"]),
        "app": payload["app_name"],
        "page": payload["page"],
    }
    return events.withColumns(flattened_columns).drop("log_day", "productid", "payload")


def get_app_events(log: DataFrame, *event_names: str) -> DataFrame:
    """Like :func:`store_events`, but only for events with a device ID and a package name."""
    valid_log = log.where(is_present("mac") & is_present("payload.app_package_name"))
    return store_events(valid_log, *event_names)


def client_log_flatten(log: DataFrame) -> DataFrame:
    """Deduplicate store events, keeping the earliest arrival date and the number of ``copies``."""
    dedup_keys = ["mac", "event_name", "event_time", "app", "apk"]
    return (
        store_events(log)
        .groupBy(*dedup_keys)
        .agg(format_day(F.min("day")).alias("dt"), count("day").alias("copies"))
        .select("dt", *dedup_keys, "copies")
    )


def run_client_log_flatten(
    spark: SparkSession,
    source: str,
    *,
    workspace: Workspace | None = None,
    table: str = "store_events",
) -> DataFrame:
    """Write flattened, deduplicated app store events to a table partitioned by day.

    One row per device, event name, event time, title and package, dated by its earliest arrival.
    ``copies`` is the number of times the event was received.
    """
    events = client_log_flatten(load(spark, source, "client_log"))
    target = (workspace or Workspace.fresh(spark)).table(table)
    return replace_table(events, target, day_column="dt")
