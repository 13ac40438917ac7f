"""App usage metrics: downloads, installs, starts, retention and the conversion funnel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    get,
    lead,
    posexplode,
    sequence,
    when,
)

from screentally import defaults
from screentally.functions.clock import DAY, HOUR, to_micros
from screentally.functions.days import day_literal, format_day, parse_compact_day
from screentally.functions.numbers import share
from screentally.operators.cumulative import collect_distinct_dates
from screentally.operators.funnel import compute_funnel_depth
from screentally.plans.store.events import get_app_events, filter_log_through_day
from screentally.rules import APP_START, DOWNLOAD, EXPOSURE, INSTALL
from screentally.sources.tables import load

_ACTIONS = {"download": DOWNLOAD, "install": INSTALL, "start": APP_START}
_FUNNEL_STAGES = {
    "exposed": EXPOSURE,
    "downloaded": DOWNLOAD,
    "installed": INSTALL,
    "started": APP_START,
}


def app_download_install_start(log: DataFrame) -> DataFrame:
    """Count daily actions and devices per app, deduplicating events to their first arrival date."""
    per_device = (
        get_app_events(log, *_ACTIONS.values())
        .groupBy("mac", "apk", "event_name", "event_time")
        .agg(F.min("day").alias("day"))
        .groupBy("day", "apk", "mac")
        .agg(
            *(
                count_if(col("event_name") == code).alias(name)
                for name, code in _ACTIONS.items()
            )
        )
    )
    agg_exprs = []
    for action in _ACTIONS:
        agg_exprs.append(F.sum(action).alias(f"{action}s"))
        agg_exprs.append(count_if(col(action) > 0).alias(f"{action}_devices"))
    daily = per_device.groupBy(col("day").alias("dt"), "apk").agg(*agg_exprs)
    return daily.withColumn("dt", format_day("dt"))


def app_active_devices(log: DataFrame, last_day: str) -> DataFrame:
    """Count cumulative, new and active devices from each app's first start through ``last_day``."""
    app_window = Window.partitionBy("apk").orderBy("day")
    fill_end = coalesce(
        date_sub(lead("day").over(app_window), 1), day_literal(last_day)
    )
    active_days = (
        _collect_app_start_dates(filter_log_through_day(log, last_day))
        .select("apk", posexplode("days").alias("position", "day"))
        .groupBy("apk", "day")
        .agg(
            count_if(col("position") == 0).alias("new"),
            count("position").alias("active"),
        )
        .withColumns(
            {"accumulated": F.sum("new").over(app_window), "quiet_until": fill_end}
        )
    )

    def zero_fill(column: str) -> Column:
        return when(col("each") == col("day"), col(column)).otherwise(0)

    return active_days.withColumn(
        "each", explode(sequence("day", "quiet_until"))
    ).select(
        format_day("each").alias("dt"),
        "apk",
        col("accumulated").alias("accumulated_devices"),
        zero_fill("new").alias("new_devices"),
        zero_fill("active").alias("active_devices"),
        share(zero_fill("active"), "accumulated").alias("active_share"),
    )


def app_new_device_retention(log: DataFrame) -> DataFrame:
    """Compute day-2 and day-7 retention for each app's daily cohort of new devices.

    Day 1 is the date of the first app start. A rate is null until the log reaches its target date.
    """
    retention_days = (2, 7)

    def nth_day(n: int) -> Column:
        return date_add("first", n - 1)

    def count_retained(n: int) -> Column:
        return count_if(array_contains("days", nth_day(n)))

    def retention_rate(n: int) -> Column:
        return when(nth_day(n) <= col("latest"), share(f"back_{n}", "new_devices"))

    return (
        _collect_app_start_dates(log)
        .withColumn("first", get("days", 0))
        .groupBy("first", "apk")
        .agg(
            count("mac").alias("new_devices"),
            *(count_retained(n).alias(f"back_{n}") for n in retention_days),
        )
        .withColumn("latest", log.agg(parse_compact_day(F.max("log_day"))).scalar())
        .select(
            format_day("first").alias("dt"),
            "apk",
            "new_devices",
            *(retention_rate(n).alias(f"day_{n}_share") for n in retention_days),
        )
    )


def app_store_funnel(log: DataFrame) -> DataFrame:
    """Count each app's devices that reach each funnel stage in order within 24 hours of a view."""
    stages = list(_FUNNEL_STAGES.values())
    events = get_app_events(log.dropna(subset="event_time"), *stages)
    timestamped = events.withColumn("at", to_micros("event_time"))
    depth = col("depth")
    return (
        compute_funnel_depth(
            timestamped,
            ["mac", "apk"],
            "at",
            "event_name",
            stages,
            within=DAY,
            slot=HOUR,
        )
        .where(depth > 0)
        .groupBy("apk")
        .agg(
            *(
                count_if(depth > index).alias(name)
                for index, name in enumerate(_FUNNEL_STAGES)
            )
        )
    )


def _collect_app_start_dates(log: DataFrame) -> DataFrame:
    return collect_distinct_dates(
        get_app_events(log, APP_START), ["mac", "apk"], "day", "days"
    )


def run_app_download_install_start(spark: SparkSession, source: str) -> DataFrame:
    """Count each app's daily downloads, installs and starts, and the distinct devices for each.

    One row per ``dt`` and ``apk`` with any such event. Duplicate events are counted once.
    """
    return app_download_install_start(load(spark, source, "client_log"))


def run_app_active_devices(
    spark: SparkSession, source: str, *, day: str = defaults.LATEST_DAY
) -> DataFrame:
    """Report each app's cumulative, new and active devices for every day through ``day``.

    A device is active on any day it starts the app. Each ``apk`` has a row for every day since its
    first start. ``active_share`` is active devices divided by cumulative devices.
    """
    return app_active_devices(load(spark, source, "client_log"), day)


def run_app_new_device_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report day-2 and day-7 retention of each app's new devices.

    One row per ``apk`` and cohort date ``dt``, on which the devices first started the app (day 1).
    """
    return app_new_device_retention(load(spark, source, "client_log"))


def run_app_store_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Report each app's conversion funnel from detail page view to download, install and start.

    One row per viewed ``apk`` with the number of devices ``exposed``, and of those that
    ``downloaded``, ``installed`` and ``started`` it in that order within 24 hours of a view.
    """
    return app_store_funnel(load(spark, source, "client_log"))
