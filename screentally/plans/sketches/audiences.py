"""Approximate distinct counts from mergeable sketches, so new date ranges need no rescan.

IDs are hashed before they are added to a sketch, because sketches ignore empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    upper,
    xxhash64,
)

from screentally import defaults
from screentally.functions.days import DayRange, month_id, week_start
from screentally.functions.ids import is_present
from screentally.operators.cumulative import cumulative_day_window
from screentally.operators.frames import expand_grouping_sets
from screentally.operators.spine import align_days
from screentally.plans.store.events import get_app_events, filter_log_by_date_range
from screentally.plans.viewing.plays import filter_qualifying_plays
from screentally.rules import ANY_PARTNER, EXPOSURE
from screentally.sources.tables import load
from screentally.sources.versioned import VersionedTable
from screentally.workspace import Workspace

# 2**15 buckets per sketch give a standard error below 0.6%.
HLL_LG_CONFIG_K = 15

_AUDIENCE_GRAINS = {
    "week_app": ("week_start", "apk"),
    "week": ("week_start",),
    "app": ("apk",),
    "all": (),
}


def build_daily_member_sketches(cohort: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of cohort IDs per day."""
    return cohort.dropna(subset="open_id").groupBy("dt").agg(_hll_sketch("open_id"))


def estimate_reach(
    sketches: DataFrame, days: DayRange, window_days: int = 30
) -> DataFrame:
    """Estimate cumulative and trailing-window distinct ID counts for each day."""
    windows = {
        "reach": cumulative_day_window(),
        f"reach_{window_days}": cumulative_day_window().rowsBetween(
            1 - window_days, Window.currentRow
        ),
    }
    daily_sketches = align_days(
        days.widen(before=window_days), sketches.where(col("dt") <= days.end)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(name)
        for name, window in windows.items()
    ]
    return daily_sketches.select("dt", *estimates).where(days.covers("dt"))


def build_daily_exposure_sketches(log: DataFrame) -> DataFrame:
    """Compute the exact impression count and a device ``sketch`` per day and app."""
    impressions = get_app_events(log, EXPOSURE).withColumnRenamed("day", "dt")
    return impressions.groupBy("dt", "apk").agg(
        count("mac").alias("show_pv"), _hll_sketch("mac")
    )


def estimate_audience(sketches: DataFrame) -> DataFrame:
    """Roll up impressions and estimated unique devices by week and app, week, app and overall."""
    aggregations = (
        F.sum("show_pv").alias("show_pv"),
        hll_union_agg("sketch").alias("sketch"),
    )
    weekly = sketches.groupBy(week_start("dt").alias("week_start"), "apk").agg(
        *aggregations
    )
    return (
        expand_grouping_sets(weekly, _AUDIENCE_GRAINS)
        .groupBy("grain", "week_start", "apk")
        .agg(*aggregations)
        .withColumn("show_uv", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def approx_partner_overlap(plays: DataFrame) -> DataFrame:
    """Estimate the device union and intersection sizes per month and partner pair.

    Theta sketches support intersection, so the self-join uses one sketch per partner instead of
    device-level rows. Pre-aggregating by day spreads a large partner's month over many tasks.
    """
    audiences = (
        filter_qualifying_plays(plays, ANY_PARTNER)
        .where(is_present("mac") & col("partner").isNotNull())
        .groupBy("dt", "partner")
        .agg(theta_sketch_agg(upper("mac"), HLL_LG_CONFIG_K).alias("sketch"))
        .groupBy(month_id("dt"), "partner")
        .agg(theta_union_agg("sketch", HLL_LG_CONFIG_K))
    )
    left, right = (audiences.toDF("month_id", f"partner_{side}", side) for side in "ab")
    union_size = theta_sketch_estimate(theta_union("a", "b", HLL_LG_CONFIG_K))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return (
        left.join(right, "month_id")
        .where(col("partner_a") < col("partner_b"))
        .withColumns({"either_uv": union_size, "both_uv": intersection_size})
        .drop("a", "b")
    )


def store_sketches(
    sketches: DataFrame, workspace: Workspace, name: str, refresh: DayRange | None
) -> DataFrame:
    """Overwrite the sketches in the ``refresh`` range (all days if None); return the full table."""
    table = VersionedTable(workspace, name, sketches.schema.toNullable().toDDL())
    if refresh is not None:
        sketches = sketches.unionByName(table.latest().where(~refresh.covers("dt")))
    table.write_next(sketches)
    return table.latest()


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(xxhash64(column), HLL_LG_CONFIG_K).alias("sketch")


def run_approx_cumulative_reach(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange = defaults.COHORT_DAYS,
    refresh: DayRange | None = None,
    workspace: Workspace | None = None,
    table: str = "cohort_day_sketches",
) -> DataFrame:
    """Store daily cohort sketches and use them to estimate cumulative and 30-day reach.

    One row per calendar day; ``reach`` and ``reach_30`` are accurate to about 2%.
    If ``refresh`` is set, only those days are read and their sketches rebuilt.
    """
    cohort = load(spark, source, "cohort_days")
    sketches = build_daily_member_sketches(
        cohort.where(refresh.covers("dt")) if refresh else cohort
    )
    stored = store_sketches(
        sketches, workspace or Workspace.fresh(spark), table, refresh
    )
    return estimate_reach(stored, days)


def run_approx_exposure_audience(
    spark: SparkSession,
    source: str,
    *,
    refresh: DayRange | None = None,
    workspace: Workspace | None = None,
    table: str = "exposure_day_sketches",
) -> DataFrame:
    """Store daily sketches per app and use them to estimate weekly and total audiences.

    One row per group of each ``grain``: ``week_app``, ``week``, ``app`` and ``all``. Impressions
    (``show_pv``) are exact, and unique devices (``show_uv``) are accurate to about 2%.
    If ``refresh`` is set, only those days are read and their sketches rebuilt.
    """
    log = load(spark, source, "client_log")
    sketches = build_daily_exposure_sketches(
        filter_log_by_date_range(log, refresh) if refresh else log
    )
    stored = store_sketches(
        sketches, workspace or Workspace.fresh(spark), table, refresh
    )
    return estimate_audience(stored)


def run_approx_partner_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the monthly device overlap for each pair of content partners.

    One row per ``month_id`` and partner pair. ``either_uv`` and ``both_uv`` are accurate to about
    2% of ``either_uv``.
    """
    return approx_partner_overlap(load(spark, source, "plays"))
