"""Viewing activity over fixed periods, rolling windows and the days around a first payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    to_date,
    upper,
)

from screentally import defaults
from screentally.functions.days import DayRange, day_literal, format_day
from screentally.functions.ids import is_present
from screentally.functions.numbers import share, sum_or_zero
from screentally.operators.cumulative import (
    get_first_seen_dates,
    count_rolling_distinct,
)
from screentally.operators.frames import union_by_name
from screentally.operators.joins import salted_join, splittable_join
from screentally.operators.spine import align_days, date_spine
from screentally.plans.identity.devices import get_valid_sign_ins
from screentally.plans.payers.lines import normalize_payer_ids, load_paid_lines
from screentally.plans.viewing.plays import (
    filter_qualifying_plays,
    device_day_totals,
    filter_plays_by_device_days,
)
from screentally.rules import ANY_PARTNER, MAIN_PARTNER, PlayRule
from screentally.sources.tables import load
from screentally.workspace import materialize


def viewing_by_period(
    plays: DataFrame, days: DayRange, period_days: int, rule: PlayRule = MAIN_PARTNER
) -> DataFrame:
    """Aggregate viewing for periods that start within ``days``; the last may extend beyond it."""
    if period_days < 1:
        raise ValueError("a period must have at least one day")
    day_in_period = datediff("dt", day_literal(days.start)) % period_days
    plays_in_range = plays.where(
        days.widen(after=period_days - 1).covers("partition_day")
    )
    period_start = date_sub("dt", day_in_period)
    per_device = device_day_totals(plays_in_range, rule).withColumn(
        "first", period_start
    )
    spine = date_spine(plays.sparkSession, days, period_days)
    return (
        union_by_name(
            per_device.where(days.covers("first")),
            spine.select(to_date("dt").alias("first")),
        )
        .groupBy("first")
        .agg(
            format_day("first").alias("period_start"),
            format_day(date_add("first", period_days - 1)).alias("period_end"),
            count_distinct("dt").alias("play_days"),
            count_distinct("mac").alias("uv"),
            sum_or_zero("vv").alias("vv"),
            F.sum("dur").alias("dur"),
        )
        .drop("first")
    )


def rolling_active_devices(plays: DataFrame, days: DayRange) -> DataFrame:
    """Compute exact active device counts over trailing 1, 7 and 30 days for each of ``days``."""
    window_sizes = (1, 7, 30)
    activity = (
        filter_qualifying_plays(plays, ANY_PARTNER)
        .where(
            is_present("mac") & days.widen(before=max(window_sizes) - 1).covers("dt")
        )
        .withColumn("mac", upper("mac"))
    )
    counts = align_days(
        days, count_rolling_distinct(activity, "mac", "dt", window_sizes, "uv")
    )
    report = counts.where(days.covers("dt")).fillna(0)
    return report.withColumn("stickiness", share("uv_1", "uv_30"))


def viewing_around_first_payment(
    paid_lines: DataFrame,
    sign_ins: DataFrame,
    plays: DataFrame,
    days: DayRange,
    max_offset: int = 14,
) -> DataFrame:
    """Aggregate viewing by day offset from first payment for payers who first paid within ``days``.

    The payers' device-day pairs are resolved first, so only their plays are deduplicated.
    """
    payers = (
        get_first_seen_dates(normalize_payer_ids(paid_lines), "open_id", "pay_date")
        .where(days.covers("dt"))
        .withColumnRenamed("dt", "first_paid")
    )
    scan_range = days.widen(max_offset, max_offset)
    device_days = materialize(
        salted_join(
            get_valid_sign_ins(sign_ins.where(scan_range.covers("dt"))),
            payers,
            ["open_id"],
        )
        .select(
            "dt", "mac", "open_id", datediff("dt", "first_paid").alias("day_offset")
        )
        .where(F.abs("day_offset") <= max_offset)
        .distinct()
    )
    payer_plays = filter_plays_by_device_days(
        plays.where(scan_range.covers("partition_day")), device_days
    )
    viewing = (
        splittable_join(
            device_days, device_day_totals(payer_plays, ANY_PARTNER), ["dt", "mac"]
        )
        .groupBy("open_id", "day_offset")
        .agg(F.sum("vv").alias("vv"), F.sum("dur").alias("dur"))
    )
    offsets = paid_lines.sparkSession.range(
        -max_offset, max_offset + 1, numPartitions=1
    )
    return (
        union_by_name(
            viewing, offsets.select(col("id").cast("int").alias("day_offset"))
        )
        .groupBy("day_offset")
        .agg(
            count("open_id").alias("viewers"),
            sum_or_zero("vv").alias("vv"),
            sum_or_zero("dur").alias("dur"),
        )
    )


def run_viewing_by_ten_days(
    spark: SparkSession, source: str, *, days: DayRange = defaults.PERIOD_DAYS
) -> DataFrame:
    """Report viewers, plays and watch time per ten-day period, including empty periods.

    One row per period, with its ``play_days``, devices (``uv``), plays (``vv``) and seconds watched
    (``dur``) for the main partner.
    """
    return viewing_by_period(load(spark, source, "plays"), days, period_days=10)


def run_rolling_active_devices(
    spark: SparkSession, source: str, *, days: DayRange = defaults.UPLOAD_DAYS
) -> DataFrame:
    """Count daily, weekly and monthly active devices for every day, with stickiness.

    ``uv_1``, ``uv_7`` and ``uv_30`` are exact distinct counts across all partners. ``stickiness``
    is ``uv_1 / uv_30`` (DAU/MAU).
    """
    return rolling_active_devices(load(spark, source, "plays"), days)


def run_viewing_around_first_payment(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange = defaults.FIRST_PAYMENT_DAYS,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
) -> DataFrame:
    """Report subscribers' viewing in the two weeks before and after their first payment.

    One row per ``day_offset`` from that payment, with ``viewers`` and the plays (``vv``) and
    seconds watched (``dur``) on the devices where they were signed in.
    """
    sign_ins = load(spark, source, "device_accounts")
    plays = load(spark, source, "plays")
    return viewing_around_first_payment(
        load_paid_lines(spark, source, snapshot), sign_ins, plays, days
    )
