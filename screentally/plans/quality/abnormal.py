"""Detection of MAC addresses that appear automated or shared by multiple devices."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    nullif,
    to_date,
    upper,
    when,
    zeroifnull,
)

from screentally import defaults
from screentally.functions.clock import HOUR, floor_to, to_micros
from screentally.functions.days import DayRange
from screentally.functions.ids import is_present
from screentally.operators.frames import union_by_name
from screentally.operators.joins import dimension_join
from screentally.plans.identity.devices import canonical_id
from screentally.plans.store.events import store_events
from screentally.plans.viewing.engagement import cohort_engagement
from screentally.plans.viewing.plays import filter_qualifying_plays
from screentally.rules import ANY_PARTNER
from screentally.sources.tables import load

_SECONDS_PER_DAY = 86400


@dataclass(frozen=True)
class HouseholdLimits:
    """Upper bounds on plausible activity for a single household TV.

    A device left running or an upload backlog can report over 24 hours of viewing on a day or two,
    or on a small share of active days over a long history, but no more. Human viewers also do not
    repeatedly produce plays of identical duration.
    """

    overfull_days: int = 2
    overfull_share: float = 0.1
    same_length_plays: int = 30
    same_length_share: float = 0.5
    daily_accounts: int = 8
    hourly_store_events: int = 120


def flag_abnormal_devices(
    plays: DataFrame,
    sign_ins: DataFrame,
    log: DataFrame,
    limits: HouseholdLimits = HouseholdLimits(),
) -> DataFrame:
    """Compute activity metrics, an ``abnormal`` flag and its ``reasons`` per upper-cased ``mac``.

    Resent rows are deduplicated, so a poor connection alone never causes a device to be flagged.
    """
    metrics = union_by_name(
        _compute_viewing_metrics(plays.where(is_present("mac"))),
        _compute_sign_in_metrics(sign_ins.where(is_present("mac"))),
        _compute_store_metrics(log.where(is_present("mac"))),
    )
    devices = metrics.groupBy("mac").agg(
        *(zeroifnull(F.max(name)).alias(name) for name in metrics.columns[1:])
    )
    same_length_threshold = greatest(
        lit(limits.same_length_plays), col("plays") * limits.same_length_share
    )
    overfull_threshold = greatest(
        lit(limits.overfull_days), col("active_days") * limits.overfull_share
    )
    rules = {
        "more_than_a_day_per_day": col("overfull_days") > overfull_threshold,
        "identical_plays": col("same_length_plays") > same_length_threshold,
        "many_accounts": col("daily_accounts") > limits.daily_accounts,
        "event_bursts": col("hourly_store_events") > limits.hourly_store_events,
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    return devices.withColumns(
        {"reasons": nullif(reasons, lit("")), "abnormal": reasons != ""}
    )


def exclude_abnormal_devices(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Drop rows whose ``mac`` (case-insensitive) was flagged by :func:`flag_abnormal_devices`."""
    flagged = devices.where("abnormal").select(col("mac").alias("_mac"))
    keyed = df.withColumn("_mac", upper("mac"))
    return dimension_join(keyed, flagged, ["_mac"], "left_anti").drop("_mac")


def _compute_viewing_metrics(plays: DataFrame) -> DataFrame:
    distinct_plays = (
        filter_qualifying_plays(plays, ANY_PARTNER)
        .groupBy(upper("mac").alias("mac"), "start_time", "dur")
        .agg(F.min(to_date("dt")).alias("day"))
    )
    is_day_total = col("day").isNotNull()
    return (
        distinct_plays.withColumn("length", col("dur"))
        .groupingSets([("mac", "day"), ("mac", "length")], "mac", "day", "length")
        .agg(count("dur").alias("plays"), F.sum("dur").alias("seconds"))
        .groupBy("mac")
        .agg(
            F.sum(when(is_day_total, col("plays"))).alias("plays"),
            count_if(is_day_total).alias("active_days"),
            count_if(is_day_total & (col("seconds") > _SECONDS_PER_DAY)).alias(
                "overfull_days"
            ),
            F.max(when(~is_day_total, col("plays"))).alias("same_length_plays"),
        )
    )


def _compute_sign_in_metrics(sign_ins: DataFrame) -> DataFrame:
    device_days = canonical_id(sign_ins.where(is_present("third_open_id")))
    return device_days.select("mac", col("candidates").alias("daily_accounts"))


def _compute_store_metrics(log: DataFrame) -> DataFrame:
    """Count a device's events by event hour and arrival date, since clock resets repeat hours."""
    return (
        store_events(log.dropna(subset="event_time"))
        .groupBy("mac", "event_time", "event_name", "apk")
        .agg(F.min("day").alias("day"))
        .groupBy("mac", "day", floor_to(to_micros("event_time"), HOUR))
        .agg(count("event_time").alias("hourly_store_events"))
        .select("mac", "hourly_store_events")
    )


def run_abnormal_devices(spark: SparkSession, source: str) -> DataFrame:
    """Flag devices whose viewing, sign-ins or store events look automated or cloned.

    One row per upper-cased ``mac`` with the metrics checked against :class:`HouseholdLimits`, the
    ``abnormal`` flag and the ``reasons``.
    """
    return flag_abnormal_devices(
        *(
            load(spark, source, table)
            for table in ("plays", "device_accounts", "client_log")
        )
    )


def run_engagement_without_abnormal(
    spark: SparkSession, source: str, *, days: DayRange = defaults.ENGAGEMENT_DAYS
) -> DataFrame:
    """Report daily engagement, excluding plays from devices that look automated or cloned.

    The schema matches the engagement report, so the two can be compared directly.
    """
    tables = ("plays", "device_accounts", "client_log", "cohort_days")
    plays, sign_ins, log, cohort = (load(spark, source, table) for table in tables)
    filtered_plays = exclude_abnormal_devices(
        plays, flag_abnormal_devices(plays, sign_ins, log)
    )
    return cohort_engagement(filtered_plays, sign_ins, cohort, days)
