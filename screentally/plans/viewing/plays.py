"""Deduplication of uploaded playback records and daily totals per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, upper

from screentally.functions.ids import is_valid_device_id
from screentally.operators.joins import splittable_join
from screentally.rules import ANY_PARTNER, MAIN_PARTNER, PlayRule
from screentally.sources.tables import load

# Deduplication key: records that match on these columns are repeated uploads of the same play.
PLAY_KEY = ("dt", "mac", "start_time", "stop_time", "dur")


def filter_qualifying_plays(plays: DataFrame, rule: PlayRule) -> DataFrame:
    """Filter to the records that satisfy ``rule``, with their arrival date as ``dt``."""
    records = plays.where(col("dur").between(rule.min_seconds, rule.max_seconds))
    if rule.partner is not None:
        records = records.where(col("partner") == rule.partner)
    return records.withColumnRenamed("partition_day", "dt")


def dedup_plays(plays: DataFrame, rule: PlayRule = MAIN_PARTNER) -> DataFrame:
    """Deduplicate qualifying plays, recording each play's upload count as ``copies``."""
    return (
        filter_qualifying_plays(plays, rule)
        .groupBy(*PLAY_KEY)
        .agg(count("dt").alias("copies"))
    )


def device_day_totals(plays: DataFrame, rule: PlayRule = MAIN_PARTNER) -> DataFrame:
    """Return the play count (``vv``) and seconds watched (``dur``) per ``dt`` and ``mac``.

    Deduplicating on the full play key spreads high-volume devices across tasks and avoids skew.
    """
    return (
        dedup_plays(plays, rule)
        .groupBy("dt", "mac")
        .agg(count("dur").alias("vv"), F.sum("dur").alias("dur"))
    )


def get_valid_device_day_totals(plays: DataFrame) -> DataFrame:
    """Return daily totals across all partners for each valid, uppercased MAC address."""
    valid_plays = plays.where(is_valid_device_id("mac")).withColumn("mac", upper("mac"))
    return device_day_totals(valid_plays, ANY_PARTNER)


def filter_plays_by_device_days(plays: DataFrame, device_days: DataFrame) -> DataFrame:
    """Semi-join plays from valid devices to ``device_days`` on date and uppercased ``mac``."""
    join_keys = ["partition_day", "mac"]
    distinct_device_days = device_days.select("dt", "mac").toDF(*join_keys).distinct()
    valid_plays = plays.where(is_valid_device_id("mac")).withColumn("mac", upper("mac"))
    return splittable_join(valid_plays, distinct_device_days, join_keys, "left_semi")


def run_dedup_plays(spark: SparkSession, source: str) -> DataFrame:
    """Filter and deduplicate the main partner's playback records.

    Devices can upload a play more than once. One row per arrival date, ``mac``, start time, stop
    time and duration, with the number of ``copies`` received.
    """
    return dedup_plays(load(spark, source, "plays"))


def run_device_day_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each device's plays and watch time per day.

    One row per arrival date and raw, case-sensitive ``mac``; the viewing reports build on these.
    """
    return device_day_totals(load(spark, source, "plays"))
