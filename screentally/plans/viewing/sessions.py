"""Event-time analysis of plays: sessionization per device and peak concurrency per partner.

A play's interval is derived from its start time and duration. The reported stop time is too
unreliable to use, and the arrival date is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from screentally.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_to,
    from_micros,
    to_micros,
)
from screentally.functions.ids import is_present
from screentally.functions.numbers import integer_divide
from screentally.operators.frames import partition_finely
from screentally.operators.intervals import merge_intervals, compute_peak_concurrency
from screentally.plans.viewing.plays import filter_qualifying_plays
from screentally.rules import ANY_PARTNER
from screentally.sources.tables import load


def get_distinct_device_plays(plays: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct uppercased ``mac``, ``start_time`` and ``dur`` of plays that have a MAC.

    Any additional ``keys`` are included in the output and the deduplication key.
    """
    return _deduplicate_timed_plays(
        plays.where(is_present("mac")).withColumn("mac", upper("mac")), "mac", *keys
    )


def viewing_sessions(plays: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize each device's plays, counting overlapping time once in ``covered_seconds``.

    Duplicates share a device and start minute, so one repartition on those keys serves both
    deduplication and the per-minute interval merge. The minute limits skew from busy devices.
    """
    grain = ANY_PARTNER.min_seconds * SECOND
    minute = floor_to(to_micros("start_time"), grain)
    repartitioned = partition_finely(plays, upper("mac"), minute).withColumn(
        "minute", minute
    )
    sessions = merge_intervals(
        _to_intervals(get_distinct_device_plays(repartitioned, "minute")).withColumn(
            "vv", lit(1)
        ),
        "mac",
        gap=gap_seconds * SECOND,
        grain=grain,
        sums=["vv", "dur"],
        partitioned=True,
    )
    return sessions.select(
        "mac",
        from_micros("start").alias("session_start"),
        from_micros("end").alias("session_end"),
        "vv",
        "dur",
        integer_divide(col("covered"), lit(SECOND)).alias("covered_seconds"),
    )


def peak_concurrent_plays(plays: DataFrame) -> DataFrame:
    """Return the number of plays started and the peak concurrency per partner and clock hour."""
    intervals = _to_intervals(_deduplicate_timed_plays(plays, "partner", "mac"))
    peaks = compute_peak_concurrency(intervals, "partner", period=HOUR, slot=5 * MINUTE)
    return peaks.select(
        "partner", from_micros("period").alias("hour_start"), "started", "peak"
    )


def _deduplicate_timed_plays(plays: DataFrame, *keys: str) -> DataFrame:
    valid_plays = filter_qualifying_plays(plays, ANY_PARTNER).where(
        col("start_time").isNotNull()
    )
    return valid_plays.select(*keys, "start_time", "dur").distinct()


def _to_intervals(plays: DataFrame) -> DataFrame:
    with_start = plays.withColumn("start", to_micros("start_time"))
    return with_start.withColumn("end", col("start") + col("dur") * SECOND)


def run_viewing_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Group plays into sessions with a 30-minute inactivity timeout.

    One row per uppercased ``mac`` and session. ``dur`` is the sum of play durations, while
    ``covered_seconds`` counts overlapping time only once.
    """
    return viewing_sessions(load(spark, source, "plays"))


def run_peak_concurrent_plays(spark: SparkSession, source: str) -> DataFrame:
    """Report each partner's hourly peak of concurrent plays, for capacity planning and licensing.

    One row per ``partner`` and ``hour_start`` with an active play: the number of plays ``started``
    and the ``peak`` concurrency, which includes plays that began in an earlier hour.
    """
    return peak_concurrent_plays(load(spark, source, "plays"))
