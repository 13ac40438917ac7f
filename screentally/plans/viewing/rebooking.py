"""Plays partitioned by event date, with support for late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    to_date,
    upper,
    when,
)

from screentally.functions.clock import timestamp_error_reason
from screentally.functions.days import DayRange, format_day
from screentally.functions.numbers import sum_or_zero
from screentally.operators.frames import union_by_name
from screentally.plans.viewing.plays import filter_qualifying_plays
from screentally.rules import MAIN_PARTNER
from screentally.sources.catalog import (
    create_table,
    read_table,
    replace_days,
    replace_table,
)
from screentally.sources.tables import load
from screentally.workspace import Scratch, Workspace

DAYS_PER_LOAD = 25
_PLAY_KEY = ["dt", "mac", "start_time", "dur"]


class EventTimePlaysTable:
    """Deduplicated plays, partitioned by start date, with their earliest ``arrival`` date."""

    def __init__(self, workspace: Workspace, name: str = "watched_plays") -> None:
        self.spark = workspace.spark
        self.table = workspace.table(name)
        self.quarantine = workspace.table(f"{name}_quarantine")
        self._loaded = workspace.table(f"{name}_loaded")
        schema = (
            "mac string, start_time timestamp_ntz, dur bigint, arrival date, dt string"
        )
        create_table(self.spark, self.table, schema, partition_by=["dt"])
        create_table(self.spark, self._loaded, "partition_day string, count bigint")

    def load(self, plays: DataFrame, days: DayRange) -> None:
        """Upsert the records that arrived within ``days``, rewriting only the affected partitions.

        Records with invalid timestamps are quarantined. Loads are idempotent and order-independent.
        """
        records = filter_qualifying_plays(
            plays.where(days.covers("partition_day")), MAIN_PARTNER
        )
        records = records.withColumn(
            "fault", timestamp_error_reason("start_time", col("dt"))
        )
        invalid_records = records.dropna(subset="fault").withColumnRenamed(
            "dt", "partition_day"
        )
        replace_days(invalid_records, self.quarantine, days.each(), "partition_day")

        updates = records.where(col("fault").isNull()).select(
            to_date("dt").alias("arrival"),
            format_day("start_time").alias("dt"),
            upper("mac").alias("mac"),
            "start_time",
            "dur",
        )
        with Scratch(self.spark) as scratch:
            updates, observed = scratch.store_observed(updates, days=collect_set("dt"))
            existing = read_table(self.spark, self.table).where(
                col("dt").isin(*observed["days"])
            )
            merged = (
                union_by_name(existing, updates)
                .groupBy(*_PLAY_KEY)
                .agg(F.min("arrival").alias("arrival"))
            )
            replace_days(merged, self.table)

    def catch_up(self, plays: DataFrame) -> None:
        """Incrementally load the source partitions that are new or whose row count has changed."""
        with Scratch(self.spark) as scratch:
            row_counts = scratch.store(plays.groupBy("partition_day").count())
            changed = row_counts.subtract(
                read_table(self.spark, self._loaded)
            ).collect()
            days = sorted(row.partition_day for row in changed)
            for offset in range(0, len(days), DAYS_PER_LOAD):
                batch = days[offset : offset + DAYS_PER_LOAD]
                self.load(plays, DayRange(batch[0], batch[-1]))
            replace_table(row_counts, self._loaded)

    def daily_totals(self) -> DataFrame:
        """Aggregate the stored plays by event date, with separate totals for late arrivals."""
        late_dur = when(col("arrival") > to_date("dt"), col("dur"))
        return (
            read_table(self.spark, self.table)
            .groupBy("dt")
            .agg(
                count_distinct("mac").alias("uv"),
                count("dur").alias("vv"),
                F.sum("dur").alias("dur"),
                count(late_dur).alias("late_vv"),
                sum_or_zero(late_dur).alias("late_dur"),
                format_day(F.max("arrival")).alias("last_arrival"),
            )
        )


def run_late_play_rebooking(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange | None = None,
    workspace: Workspace | None = None,
    table: str = "watched_plays",
) -> DataFrame:
    """Load plays by event date, restating the days affected by late-arriving records.

    Loads the records that arrived within ``days``, or by default all new or changed partitions.
    One row per event date ``dt``: ``uv``, ``vv``, ``dur``, the late-arriving subtotals ``late_vv``
    and ``late_dur``, and ``last_arrival``.
    """
    plays_table = EventTimePlaysTable(workspace or Workspace.fresh(spark), table)
    plays = load(spark, source, "plays")
    if days is None:
        plays_table.catch_up(plays)
    else:
        plays_table.load(plays, days)
    return plays_table.daily_totals()
