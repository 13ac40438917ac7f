"""ORC archiving of raw plays, with control totals to verify completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from screentally import defaults
from screentally.functions.days import DayRange
from screentally.operators.spine import align_days
from screentally.sources.day_folders import DayFolders
from screentally.sources.schemas import ddl
from screentally.sources.tables import load
from screentally.workspace import Workspace


def play_control_totals(plays: DataFrame, days: DayRange) -> DataFrame:
    """Compute control totals over the unfiltered records for every day in ``days``."""
    daily_totals = (
        plays.where(days.covers("partition_day"))
        .groupBy(col("partition_day").alias("dt"))
        .agg(
            count("partition_day").alias("row_count"),
            count_distinct("mac").alias("devices"),
            F.sum("dur").alias("total_dur"),
            F.min("start_time").alias("first_start"),
            F.max("stop_time").alias("last_stop"),
        )
    )
    return align_days(days, daily_totals).fillna(0, ["row_count", "devices"])


def run_play_folders_read(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange = defaults.ARCHIVE_READ_DAYS,
    calendar: DayRange = defaults.ARCHIVE_DAYS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Archive plays in daily ORC folders, then read ``days`` back and compute control totals.

    One row per calendar day, for reconciliation with the source before it is purged: row count,
    distinct devices, total duration, earliest start time and latest stop time.
    """
    root = (workspace or Workspace.fresh(spark)).path("play_archive")
    archive = DayFolders(spark, root, ddl("plays"), "partition_day")
    archive.add(load(spark, source, "plays"), calendar)
    return play_control_totals(archive.read(days), days)
