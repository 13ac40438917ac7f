"""Streaming hourly counts of game detail page views from the client log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from screentally import defaults
from screentally.functions.clock import HOUR, floor_to, from_micros, to_micros
from screentally.functions.days import format_day
from screentally.functions.numbers import sum_or_zero
from screentally.operators.frames import union_by_name
from screentally.operators.joins import dimension_join
from screentally.plans.store.catalogue import game_packages
from screentally.plans.store.events import store_events
from screentally.rules import EXPOSURE
from screentally.sources.catalog import read_table
from screentally.sources.tables import load
from screentally.streaming.job import Sink, StreamingJob
from screentally.streaming.state import ArrivalLog, StateTable
from screentally.workspace import Scratch, Workspace


class GameExposureStream(StreamingJob):
    """Counts views and distinct devices per clock hour and game, and quarantines invalid views.

    A view is valid if its event time falls on its ingestion date or the day before. Hourly windows
    are never finalized, so late-arriving log partitions are still counted.
    """

    name = "live_game_exposure"
    reads = ("client_log",)

    def __init__(self, workspace: Workspace, games: DataFrame) -> None:
        super().__init__(workspace)
        self.games = games
        self.side_table = self.tables.claim("_set_aside")
        self.viewers = ArrivalLog(self.tables, "_viewers", "dt")
        schema = "dt string, hour bigint, apk string, show_pv bigint, show_uv bigint"
        self.hours = StateTable(
            self.tables, schema, ["dt", "hour", "apk"], partition="dt"
        )

    def sinks(self, client_log: DataFrame) -> list[Sink]:
        views = dimension_join(store_events(client_log, EXPOSURE), self.games, ["apk"])
        is_valid = datediff("day", "event_time").between(0, 1).eqNullSafe(True)
        hour = floor_to(to_micros("event_time"), HOUR).alias("hour")
        day = format_day("event_time").alias("dt")
        valid_views = views.where(is_valid).select(day, hour, "apk", "mac")
        return [
            Sink(valid_views, self.apply),
            Sink(views.where(~is_valid), self.side_table),
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's views and first-seen devices to the counts per hour and game."""
        keys = self.hours.keys
        with Scratch(self.spark) as scratch:
            views = scratch.store(
                batch_df.groupBy(*keys, "mac").agg(count("apk").alias("show_pv"))
            )
            days = self.viewers.add(views.drop("show_pv"), batch_id)
            new_viewers = self.viewers.first_seen(batch_id, days)
            updated_counts = (
                union_by_name(self.hours.read(days), views.drop("mac"), new_viewers)
                .groupBy(*keys)
                .agg(
                    F.sum("show_pv").alias("show_pv"),
                    (sum_or_zero("show_uv") + count("mac")).alias("show_uv"),
                )
            )
            self.hours.upsert(updated_counts, batch_id, days)

    def result(self) -> DataFrame:
        hourly = self.hours.read()
        return hourly.select(
            from_micros("hour").alias("hour_start"), "apk", "show_pv", "show_uv"
        )

    def set_aside(self) -> DataFrame:
        """Return the game views quarantined for failing event-time validation."""
        return read_table(self.spark, self.side_table)


def run_stream_game_exposure_hourly(
    spark: SparkSession,
    source: str,
    *,
    day: str = defaults.STORE_DAY,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count hourly views of the games listed on ``day`` as client log events arrive.

    Streams from the source and returns view and device counts per ``hour_start`` and ``apk``.
    """
    games = game_packages(load(spark, source, "app_info"), day)
    return GameExposureStream(workspace or Workspace.fresh(spark), games).follow(
        source, every
    )
