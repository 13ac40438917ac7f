"""Streaming download attribution and sessionization of app store events, including late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, to_date, unix_date, when

from screentally.functions.clock import MINUTE, floor_to, from_micros, to_micros
from screentally.functions.ids import is_present
from screentally.operators.frames import union_by_name
from screentally.operators.intervals import merge_intervals
from screentally.operators.timeline import as_of_join
from screentally.plans.store.events import get_app_events, store_events
from screentally.rules import DOWNLOAD, EXPOSURE
from screentally.streaming.job import Sink, StreamingJob
from screentally.streaming.state import ArrivalLog, StateTable
from screentally.workspace import Workspace

HALF_HOUR = 30 * MINUTE
# Sentinel partition for the rare visits that cross more than one midnight; never a real epoch day.
_LONG_VISITS_PARTITION = 2**31 - 1


class DownloadAttributionStream(StreamingJob):
    """Attributes each download to the latest view of the app's page in the preceding 30 minutes.

    A view can arrive arbitrarily late, and a watermarked join cannot retract rows it has emitted.
    Events are therefore stored in a table, and each batch reattributes downloads near its events.
    """

    name = "live_download_attribution"
    reads = ("client_log",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.events = ArrivalLog(self.tables, "_events", "clock_day")
        schema = "clock_day int, mac string, apk string, at bigint, viewed_at bigint, page string"
        keys = ["clock_day", "mac", "apk", "at"]
        self.downloads = StateTable(self.tables, schema, keys, partition="clock_day")

    def sinks(self, log_df: DataFrame) -> list[Sink]:
        events_df = get_app_events(
            log_df.dropna(subset="event_time"), EXPOSURE, DOWNLOAD
        )
        return [
            Sink(
                events_df.select(*_clock(), "mac", "apk", "event_name", "page"),
                self.apply,
            )
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute attribution for downloads close in time to the batch's events."""
        days = self.events.add(batch_df, batch_id)
        slot = floor_to(col("at"), HALF_HOUR)
        join_keys = ["mac", "apk", "slot"]

        def get_nearby_events(event_name: str, *offsets: int) -> DataFrame:
            """Return events in the 30-minute slots at the given offsets from the batch's events."""
            slots = explode(array(*(slot + offset * HALF_HOUR for offset in offsets)))
            affected_slots_df = (
                self.events.of_batch(batch_id, days)
                .withColumn("slot", slots)
                .select(*join_keys)
            )
            stored_df = self.events.of_days(
                {day + offset for day in days for offset in offsets}, batch_id + 1
            )
            events_df = stored_df.where(col("event_name") == event_name).withColumn(
                "slot", slot
            )
            return events_df.join(affected_slots_df.distinct(), join_keys, "left_semi")

        downloads_df = (
            get_nearby_events(DOWNLOAD, 0, 1).select(*self.downloads.keys).distinct()
        )
        grouped_views = get_nearby_events(EXPOSURE, -1, 0, 1).groupBy(
            "mac", "apk", "at"
        )
        views_df = grouped_views.agg(F.min("page").alias("page"))
        attributed_df = as_of_join(
            downloads_df, views_df, ["mac", "apk"], "at", "viewed_at", HALF_HOUR
        )
        self.downloads.upsert(
            attributed_df, batch_id, {day + offset for day in days for offset in (0, 1)}
        )

    def result(self) -> DataFrame:
        return self.downloads.read().select(
            "mac",
            "apk",
            from_micros("at").alias("download_time"),
            from_micros("viewed_at").alias("exposure_time"),
            "page",
        )


class StoreVisitStream(StreamingJob):
    """Sessionizes each device's store events into visits with gaps of at most 30 minutes.

    Events are deduplicated, then merged with the stored visits for the same devices and nearby
    days, without reprocessing those visits' events. Visits superseded by a merge are deleted.
    """

    name = "live_store_visits"
    reads = ("client_log",)
    counts = ("event_count", "exposures", "downloads")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.events = ArrivalLog(self.tables, "_events", "clock_day")
        bigint_fields = ", ".join(
            f"{name} bigint" for name in ("start", "end", *self.counts)
        )
        schema = f"clock_day int, mac string, {bigint_fields}"
        keys = ["clock_day", "mac", "start"]
        self.visits = StateTable(self.tables, schema, keys, partition="clock_day")

    def sinks(self, log_df: DataFrame) -> list[Sink]:
        events_df = store_events(
            log_df.where(is_present("mac")).dropna(subset="event_time")
        )
        return [
            Sink(events_df.select(*_clock(), "mac", "event_name", "apk"), self.apply)
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch's new events with the stored visits they could overlap or extend."""
        days = self.events.add(batch_df, batch_id)
        new_events_df = self.events.first_seen(batch_id, days).select(
            "mac",
            *(col("at").alias(name) for name in ("start", "end")),
            *(lit(1).alias(name) for name in ("event_count", "new_events")),
            col("event_name").eqNullSafe(EXPOSURE).cast("int").alias("exposures"),
            col("event_name").eqNullSafe(DOWNLOAD).cast("int").alias("downloads"),
        )
        devices_df = self.events.of_batch(batch_id, days).select("mac").distinct()
        partitions = {
            _LONG_VISITS_PARTITION,
            *(day + offset for day in days for offset in (-2, -1, 0, 1)),
        }
        stored_df = self.visits.read(partitions).join(devices_df, "mac", "left_semi")
        merged_df = merge_intervals(
            union_by_name(stored_df, new_events_df),
            "mac",
            HALF_HOUR,
            HALF_HOUR,
            [*self.counts, "new_events"],
        )
        start_day, end_day = (
            unix_date(to_date(from_micros(name))) for name in ("start", "end")
        )
        partition_day = (
            when(end_day - start_day <= 1, start_day)
            .otherwise(_LONG_VISITS_PARTITION)
            .cast("int")
        )
        changes_df = (
            merged_df.withColumn("clock_day", partition_day)
            .join(stored_df.select(*self.visits.keys), self.visits.keys, "full")
            .withColumn("removed", col("end").isNull())
            .where("removed OR new_events > 0")
        )
        self.visits.upsert(changes_df, batch_id, partitions)

    def result(self) -> DataFrame:
        return self.visits.read().select(
            "mac",
            from_micros("start").alias("visit_start"),
            from_micros("end").alias("visit_end"),
            *self.counts,
        )


def _clock() -> tuple[Column, Column]:
    """Return the event's day and timestamp from the device clock, which are stable across resends.

    Both are relative to the Unix epoch, since a faulty clock may report a year that cannot be
    formatted as a date.
    """
    epoch_day = unix_date(to_date("event_time"))
    return epoch_day.alias("clock_day"), to_micros("event_time").alias("at")


def run_stream_download_attribution(
    spark: SparkSession,
    source: str,
    *,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Attribute each incoming download to the detail-page view that led to it.

    Streams the source and returns the stored downloads; ``exposure_time`` and ``page`` are null for
    unattributed downloads.
    """
    return DownloadAttributionStream(workspace or Workspace.fresh(spark)).follow(
        source, every
    )


def run_stream_store_visits(
    spark: SparkSession,
    source: str,
    *,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize incoming store events into visits, merging visits that a late event connects.

    Streams the source and returns the stored visits, each with its total event count and its
    ``exposures`` and ``downloads`` counts.
    """
    return StoreVisitStream(workspace or Workspace.fresh(spark)).follow(source, every)
