"""Tests for streaming jobs: out-of-order data and crashes between a batch's write and commit."""

from __future__ import annotations

import random
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from screentally import defaults
from screentally.rules import DOWNLOAD, EXPOSURE
from screentally.sources.schemas import ddl
from screentally.sources.tables import load
from screentally.streaming import state
from screentally.streaming.cohort import ReachStream
from screentally.streaming.exposure import GameExposureStream
from screentally.streaming.feed import FILE_COLUMNS, FileSource, was_rewritten
from screentally.streaming.journeys import DownloadAttributionStream, StoreVisitStream
from screentally.workspace import Workspace
from tests.rows import event, movie_order, vip_order, member, play
from tests.support import (
    arrow_table,
    assert_rows,
    at,
    create_df,
    list_scratch_tables,
    to_tuples,
    write_source_tables,
)


@dataclass
class IncrementalSource:
    """A source directory whose tables are appended to one file at a time."""

    folder: Path

    def send(self, table: str, rows: Sequence[tuple]) -> str:
        """Atomically add a Parquet file to the table and return the source path."""
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(arrow_table(ddl(table), rows), table_dir / "_unfinished")
        (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
        return str(self.folder)


@pytest.fixture
def arrivals(tmp_path) -> IncrementalSource:
    return IncrementalSource(tmp_path)


def delete_latest_commits(workspace: Workspace) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between write and commit."""
    commit_dirs = list(
        Path(urlparse(workspace.path("checkpoints")).path).glob("*/*/*/commits")
    )
    assert commit_dirs
    for commit_dir in commit_dirs:
        latest_batch_id = max(int(file.name) for file in commit_dir.glob("[0-9]*"))
        for name in (str(latest_batch_id), f".{latest_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("small_batch_rows", [0, state.SMALL_BATCH_ROWS])
def test_first_seen_deduplicates_across_batches_of_any_size(
    spark, workspace, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(state, "SMALL_BATCH_ROWS", small_batch_rows)
    log = state.ArrivalLog(state.JobTables(workspace, "job"), "_arrivals", "day")
    old_rows = [(1, "a"), (1, None), (2, "b")]
    new_rows = [(1, ""), (1, "b"), (3, None)]
    for batch_id, rows in enumerate([old_rows, (old_rows + new_rows) * 2]):
        days = log.add(create_df(spark, "day int, mac string", rows), batch_id)
    assert_rows(log.first_seen(1, days).select("day", "mac"), new_rows)


def test_replayed_batch_restores_partition_lost_during_publish(spark, workspace):
    schema = "key string, n int, day int"
    table = state.StateTable(
        state.JobTables(workspace, "job"), schema, ["day", "key"], "day"
    )

    def upsert(batch_id: int, *rows: tuple) -> None:
        changes_df = create_df(spark, f"{schema}, removed boolean", rows)
        table.upsert(changes_df, batch_id, {row[2] for row in rows})

    upsert(
        0,
        ("a", 0, 1, False),
        (None, 0, 1, None),
        ("b", 0, 2, False),
        ("c", 0, 3, False),
    )
    upsert(1, ("a", None, 1, False), ("b", None, 2, True))
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (day = 1)")
    upsert(1, ("a", None, 1, False), ("b", None, 2, True))
    assert_rows(table.read(), [("a", None, 1), (None, 0, 1), ("c", 0, 3)])


def make_daily_rows(day: str) -> dict[str, list[tuple]]:
    """Build one day of input rows for every stream, using a single account and device."""
    return {
        "cohort_days": [member(day, "A")],
        "movie_orders": [movie_order("A", day, dt=defaults.PAYMENT_RULE.snapshot)],
        "vip_orders": [vip_order("A", day, day)],
        "plays": [play("TV", day=day)],
        "client_log": [
            event("TV", "KITE", f"{day} 20:00", event_name)
            for event_name in (EXPOSURE, DOWNLOAD)
        ],
    }


def test_late_event_merges_two_visits(workspace, arrivals):
    job = StoreVisitStream(workspace)
    times = ["2020-01-01 23:30", "2020-01-02 00:00", "2020-01-02 00:30"]
    initial_events = [event("TV", "KITE", times[0]), event("TV", "KITE", times[2])]
    assert job.follow(arrivals.send("client_log", initial_events)).count() == 2
    late_events = [
        event("tv", "KITE", times[1], DOWNLOAD),
        event("tv", "kite", times[0]),
    ]
    visits_df = job.follow(arrivals.send("client_log", late_events))
    assert_rows(visits_df, [("TV", at(times[0]), at(times[2]), 3, 2, 1)])


def test_merged_visit_does_not_reappear_when_long_visit_is_updated(workspace, arrivals):
    times = [at("2020-01-01") + timedelta(minutes=30 * step) for step in range(6 * 48)]
    events = [event("TV", "KITE", time.isoformat(" ")) for time in times]
    for batch in (
        [events[0], events[120]],
        events,
        [event("TV", "OTHER", "2020-01-05 12:10")],
    ):
        visits_df = StoreVisitStream(workspace).follow(
            arrivals.send("client_log", batch)
        )
    assert_rows(
        visits_df, [("TV", times[0], times[-1], len(times) + 1, len(times) + 1, 0)]
    )


def test_running_stream_updates_download_attribution_on_late_view(
    spark, workspace, arrivals
):
    job = DownloadAttributionStream(workspace)
    view_time = "9999-12-30 23:50"
    download_time = "9999-12-31 00:20"
    source = arrivals.send("client_log", [event("TV", "KITE", download_time, DOWNLOAD)])
    (query,) = job.start(
        FileSource.of(spark, source, "client_log").stream(1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert_rows(job.result(), [("TV", "KITE", at(download_time), None, None)])
        arrivals.send("client_log", [event("TV", "KITE", view_time)])
        query.processAllAvailable()
        assert_rows(
            job.result(), [("TV", "KITE", at(download_time), at(view_time), "home")]
        )
    finally:
        query.stop()


def test_quarantines_invalid_event_times_and_counts_late_views(
    spark, workspace, arrivals
):
    job = GameExposureStream(workspace, create_df(spark, "apk string", [("KITE",)]))
    invalid_times = [None, at("2019-12-30 23:59"), at("2030-01-01")]
    invalid_views = [event("TV", "KITE", event_time=time) for time in invalid_times]
    job.follow(
        arrivals.send(
            "client_log", [*invalid_views, event("TV", "KITE", "2020-01-06 20:00")]
        )
    )
    late_views = [event(None, "KITE", event_time=at("2019-12-31 00:00"))]
    hourly_df = job.follow(arrivals.send("client_log", late_views))
    assert_rows(
        hourly_df,
        [(at("2020-01-06 20:00"), "KITE", 1, 1), (at("2019-12-31"), "KITE", 1, 0)],
    )
    assert_rows(job.set_aside().select("event_time"), zip(invalid_times))


def test_rewritten_source_file_is_not_double_counted(workspace, tmp_path):
    members = [member("2020-01-01", "A"), member("2020-01-02", "B")]
    ReachStream(workspace).follow(
        write_source_tables(tmp_path, {"cohort_days": members})
    )
    updated_source = write_source_tables(
        tmp_path, {"cohort_days": [*members, member("2020-02-01", "C")]}
    )
    for _ in range(2):
        reach_df = ReachStream(workspace).follow(updated_source)
        assert_rows(
            reach_df, [("2020-01-01", 1, 1), ("2020-01-02", 1, 2), ("2020-02-01", 1, 3)]
        )


def test_out_of_order_batches_update_first_seen_day_without_leaking_scratch_tables(
    spark, workspace, arrivals
):
    days = ["2020-01-03", "2020-01-02", "2020-01-01"]
    for day in days:
        source = arrivals.send("cohort_days", [member(day, "A")])
    scratch_tables_before = list_scratch_tables(spark)
    reach_df = ReachStream(workspace).follow(source, files_per_batch=1)
    assert_rows(reach_df, zip(days, (0, 0, 1), (1, 1, 1)))
    assert list_scratch_tables(spark) == scratch_tables_before


def test_rewrite_detection_ignores_appends_and_expired_partitions(spark):
    def make_listing(*paths: str, mtime: int = 0):
        return create_df(
            spark, FILE_COLUMNS, [("root", path[0], path, mtime) for path in paths]
        )

    assert not was_rewritten(
        make_listing("1/a", "2/a"), make_listing("2/a", "2/b", "3/a")
    )
    assert was_rewritten(make_listing("1/a", "2/a"), make_listing("1/a", "2/b"))
    assert was_rewritten(make_listing("1/a"), make_listing("1/a", mtime=1))
