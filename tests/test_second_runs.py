"""Tests for rerunning jobs in the same workspace or database with new data or date ranges."""

from __future__ import annotations

import pytest

from screentally.functions.days import DayRange
from screentally.jobs import discover_jobs
from screentally.plans.viewing.archive import run_play_folders_read
from screentally.plans.viewing.backfill import run_engagement_backfill
from screentally.plans.viewing.rebooking import run_late_play_rebooking
from screentally.sources.catalog import partitions
from tests.rows import DAY, event, play
from tests.support import assert_rows, at, list_input_files, write_source_tables

DAYS = DayRange("2020-01-01", "2020-01-03")
FIRST, SECOND, THIRD = DAYS.each()


@pytest.fixture
def source_of(spark, tmp_path_factory):
    return lambda **tables: write_source_tables(
        tmp_path_factory.mktemp("source"), tables
    )


def test_archive_rerun_updates_changed_day_and_preserves_others(
    spark, workspace, source_of
):
    for plays in ([play("TV"), play("TV", day=SECOND)], [play("TV")] * 3):
        source = source_of(plays=plays)
        totals_df = run_play_folders_read(
            spark, source, days=DAYS, calendar=DAYS, workspace=workspace
        )
    assert_rows(totals_df.select("dt", "row_count"), zip(DAYS.each(), (3, 1, 0)))


def test_backfill_of_extended_range_processes_only_new_chunks(
    spark, workspace, source_of
):
    source = source_of(plays=[play("TV"), play("TV", day="2020-01-15")])
    for end in ("2020-01-10", "2020-01-20"):
        days = DayRange(DAY, end)
        result_df = run_engagement_backfill(
            spark, source, days=days, workspace=workspace
        )
    assert_rows(result_df.select("dt", "run_no"), [(DAY, 1), ("2020-01-15", 2)])


def test_late_plays_overwrite_only_affected_partitions(spark, workspace, source_of):
    plays = [
        play("TV"),
        play("TV", day=SECOND),
        play("TV", start_time=at("1970-01-01")),
    ]
    run_late_play_rebooking(spark, source_of(plays=plays), workspace=workspace)
    original_files = list_input_files(spark.table(workspace.table("watched_plays")))
    duplicate_play, late_play = (
        play(mac, partition_day=THIRD) for mac in ("tv", "LATE")
    )
    updated_source = source_of(plays=[*plays, duplicate_play, late_play])
    for days in (None, DAYS):
        totals_df = run_late_play_rebooking(
            spark, updated_source, days=days, workspace=workspace
        )
        assert_rows(
            totals_df,
            [(FIRST, 2, 2, 120, 1, 60, THIRD), (SECOND, 1, 1, 60, 0, 0, SECOND)],
        )
        if days is None:
            assert [file.parent.name for file in original_files if file.exists()] == [
                f"dt={SECOND}"
            ]
    quarantine_df = spark.table(workspace.table("watched_plays_quarantine"))
    assert_rows(quarantine_df.select("partition_day", "fault"), [(FIRST, "reset")])


@pytest.mark.parametrize("name", ["account_tags", "device_owner_history"])
def test_full_refresh_overwrites_previous_run(spark, workspace, source_of, name):
    for account in ("OLD", "NEW"):
        source = source_of(device_accounts=[(DAY, "TV", account)])
        discover_jobs()[name](spark, source, workspace=workspace)
    assert_rows(spark.table(workspace.table(name)).select("open_id"), [("NEW",)])


@pytest.mark.parametrize(
    ("name", "table", "column"),
    [
        ("client_log_flatten", "store_events", "dt"),
        ("play_validation", "valid_plays", "partition_day"),
    ],
)
def test_cleaned_tables_are_partitioned_by_day(
    spark, workspace, source_of, name, table, column
):
    source = source_of(
        plays=[play("0123456789AB", 3600, day) for day in DAYS.each()],
        client_log=[event("TV", "KITE", f"{day} 20:00") for day in DAYS.each()],
    )
    discover_jobs()[name](spark, source, workspace=workspace)
    assert partitions(spark, workspace.table(table)) == [
        {column: day} for day in DAYS.each()
    ]
