"""Tests for edge cases and shuffle behavior in the viewing jobs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from screentally.jobs import discover_jobs
from screentally.plans.viewing.sessions import peak_concurrent_plays, viewing_sessions
from screentally.session import settings
from tests.rows import DAY, play
from tests.support import (
    NO_AUTOMATIC_BROADCAST,
    assert_rows,
    at,
    create_df,
    get_physical_plan,
)


def list_shuffle_partitionings(
    spark: SparkSession, source: str, job_name: str
) -> list[str]:
    """Return the partitioning of each shuffle in a job's physical plan, from the scans upwards."""
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_physical_plan(discover_jobs()[job_name](spark, source))
    return re.findall(r"^\(\d+\) Exchange\n.*\nArguments: (.*)", plan, re.MULTILINE)


def play_at(
    mac: str | None, time: str, dur: int | None = 60, **overrides: object
) -> tuple:
    return play(mac, dur, start_time=at(f"{DAY} {time}"), **overrides)


class TestPeaks:
    def test_start_and_end_events_are_shuffled_once_by_partner_and_slot(
        self, spark, odd_source
    ):
        partitionings = list_shuffle_partitionings(
            spark, odd_source, "peak_concurrent_plays"
        )
        assert len(partitionings) == 3
        assert re.match(r"hashpartitioning\(.*pmod\(at#.*, partner#", partitionings[1])

    def test_deduplicates_plays_and_treats_adjacent_plays_as_non_overlapping(
        self, spark
    ):
        plays = [
            play_at("A", "19:55", 300),
            play_at("A", "20:00", 300),
            play_at("a", "20:00", 300),
            play_at(None, "20:04:59.999999"),
            play_at("", "20:05"),
            play_at(None, "20:30", 9000, partner=None),
            play("A", start_time=None),
            play("A", None),
        ]
        late_duplicates = [play_at("A", "20:00", 300, day="2020-01-05", stop_time=None)]
        expected = [
            ("tencent", "19:00", 1, 1),
            ("tencent", "20:00", 4, 3),
            (None, "20:00", 1, 1),
            (None, "21:00", 0, 1),
            (None, "22:00", 0, 1),
        ]
        assert_rows(
            peak_concurrent_plays(
                create_df(spark, "plays", plays * 2 + late_duplicates)
            ),
            [
                (partner, at(f"{DAY} {hour}"), *metrics)
                for partner, hour, *metrics in expected
            ],
        )

    def test_counts_all_plays_with_the_same_start_time(self, spark):
        plays_df = create_df(spark, "plays", [play(f"{i:012X}") for i in range(500)])
        assert_rows(
            peak_concurrent_plays(plays_df), [("tencent", at(f"{DAY} 20:00"), 500, 500)]
        )

    def test_empty_input_returns_no_rows(self, spark):
        assert_rows(peak_concurrent_plays(create_df(spark, "plays", [])), [])


class TestSessions:
    def test_shuffles_once_by_device_and_minute_before_sessionization(
        self, spark, odd_source
    ):
        partitionings = list_shuffle_partitionings(
            spark, odd_source, "viewing_sessions"
        )
        assert len(partitionings) == 2
        assert re.match(
            r"hashpartitioning\(upper\(mac#\d+\), .*start_time", partitionings[0]
        )

    def test_pushes_down_duration_filter_and_prunes_columns_before_shuffle(
        self, spark, odd_source
    ):
        plan = get_physical_plan(discover_jobs()["viewing_sessions"](spark, odd_source))
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(dur,60\)", plan)
        assert re.search(r"\) Exchange\nInput \[(\d+)\]", plan)[1] == "3"

    def test_deduplicates_plays_and_merges_overlaps_across_minutes(self, spark):
        plays = [
            play_at("A", "20:00"),
            play_at("a", "20:00", day="2020-01-05", partner=None, stop_time=None),
            play_at("A", "20:00", 90),
            play_at("a", "20:00:59.5"),
            play_at("A", "20:01"),
            play_at("A", "20:32"),
            play_at("A", "21:03:00.000001"),
        ]
        invalid_plays = [
            play(None),
            play(""),
            play("B", None),
            play("B", start_time=None),
        ]
        assert_rows(
            viewing_sessions(create_df(spark, "plays", (plays + invalid_plays) * 2)),
            [
                ("A", at(f"{DAY} 20:00"), at(f"{DAY} 20:33"), 5, 330, 180),
                (
                    "A",
                    at(f"{DAY} 21:03:00.000001"),
                    at(f"{DAY} 21:04:00.000001"),
                    1,
                    60,
                    60,
                ),
            ],
        )

    def test_empty_input_returns_no_rows(self, spark):
        assert_rows(viewing_sessions(create_df(spark, "plays", [])), [])
