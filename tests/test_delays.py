"""Tests for late-arriving data and long reporting periods."""

from __future__ import annotations

from screentally.functions.days import DayRange
from screentally.plans.quality.audits import upload_delays
from screentally.plans.viewing.activity import viewing_by_period
from tests.rows import DAY, play
from tests.support import assert_rows, at, create_df


def test_late_rows_lower_earlier_cumulative_shares_and_invalid_timestamps_are_flagged(
    spark,
):
    invalid_times = {
        "missing": None,
        "reset": at("1970-01-02"),
        "future": at("2020-01-02"),
    }
    plays = [play("TV"), *[play("TV", partition_day="2020-02-07")] * 9]
    plays += [play("TV", start_time=ts) for ts in invalid_times.values()]
    delays_df = upload_delays(
        create_df(spark, "plays", plays), create_df(spark, "client_log", [])
    )
    expected = [
        ("ok", 0, 1, 0.1),
        ("ok", 37, 9, 1.0),
        *((status, None, 1, None) for status in invalid_times),
    ]
    assert_rows(delays_df.drop("source"), expected)


def test_viewing_by_period_supports_full_year(spark):
    year = DayRange(DAY, "2020-12-31")
    plays_df = create_df(spark, "plays", [play("TV", day=day) for day in year.each()])
    assert_rows(
        viewing_by_period(plays_df, year, 366), [(DAY, year.end, 366, 1, 366, 366 * 60)]
    )
