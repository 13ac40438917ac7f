"""Tests for abnormal device flags, using synthetic devices at and just above each threshold."""

from __future__ import annotations

from datetime import timedelta

import pytest

from screentally.functions.days import DayRange
from screentally.plans.quality.abnormal import (
    HouseholdLimits,
    run_abnormal_devices,
    run_engagement_without_abnormal,
)
from tests.rows import DAY, event, play
from tests.support import assert_rows, at, write_source_tables

LIMITS = HouseholdLimits()
REASONS = {
    "CLONED": "more_than_a_day_per_day",
    "LOOPING": "identical_plays",
    "SHARED": "many_accounts",
    "CLICKING": "event_bursts",
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    plays = [play(None), play("")]
    sign_ins = [(DAY, None, None)]
    events = [event(None, "KITE")]
    for suffix, excess in (("_AT_LIMIT", 0), ("", 1)):
        for day in DayRange("2019-12-01", DAY).each()[: LIMITS.overfull_days + excess]:
            plays += [play(f"cloned{suffix}", dur, day) for dur in (50_000, 40_000)]
        for n in range(LIMITS.same_length_plays + excess):
            plays.append(
                play(f"LOOPING{suffix}", start_time=at(DAY) + timedelta(minutes=n))
            )
        for n in range(LIMITS.daily_accounts + excess):
            sign_ins.append((DAY, f"SHARED{suffix}", f"account{n}"))
        for n in range(LIMITS.hourly_store_events + excess):
            events.append(event(f"CLICKING{suffix}", f"app{n}"))
    tables_with_duplicates = {
        "plays": plays * 3,
        "device_accounts": sign_ins * 3,
        "client_log": events * 3,
    }
    return write_source_tables(
        tmp_path_factory.mktemp("devices"), tables_with_duplicates
    )


def test_flags_only_devices_above_threshold_ignoring_duplicates(spark, source):
    assert_rows(
        run_abnormal_devices(spark, source).select("mac", "abnormal", "reasons"),
        [(mac, True, reason) for mac, reason in REASONS.items()]
        + [(f"{mac}_AT_LIMIT", False, None) for mac in REASONS],
    )


def test_engagement_excludes_flagged_devices_and_keeps_plays_without_mac(spark, source):
    report_df = run_engagement_without_abnormal(spark, source)
    assert_rows(
        report_df.select("dt", "sdk_uv", "sdk_vv"),
        [
            ("2019-12-01", 1, 2),
            ("2019-12-02", 1, 2),
            (DAY, 2, LIMITS.same_length_plays + 2),
        ],
    )


def test_longer_history_allows_more_days_over_24_hours(spark, tmp_path):
    days = DayRange("2019-09-24", DAY).each()
    plays = [
        play(mac, 50_000 + n, day)
        for mac in ("USUAL", "BUSY")
        for n, day in enumerate(days)
    ]
    for mac, days_over_24h in (("USUAL", 10), ("BUSY", 11)):
        plays += [play(mac, 40_000, day) for day in days[:days_over_24h]]
    devices_df = run_abnormal_devices(
        spark, write_source_tables(tmp_path, {"plays": plays})
    )
    assert_rows(
        devices_df.select("mac", "abnormal"), [("USUAL", False), ("BUSY", True)]
    )
