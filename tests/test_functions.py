"""Tests for date ranges and column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screentally.functions.clock import HOUR, floor_to, from_micros, to_micros
from screentally.functions.days import (
    DayRange,
    parse_date_prefix,
    parse_day,
    week_start,
)
from screentally.functions.ids import normalize_id, resolve_id
from tests.support import assert_rows, at, create_df

DAYS = st.dates(date(2019, 1, 1), date(2020, 12, 31)).map(date.isoformat)


@settings(database=None, deadline=None)
@given(DAYS, DAYS, st.integers(1, 40))
def test_chunks_cover_date_range_exactly(start, end, size):
    days = DayRange(start, end)
    assert [day for chunk in days.chunks(size) for day in chunk.each()] == days.each()
    assert all(chunk.day_count == size for chunk in days.chunks(size)[:-1])


@pytest.mark.parametrize(
    "text", ["20200101", "2020-1-1", "2019-02-29", "2020-01-01 ", ""]
)
def test_parse_day_rejects_malformed_or_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_parse_date_prefix_requires_valid_leading_date(spark):
    valid = ["2020-02-29", "2020-02-29 20:15:00", "2020-02-29T25:61"]
    invalid = [
        None,
        "",
        "null",
        "0000-00-00 00:00:00",
        "2019-02-29",
        "2020-2-9",
        " 2020-02-29",
    ]
    df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    assert_rows(
        df.select("text", parse_date_prefix("text")),
        [(text, date(2020, 2, 29)) for text in valid]
        + [(text, None) for text in invalid],
    )


def test_weeks_begin_on_monday(spark):
    cases = [("2019-12-29", date(2019, 12, 23)), ("2019-12-30", date(2019, 12, 30))]
    df = create_df(spark, "dt string, monday date", cases)
    assert_rows(df.select("dt", week_start("dt")), cases)


def test_resolve_id_falls_back_only_on_empty_string(spark):
    cases = [
        ("q", "w", "q"),
        ("", "w", "w"),
        ("", None, None),
        (None, "w", None),
        (" ", "w", " "),
    ]
    df = create_df(spark, "primary string, fallback string, chosen string", cases)
    assert_rows(
        df.select("primary", "fallback", resolve_id("primary", "fallback")), cases
    )


def test_normalize_id_uppercases_and_strips_only_spaces_and_colons(spark):
    cases = [(" a1:b2 ", "A1B2"), ("a-\tb", "A-\tB"), (" : ", ""), (None, None)]
    df = create_df(spark, "raw string, clean string", cases)
    assert_rows(df.select("raw", normalize_id("raw")), cases)


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    dst_gap_timestamp = at("2019-03-10 02:30:00.000001")
    timestamps = [
        dst_gap_timestamp,
        at("1969-12-31 23:59:59.999999"),
        at("9999-12-31 23:30"),
    ]
    micros_df = create_df(
        spark, "time timestamp_ntz", [(ts,) for ts in timestamps]
    ).withColumns(
        {"micros": to_micros("time"), "hour": floor_to(to_micros("time"), HOUR)}
    )
    assert_rows(
        micros_df.select(from_micros("micros"), "micros", from_micros("hour")),
        [
            (
                ts,
                (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
                ts.replace(minute=0, second=0, microsecond=0),
            )
            for ts in timestamps
        ],
    )
