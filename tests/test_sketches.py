"""Compare sketch estimates with exact counts, including at sizes where sketches are approximate."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from screentally import defaults
from screentally.functions.days import DayRange
from screentally.plans.sketches import audiences, distributions
from tests.rows import event, member
from tests.support import assert_rows, run_duckdb_query, to_tuples, write_source_tables


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request, sources) -> str:
    return sources[request.param]


def index_by_key(rows, num_key_cols: int) -> dict[tuple, tuple]:
    rows_by_key = {tuple(row[:num_key_cols]): tuple(row[num_key_cols:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def about(exact: int, rel_tolerance: float):
    return pytest.approx(exact, abs=max(2, rel_tolerance * exact) if exact else 0)


def test_approx_cumulative_reach(spark, source):
    estimates = index_by_key(
        audiences.run_approx_cumulative_reach(spark, source).collect(), 1
    )
    sql = f"""
        SELECT day, count(DISTINCT open_id),
            count(DISTINCT open_id) FILTER (dt::DATE > day::DATE - 30)
        FROM unnest({defaults.COHORT_DAYS.each()}) AS t(day) LEFT JOIN cohort_days ON dt <= day
        GROUP BY day"""
    exact = index_by_key(to_tuples(run_duckdb_query(source, sql)), 1)
    assert estimates == {
        day: tuple(about(n, 0.03) for n in counts) for day, counts in exact.items()
    }


def test_approx_exposure_audience(spark, source):
    estimates = index_by_key(
        audiences.run_approx_exposure_audience(spark, source).collect(), 3
    )
    sql = """
        WITH views AS (
            SELECT date_trunc('week', strptime(log_day, '%Y%m%d'))::DATE AS monday,
                upper(payload['app_package_name']) AS apk, upper(mac) AS device
            FROM client_log WHERE productid = 'CC_AppStore' AND event_name = 'detail_exposure'
        )
        SELECT ['week_app', 'week', 'app', 'all'][grouping(monday, apk) + 1], monday, apk,
            count(*), count(DISTINCT device)
        FROM views WHERE apk <> '' AND device <> ''
        GROUP BY CUBE (monday, apk) HAVING count(*) > 0"""
    exact = index_by_key(to_tuples(run_duckdb_query(source, sql)), 3)
    assert estimates == {
        group: (views, about(uv, 0.05)) for group, (views, uv) in exact.items()
    }


def test_refresh_overwrites_sketches_only_for_requested_days(
    spark, workspace, tmp_path
):
    days = DayRange("2020-01-01", "2020-01-02")
    loads = [
        (None, [(days.start, "A"), (days.end, "withdrawn")]),
        (
            DayRange.single(days.end),
            [("2019-12-31", "unread"), (days.end, "B"), (days.end, "C")],
        ),
    ]
    for load_index, (refresh, records) in enumerate(loads):
        tables = {
            "cohort_days": [member(day, user_id) for day, user_id in records],
            "client_log": [event(user_id, "KITE", day) for day, user_id in records],
        }
        source = write_source_tables(tmp_path / str(load_index), tables)
        options = {"refresh": refresh, "workspace": workspace}
        reach_df = audiences.run_approx_cumulative_reach(
            spark, source, days=days, **options
        )
        audience_df = audiences.run_approx_exposure_audience(spark, source, **options)
    assert_rows(reach_df, [(days.start, 1, 1), (days.end, 3, 3)])
    assert_rows(audience_df.where("grain = 'all'"), [("all", None, None, 3, 3)])


def test_approx_partner_overlap(spark, source):
    estimates = index_by_key(
        audiences.run_approx_partner_overlap(spark, source).collect(), 3
    )
    sql = """
        SELECT partition_day[:7], partner, list(upper(mac)) FROM plays
        WHERE dur BETWEEN 60 AND 86400 AND mac <> '' AND partner IS NOT NULL GROUP BY ALL"""
    groups = [
        (month, partner, set(macs))
        for month, partner, macs in to_tuples(run_duckdb_query(source, sql))
    ]
    assert estimates == {
        (month, partner_a, partner_b): pytest.approx(
            (len(a | b), len(a & b)), abs=0.03 * len(a | b)
        )
        for month, partner_a, a in groups
        for other_month, partner_b, b in groups
        if month == other_month and partner_a < partner_b
    }


def test_approx_play_duration_quantiles(spark, source):
    estimates = index_by_key(
        distributions.run_approx_play_duration_quantiles(spark, source).collect(), 2
    )
    sql = """
        SELECT partition_day, partner, list(dur ORDER BY dur) FROM (SELECT DISTINCT * FROM plays)
        WHERE dur BETWEEN 60 AND 86400 GROUP BY ALL"""
    exact = index_by_key(to_tuples(run_duckdb_query(source, sql)), 2)
    assert estimates.keys() == exact.keys()
    for group, (count, *quantiles) in estimates.items():
        (durations,) = exact[group]
        assert count == len(durations)
        for probability, duration in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert duration in durations
            assert bisect_left(durations, duration) <= (probability + 0.005) * count + 1
            assert (
                bisect_right(durations, duration) >= (probability - 0.005) * count - 1
            )


def test_approx_hot_ids(spark, source):
    estimates = index_by_key(
        distributions.run_approx_hot_ids(spark, source).collect(), 2
    )
    sql = " UNION ALL ".join(
        f"""SELECT '{table}', upper({column}), count(*), sum(count(*)) OVER ()::BIGINT
            FROM {table} WHERE {column} IS NOT NULL GROUP BY 2"""
        for table, column in distributions.USER_ID_COLUMNS.items()
    )
    exact = index_by_key(to_tuples(run_duckdb_query(source, sql)), 2)
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.01 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        row_count, total = exact[key]
        assert row_count >= 0.005 * total
        assert estimate == (pytest.approx(row_count, abs=0.005 * total), total)


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(spark):
    def make_ids(start: int, count: int, **constants: object):
        ids_df = spark.range(start, start + count).select(F.hex("id").alias("mac"))
        return ids_df.withColumns(
            {name: lit(value) for name, value in constants.items()}
        )

    days = DayRange("2020-01-01", "2020-01-02")
    plays_df = make_ids(
        0, 150_000, partition_day=days.start, partner="a", dur=60
    ).union(make_ids(100_000, 100_000, partition_day=days.end, partner="b", dur=60))
    (overlap,) = audiences.approx_partner_overlap(plays_df).collect()
    assert overlap[-2:] == pytest.approx((200_000, 50_000), abs=0.03 * 200_000)

    cohort_df = plays_df.withColumnsRenamed({"partition_day": "dt", "mac": "open_id"})
    reach_df = audiences.estimate_reach(
        audiences.build_daily_member_sketches(cohort_df), days, 1
    )
    assert max(reach_df.collect()) == (
        days.end,
        about(200_000, 0.03),
        about(100_000, 0.03),
    )

    skewed_df = (
        make_ids(0, 98_510)
        .union(make_ids(0, 1000, mac=""))
        .union(make_ids(0, 490, mac="too rare"))
    )
    (hot_id_row,) = distributions.approx_hot_ids({"mixed": skewed_df}).collect()
    assert hot_id_row == ("mixed", "", pytest.approx(1000, abs=500), 100_000)
