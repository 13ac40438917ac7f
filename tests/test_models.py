"""Tests for the ML jobs: holdout accuracy, data leakage and edge-case input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import permutations
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from screentally import defaults
from screentally.jobs import discover_jobs
from screentally.models.forecast import forecast_store_totals
from screentally.models.forest import PersistedRandomForest, explode_forecast_origins
from screentally.models.segments import DAY_PARTS
from screentally.models.subscribers import run_payer_future_spend, run_payer_lapse_risk
from screentally.session import map_concurrently
from screentally.sources.schemas import SCHEMAS
from tests.rows import vip_order
from tests.support import (
    assert_rows,
    run_duckdb_query,
    run_cases_in_parallel,
    to_tuples,
    write_source_tables,
)

JOBS = discover_jobs()

# Each model's key columns, prediction column and valid prediction range.
OUTPUT_SPECS = {
    "conversion_propensity": (["open_id"], "score", (0, 1)),
    "payer_lapse_risk": (["openid"], "risk", (0, 1)),
    "payer_future_spend": (["openid"], "predicted_spend", (0, 1e12)),
    "app_activity_forecast": (["apk", "dt"], "forecast", (0, 1e12)),
    "game_recommendations": (["mac", "apk"], "score", (0, 1e12)),
    "viewer_segments": (["mac"], "segment", (0, 3)),
}
# For models with a cutoff: per-table filters for the rows available as of that date.
CUTOFF_FILTERS = {
    "conversion_propensity": {
        "cohort_days": f"dt <= '{defaults.PROPENSITY_CUTOFF}'",
        "movie_orders": f"pay_time::DATE <= '{defaults.PROPENSITY_CUTOFF}'",
    },
    "payer_lapse_risk": {
        "vip_orders": f"vip_pay_time[:10] <= '{defaults.LAPSE_CUTOFF}'"
    },
    "payer_future_spend": {
        "vip_orders": f"vip_pay_time[:10] <= '{defaults.SPEND_CUTOFF}'"
    },
    "app_activity_forecast": {"client_log": "log_day <= '20200105'"},
    "game_recommendations": {"client_log": "log_day <= '20200101'"},
}
EVENTS_SQL = """(
    SELECT strptime(log_day, '%Y%m%d')::DATE AS day, event_name, upper(mac) AS device,
        upper(payload['app_package_name']) AS apk
    FROM client_log WHERE productid = 'CC_AppStore' AND device <> '' AND apk <> '')"""
VIP_ORDERS_SQL = r"""(
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS day
    FROM vip_orders WHERE dt = '2020-01-08' AND price > 0 AND payer <> '' AND day IS NOT NULL)"""
# Reference queries for the observed (non-predicted) columns.
GROUND_TRUTH_SQL = {
    "conversion_propensity": """
        SELECT DISTINCT upper(c.open_id) AS open_id, EXISTS (
            SELECT 1 FROM movie_orders o
            WHERE upper(third_open_id) = upper(c.open_id) AND o.dt = '2019-12-22'
                AND pay_time::DATE BETWEEN '2019-11-19' AND '2019-12-18'
                AND flag = 0 AND test_flag = 0 AND appcode = '1028' AND source_sign = '6'
                AND order_type <> 5 AND product_type NOT IN ('5', '7', 'P-Movie', 'P-Movie-Ticket')
        ) AS paid
        FROM cohort_days c WHERE c.open_id <> '' AND dt BETWEEN '2019-10-20' AND '2019-11-18'""",
    "payer_lapse_risk": f"""
        SELECT payer AS openid, NOT bool_or(day BETWEEN '2019-11-30' AND '2020-01-08') AS lapsed
        FROM {VIP_ORDERS_SQL} GROUP BY payer HAVING bool_or(day BETWEEN '2019-10-31' AND '2019-11-29')""",
    "payer_future_spend": f"""
        SELECT payer AS openid,
            sum(if(day BETWEEN '2019-10-11' AND '2020-01-08', price, 0)) AS actual_spend
        FROM {VIP_ORDERS_SQL} GROUP BY payer HAVING min(day) <= '2019-10-10'""",
    "app_activity_forecast": f"""
        SELECT apk, strftime(ahead, '%Y-%m-%d') AS dt,
            count(DISTINCT device) FILTER (day = ahead) AS actual,
            count(DISTINCT device) FILTER (day + 7 = ahead) AS week_before
        FROM {EVENTS_SQL},
            generate_series(DATE '2020-01-06', DATE '2020-01-12', INTERVAL 1 DAY) t(ahead)
        WHERE event_name = 'app_start' GROUP BY apk, ahead HAVING min(day) <= '2020-01-05'""",
    "viewer_segments": f"""
        SELECT mac, count(*) AS vv,
            {", ".join(f"avg((part = {index})::INT) AS {name}" for index, name in enumerate(DAY_PARTS))}
        FROM (SELECT DISTINCT upper(mac) AS mac, start_time, dur, hour(start_time) // 6 AS part
              FROM plays)
        WHERE dur BETWEEN 60 AND 86400 AND mac <> '' AND start_time IS NOT NULL GROUP BY mac""",
}


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def split_games_by_cutoff(source: str) -> tuple[dict[str, set], dict[str, set]]:
    """Split each device's games into history (on or before the cutoff) and holdout (after it)."""
    sql = f"""
        SELECT device, apk, day <= '2020-01-01' FROM {EVENTS_SQL}
        WHERE event_name IN ('download', 'install', 'app_start') AND apk IN (
            SELECT upper(appname) FROM app_info
            WHERE snapshot_day = '2020-01-01' AND parent_name = '游戏')"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for device, game, is_history in to_tuples(run_duckdb_query(source, sql)):
        (history if is_history else holdout)[device].add(game)
    return history, holdout


@pytest.fixture(scope="module")
def results(request, spark, sources):
    yield from run_cases_in_parallel(
        request, lambda name, kind: JOBS[name](spark, sources[kind]).toArrow()
    )


@pytest.fixture(scope="module")
def results_without_the_future(request, spark, sources, tmp_path_factory):
    def run_job(name: str, kind: str):
        source_dir = tmp_path_factory.mktemp(name)
        for table in SCHEMAS:
            sql = (
                f"SELECT * FROM {table} WHERE {CUTOFF_FILTERS[name].get(table, 'true')}"
            )
            pq.write_table(
                run_duckdb_query(sources[kind], sql),
                Path(source_dir, f"{table}.parquet"),
            )
        return JOBS[name](spark, str(source_dir)).toArrow()

    yield from run_cases_in_parallel(request, run_job)


@pytest.fixture(scope="module")
def large(spark, sources) -> dict[str, pd.DataFrame]:
    def run_job(name: str) -> pd.DataFrame:
        return JOBS[name](spark, sources["large"]).toArrow().to_pandas()

    return dict(zip(OUTPUT_SPECS, map_concurrently(spark, run_job, OUTPUT_SPECS)))


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", OUTPUT_SPECS)
def test_predictions_cover_expected_rows_and_are_in_range(results, sources, name, kind):
    key_cols, prediction_col, bounds = OUTPUT_SPECS[name]
    result = results(name=name, kind=kind)
    pdf = result.to_pandas()
    assert not pdf.duplicated(key_cols).any()
    assert pdf[prediction_col].between(*bounds).all()
    if name in GROUND_TRUTH_SQL:
        ground_truth = run_duckdb_query(sources[kind], GROUND_TRUTH_SQL[name])
        observed_cols = [
            column for column in result.column_names if column != prediction_col
        ]
        assert_rows(
            to_tuples(result.select(observed_cols)),
            to_tuples(ground_truth.select(observed_cols)),
        )


@pytest.mark.parametrize("kind", ["sample"])
@pytest.mark.parametrize("name", CUTOFF_FILTERS)
def test_rows_after_cutoff_do_not_affect_predictions(
    results, results_without_the_future, name, kind
):
    key_cols, prediction_col, _ = OUTPUT_SPECS[name]
    runs = (
        results(name=name, kind=kind),
        results_without_the_future(name=name, kind=kind),
    )
    assert_rows(*(to_tuples(run.select([*key_cols, prediction_col])) for run in runs))


@pytest.mark.parametrize("kind", ["sample", "odd"])
@pytest.mark.parametrize("name", ["game_recommendations"])
def test_each_device_gets_full_ranked_list_of_unseen_games(
    results, sources, name, kind
):
    history, _ = split_games_by_cutoff(sources[kind])
    recommendations = defaultdict(list)
    for device, *entry in sorted(to_tuples(results(name=name, kind=kind))):
        recommendations[device].append(entry)
    all_games = set().union(*history.values())
    assert set(recommendations) <= set(history)
    for device, seen_games in history.items():
        ranks, games, scores = (
            [entry[i] for entry in recommendations[device]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(all_games - seen_games)) + 1))
        assert set(games) <= all_games - seen_games
        assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("kind", ["sample", "large"])
@pytest.mark.parametrize("name", ["game_recommendations"])
def test_recommendations_match_brute_force_scoring(results, sources, name, kind):
    history, _ = split_games_by_cutoff(sources[kind])
    device_counts = Counter(
        game for seen_games in history.values() for game in seen_games
    )
    cooccurrences = Counter(
        pair for seen_games in history.values() for pair in permutations(seen_games, 2)
    )
    affinities = {game: [] for game in device_counts}
    for (game, other), count in cooccurrences.items():
        affinities[game].append(
            (
                -count / (device_counts[game] ** 0.5 * device_counts[other] ** 0.25),
                other,
            )
        )
    neighbors = {
        game: sorted(candidates)[:20] for game, candidates in affinities.items()
    }
    popularity = {
        game: 0.01 * count / max(device_counts.values())
        for game, count in device_counts.items()
    }

    expected = []
    for device, seen_games in history.items():
        scores = dict(popularity)
        for negated_affinity, other in (
            pair for game in seen_games for pair in neighbors[game]
        ):
            scores[other] -= negated_affinity
        top_games = sorted(
            scores.keys() - seen_games, key=lambda game: (-round(scores[game], 9), game)
        )[:10]
        expected += [
            (device, rank, game, scores[game]) for rank, game in enumerate(top_games, 1)
        ]
    assert_rows(to_tuples(results(name=name, kind=kind)), expected)


def test_forecast_origins_cover_full_history(spark):
    origins_df = spark.range(1).select(
        explode_forecast_origins("2020-01-01", 30, lit(date(2010, 1, 1)))
    )
    days = sorted(day for (day,) in origins_df.collect())
    assert days[0] < date(2010, 1, 26) and days[-2:] == [
        date(2019, 12, 2),
        date(2020, 1, 1),
    ]


def test_persisted_model_is_reused_only_for_same_snapshot(
    spark, odd_source, workspace, monkeypatch
):
    first_run_rows = run_payer_lapse_risk(
        spark, odd_source, workspace=workspace
    ).collect()
    monkeypatch.delattr(PersistedRandomForest, "train")
    assert_rows(
        run_payer_lapse_risk(spark, odd_source, workspace=workspace), first_run_rows
    )
    with pytest.raises(AttributeError, match="train"):
        run_payer_lapse_risk(
            spark, odd_source, snapshot="2020-01-01", workspace=workspace
        )


def test_predicts_spend_of_daily_payer_among_one_time_buyers(spark, tmp_path):
    days = defaults.SUBSCRIPTION_DAYS.each()
    orders = [
        vip_order(payer, day, None)
        for day in days
        for payer in ("shop", f"buyer of {day}")
    ]
    predictions_df = run_payer_future_spend(
        spark, write_source_tables(tmp_path, {"vip_orders": orders})
    )
    (shop_row,) = predictions_df.where("openid = 'shop'").collect()
    assert shop_row.predicted_spend == pytest.approx(
        float(shop_row.actual_spend), rel=0.05
    )


def test_store_forecast_ignores_holiday_spike():
    week = [130, 130, 100, 100, 100, 100, 100]
    totals_newest_first = [*week[:4], 900, *week[5:], *week * 3]
    assert forecast_store_totals(totals_newest_first) == pytest.approx(week[::-1])


class TestHeldOutAccuracy:
    def test_propensity_meets_auc_threshold(self, large):
        pdf = large["conversion_propensity"]
        assert area_under_roc(pdf.score, pdf.paid) >= 0.62

    def test_lapse_risk_meets_auc_threshold(self, large):
        pdf = large["payer_lapse_risk"]
        assert area_under_roc(pdf.risk, pdf.lapsed) >= 0.65

    def test_predicted_spend_beats_mean_baseline(self, large):
        pdf = large["payer_future_spend"]
        actual = pdf.actual_spend.astype(float)
        assert ((pdf.predicted_spend - actual) ** 2).mean() <= 0.9 * np.var(actual)

    def test_forecast_beats_seasonal_naive_baseline(self, large, sources):
        pdf = large["app_activity_forecast"]
        naive_pdf = run_duckdb_query(
            sources["large"], GROUND_TRUTH_SQL["app_activity_forecast"]
        ).to_pandas()
        naive_error = (naive_pdf.week_before - naive_pdf.actual).abs().sum()
        assert (pdf.forecast - pdf.actual).abs().sum() < naive_error

    def test_segments_explain_at_least_75_percent_of_variance(self, large):
        pdf = large["viewer_segments"]
        features = pdf[list(DAY_PARTS)]
        squared_errors = (
            features - features.groupby(pdf.segment).transform("mean")
        ) ** 2
        assert set(pdf.segment) == {0, 1, 2, 3}
        assert (
            squared_errors.sum().sum()
            <= ((features - features.mean()) ** 2).sum().sum() / 4
        )

    def test_recommendations_beat_popularity_baseline(self, large, sources):
        history, holdout = split_games_by_cutoff(sources["large"])
        device_counts = Counter(
            game for seen_games in history.values() for game in seen_games
        )
        popular = sorted(device_counts, key=lambda game: (-device_counts[game], game))
        recommended = large["game_recommendations"].groupby("mac").apk.agg(set)
        hits = sum(
            bool(games & holdout[device]) for device, games in recommended.items()
        )
        baseline_hits = sum(
            bool(
                holdout[device].intersection(
                    [game for game in popular if game not in seen_games][:10]
                )
            )
            for device, seen_games in history.items()
        )
        assert hits > baseline_hits
