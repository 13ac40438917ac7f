"""Seven-day forecast of daily active devices per app.

Most apps have too little traffic to model individually, so the forecast is top-down: the store-wide
level, times a day-of-week factor, times the app's exponentially smoothed share of the store. The
level and factors are medians, which makes them robust to holidays. The decay factor for the shares
is selected by backtesting on the last observed week.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from screentally import defaults
from screentally.functions.days import day_literal, shift_day
from screentally.functions.numbers import sum_or_zero
from screentally.plans.store.events import get_app_events, filter_log_through_day
from screentally.rules import APP_START
from screentally.sources.tables import load
from screentally.workspace import materialize

DAYS_PER_WEEK = 7
DECAY_FACTORS = (0.6, 0.7, 0.8, 0.9, 0.95)


def app_activity_forecast(log: DataFrame, cutoff: str) -> DataFrame:
    """Return forecasts and actuals for the week after ``cutoff`` for every app started by then."""
    activity_df = materialize(
        get_app_events(
            filter_log_through_day(log, shift_day(cutoff, DAYS_PER_WEEK)), APP_START
        )
        .groupBy("apk", datediff(day_literal(cutoff), "day").alias("age"))
        .agg(count_distinct("mac").alias("devices"))
    )
    history_df = activity_df.where(col("age") >= 0)
    totals_by_age = dict(history_df.groupBy("age").agg(F.sum("devices")).collect())
    totals = [
        totals_by_age.get(age, 0) for age in range(max(totals_by_age, default=0) + 1)
    ]

    apps_df = activity_df.groupBy("apk").agg(
        F.max("age").alias("oldest"),
        _smoothed_share(
            totals, _select_best_decay(history_df, totals), from_age=0
        ).alias("share"),
        array(
            *(
                _sum_devices_in_age_range(-horizon, -horizon)
                for horizon in range(1, DAYS_PER_WEEK + 1)
            )
        ).alias("actuals"),
    )
    daily_forecasts = [
        struct(
            lit(shift_day(cutoff, index + 1)).alias("dt"),
            (col("share") * store_forecast).alias("forecast"),
            col("actuals")[index].alias("actual"),
        )
        for index, store_forecast in enumerate(forecast_store_totals(totals))
    ]
    return apps_df.where(col("oldest") >= 0).select(
        "apk", inline(array(*daily_forecasts))
    )


def forecast_store_totals(totals: Sequence[int]) -> list[float]:
    """Forecast the next seven store-wide daily totals from ``totals``, ordered newest first."""
    ratios: list[list[float]] = [[] for _ in range(DAYS_PER_WEEK)]
    for age, total in enumerate(totals):
        rolling_median = median(
            totals[max(0, age - DAYS_PER_WEEK // 2) : age + DAYS_PER_WEEK // 2 + 1]
        )
        if total and rolling_median:
            ratios[age % DAYS_PER_WEEK].append(total / rolling_median)
    seasonal_factors = [median(weekday_ratios or [1.0]) for weekday_ratios in ratios]
    level = median(total / factor for total, factor in zip(totals, seasonal_factors))
    return [
        level * seasonal_factors[-horizon % DAYS_PER_WEEK]
        for horizon in range(1, DAYS_PER_WEEK + 1)
    ]


def _select_best_decay(history: DataFrame, totals: Sequence[int]) -> float:
    """Return the decay factor with the lowest absolute error in a backtest on the last observed week."""
    last_week_total = sum(totals[:DAYS_PER_WEEK])
    app_errors_df = history.groupBy("apk").agg(
        *(
            F.abs(
                _smoothed_share(totals, decay, DAYS_PER_WEEK) * last_week_total
                - _sum_devices_in_age_range(0, DAYS_PER_WEEK - 1)
            ).alias(f"miss_{index}")
            for index, decay in enumerate(DECAY_FACTORS)
        )
    )
    total_errors = app_errors_df.agg(
        *map(sum_or_zero, app_errors_df.columns[1:])
    ).first()
    return min(zip(total_errors, DECAY_FACTORS))[1]


def _smoothed_share(totals: Sequence[int], decay: float, from_age: int) -> Column:
    """Aggregate an app's exponentially weighted share of activity at least ``from_age`` days old."""
    weighted_total = sum(
        total * decay**age for age, total in enumerate(totals) if age >= from_age
    )
    weighted_devices = col("devices") * F.pow(lit(decay), "age")
    return sum_or_zero(when(col("age") >= from_age, weighted_devices)) / (
        weighted_total or 1.0
    )


def _sum_devices_in_age_range(min_age: int, max_age: int) -> Column:
    return sum_or_zero(when(col("age").between(min_age, max_age), col("devices")))


def run_app_activity_forecast(
    spark: SparkSession, source: str, *, day: str = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast every app's daily active devices for the week after ``day``.

    Returns one row per ``apk`` and ``dt``, with the ``forecast`` and the ``actual`` count logged
    so far.
    """
    return app_activity_forecast(load(spark, source, "client_log"), day)
