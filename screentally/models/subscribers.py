"""Subscriber churn and future spend models.

Both models use the same features. The last purchase price indicates the plan's length, and
together with the days since the last payment it indicates when a renewal is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, min_by, when

from screentally import defaults
from screentally.functions.numbers import MONEY, sum_money, sum_or_zero
from screentally.models.forest import (
    PersistedRandomForest,
    explode_forecast_origins,
    model_path,
)
from screentally.plans.payers.lines import filter_known_payers, load_paid_lines
from screentally.workspace import Workspace

RECENT_DAYS = 30
CHURN_HORIZON_DAYS = 40
SPEND_HORIZON_DAYS = 90
_QUARTER_DAYS = 90
# Smoothing term added to baseline spend, so a one-cent trial does not produce a huge ratio.
_SMALL_AMOUNT = 10

_FEATURES = (
    "idle_days",
    "tenure_days",
    "pay_days",
    "last_price",
    "month_spend",
    "quarter_spend",
)


def payer_lapse_risk(paid_lines: DataFrame, cutoff: str, model_dir: str) -> DataFrame:
    """Score churn risk for payers in the 30 days through ``cutoff``; ``lapsed`` is the label."""
    examples = (
        _build_examples(paid_lines, cutoff, CHURN_HORIZON_DAYS)
        .where(col("idle_days") < RECENT_DAYS)
        .withColumn("lapsed", col("later_spend") == 0)
    )
    forest = PersistedRandomForest(model_dir, _FEATURES)
    scored = forest.learn_and_score(examples, cutoff, col("lapsed"), prior=0.5)
    return scored.select("openid", col("prediction").alias("risk"), "lapsed")


def payer_future_spend(paid_lines: DataFrame, cutoff: str, model_dir: str) -> DataFrame:
    """Return each payer's predicted and actual spend in the 90 days after ``cutoff``.

    The target is the ratio of future spend to the payer's baseline spend, so the model generalizes
    to accounts far larger than any in the training data. Shop accounts that pay on most days follow
    no plan and are too rare to learn from, so their ratio is shrunk towards 1 (unchanged spend).
    """
    baseline_spend = (
        greatest("quarter_spend", "last_price").cast("double") + _SMALL_AMOUNT
    )
    scored = PersistedRandomForest(model_dir, _FEATURES).learn_and_score(
        _build_examples(paid_lines, cutoff, SPEND_HORIZON_DAYS),
        cutoff,
        col("later_spend") / baseline_spend,
        prior=0.0,
    )
    shrinkage = F.pow(col("quarter_pay_days") / _QUARTER_DAYS, 2)
    spend_ratio = shrinkage + (1 - shrinkage) * col("prediction")
    return scored.select(
        "openid",
        (spend_ratio * baseline_spend).alias("predicted_spend"),
        col("later_spend").alias("actual_spend"),
    )


def _build_examples(paid_lines: DataFrame, cutoff: str, horizon_days: int) -> DataFrame:
    """Build features per payer and forecast origin, with ``later_spend`` over the horizon."""
    age = datediff("origin", "pay_date")
    past_age = when(age >= 0, age)

    def sum_spend_between(min_age: int, max_age: int) -> Column:
        return sum_or_zero(when(age.between(min_age, max_age), col("spend"))).cast(
            MONEY
        )

    return (
        filter_known_payers(paid_lines)
        .groupBy("openid", "pay_date")
        .agg(sum_money("price").alias("spend"), F.max("price").alias("top_price"))
        .withColumn("first_paid", F.min("pay_date").over(Window.partitionBy("openid")))
        .withColumn(
            "origin", explode_forecast_origins(cutoff, horizon_days, col("first_paid"))
        )
        .groupBy("openid", "origin")
        .agg(
            F.min(past_age).alias("idle_days"),
            F.max(past_age).alias("tenure_days"),
            count(past_age).alias("pay_days"),
            count_if(past_age < _QUARTER_DAYS).alias("quarter_pay_days"),
            min_by("top_price", past_age).alias("last_price"),
            sum_spend_between(0, RECENT_DAYS - 1).alias("month_spend"),
            sum_spend_between(0, _QUARTER_DAYS - 1).alias("quarter_spend"),
            sum_spend_between(-horizon_days, -1).alias("later_spend"),
        )
        .where(col("pay_days") > 0)
    )


def run_payer_lapse_risk(
    spark: SparkSession,
    source: str,
    *,
    day: str = defaults.LAPSE_CUTOFF,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score recent subscribers by their risk of not paying again within 40 days.

    Returns one row per ``openid`` with the churn probability in ``risk``. The model is trained only
    on data available as of ``day`` and is persisted; ``lapsed`` is included for evaluation.
    """
    workspace = workspace or Workspace.fresh(spark)
    model_dir = model_path(workspace, "payer_lapse_risk", day, source, snapshot)
    return payer_lapse_risk(load_paid_lines(spark, source, snapshot), day, model_dir)


def run_payer_future_spend(
    spark: SparkSession,
    source: str,
    *,
    day: str = defaults.SPEND_CUTOFF,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Predict what each existing subscriber will spend in the next 90 days.

    Returns one row per ``openid``. The model is trained only on data available as of ``day`` and is
    persisted; ``actual_spend`` is included to evaluate ``predicted_spend``.
    """
    workspace = workspace or Workspace.fresh(spark)
    model_dir = model_path(workspace, "payer_future_spend", day, source, snapshot)
    return payer_future_spend(load_paid_lines(spark, source, snapshot), day, model_dir)
