"""Conversion propensity: the probability that a current cohort member buys a film soon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    datediff,
    exists,
    lit,
    transform,
    zeroifnull,
)

from screentally import defaults
from screentally.models.forest import (
    PersistedRandomForest,
    explode_forecast_origins,
    model_path,
)
from screentally.operators.cumulative import collect_distinct_dates
from screentally.plans.cohort.membership import normalize_cohort_ids
from screentally.plans.cohort.payments import load_payments
from screentally.rules import PaymentRule
from screentally.sources.tables import load
from screentally.workspace import Workspace

HORIZON_DAYS = 30
ACTIVE_MEMBER_DAYS = 30
# Sentinel for days since the last payment when a member has never paid.
NO_EVENT_SENTINEL_DAYS = 100_000


def conversion_propensity(
    cohort: DataFrame, payments: DataFrame, cutoff: str, model_dir: str
) -> DataFrame:
    """Score members active in the 30 days through ``cutoff``; ``paid`` is the observed label."""

    def days_since(dates_col: str) -> Column:
        days_before_origin = transform(dates_col, lambda day: datediff("origin", day))
        return F.filter(days_before_origin, lambda age: age >= 0)

    def count_within(column: str, days: int) -> Column:
        return zeroifnull(array_size(F.filter(column, lambda age: age < days)))

    features = {
        "days_in_week": count_within("held", 7),
        "days_in_month": count_within("held", 30),
        "member_days": array_size("held"),
        "days_since_member": array_min("held"),
        "days_since_joining": array_max("held"),
        "pay_days_in_quarter": count_within("bought", 90),
        "pay_days": count_within("bought", NO_EVENT_SENTINEL_DAYS),
        "days_since_payment": coalesce(
            array_min("bought"), lit(NO_EVENT_SENTINEL_DAYS)
        ),
    }
    paid_within_horizon = exists(
        "pay_dates", lambda day: datediff(day, "origin").between(1, HORIZON_DAYS)
    )
    examples = (
        collect_distinct_dates(
            normalize_cohort_ids(cohort).where(col("dt") <= cutoff),
            ["open_id"],
            "dt",
            "days",
        )
        .join(
            collect_distinct_dates(payments, ["open_id"], "pay_date", "pay_dates"),
            "open_id",
            "left",
        )
        .withColumn(
            "origin", explode_forecast_origins(cutoff, HORIZON_DAYS, array_min("days"))
        )
        .withColumns({"held": days_since("days"), "bought": days_since("pay_dates")})
        .where(array_min("held") < ACTIVE_MEMBER_DAYS)
        .withColumns({"paid": paid_within_horizon.eqNullSafe(True), **features})
        .select("open_id", "origin", "paid", *features)
    )
    forest = PersistedRandomForest(model_dir, list(features))
    scored = forest.learn_and_score(examples, cutoff, col("paid"), prior=0.5)
    return scored.select("open_id", col("prediction").alias("score"), "paid")


def run_conversion_propensity(
    spark: SparkSession,
    source: str,
    *,
    day: str = defaults.PROPENSITY_CUTOFF,
    rule: PaymentRule = defaults.PAYMENT_RULE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score current cohort members by their probability of buying a film in the next 30 days.

    Returns one row per ``open_id`` with the probability in ``score``. The model is trained only on
    data available as of ``day`` and is persisted; ``paid`` is included for evaluation.
    """
    workspace = workspace or Workspace.fresh(spark)
    model_dir = model_path(workspace, "conversion_propensity", day, source, rule)
    cohort = load(spark, source, "cohort_days")
    return conversion_propensity(
        cohort, load_payments(spark, source, rule), day, model_dir
    )
