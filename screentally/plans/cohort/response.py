"""Survival analysis of campaign conversion, by time since joining and by days of membership.

Members who joined late have had less time to pay (right censoring), so raw rates understate
conversion. At each step, both plans count only the members at risk: those still under observation
who have not yet paid. Ids are matched case-insensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    datediff,
    desc,
    get,
    product,
    size,
)

from screentally import defaults
from screentally.functions.days import day_literal
from screentally.functions.numbers import share
from screentally.operators.cumulative import collect_distinct_dates
from screentally.plans.cohort.membership import normalize_cohort_ids
from screentally.plans.cohort.payments import load_payments
from screentally.rules import PaymentRule
from screentally.sources.tables import load


def conversion_curve(
    cohort: DataFrame, payments: DataFrame, end_date: str
) -> DataFrame:
    """Estimate the cumulative conversion rate by ``days_since_joining``.

    Uses the Kaplan-Meier estimator, with one row per duration at which a member pays or is censored.
    """
    duration = datediff(coalesce("paid", day_literal(end_date)), get("days", 0))
    survival_table = _build_survival_table(
        _get_first_payments(cohort, payments, end_date), "days_since_joining", duration
    )
    survival_prob = product(1 - col("rate")).over(Window.orderBy("days_since_joining"))
    return survival_table.withColumn("converted_share", 1 - survival_prob).drop("rate")


def conversion_by_frequency(
    cohort: DataFrame, payments: DataFrame, end_date: str
) -> DataFrame:
    """Compute the conversion ``rate`` for each additional day of membership.

    A payment is attributed to the latest membership day on or before it. Once the rate drops off,
    there is little benefit in keeping an account in the cohort.
    """
    exposure_days = F.filter("days", lambda day: day <= coalesce("paid", day))
    members = _get_first_payments(cohort, payments, end_date)
    return _build_survival_table(members, "member_days", size(exposure_days))


def _get_first_payments(
    cohort: DataFrame, payments: DataFrame, end_date: str
) -> DataFrame:
    """Return each member's cohort ``days`` and first payment date since joining (``paid``)."""
    members = normalize_cohort_ids(cohort).where(col("dt") <= end_date)
    observed_payments = payments.where(col("pay_date") <= end_date)
    pay_dates_since_joining = F.filter("pay_dates", lambda day: day >= get("days", 0))
    return (
        collect_distinct_dates(members, ["open_id"], "dt", "days")
        .join(
            collect_distinct_dates(
                observed_payments, ["open_id"], "pay_date", "pay_dates"
            ),
            "open_id",
            "left",
        )
        .select("days", array_min(pay_dates_since_joining).alias("paid"))
    )


def _build_survival_table(
    members: DataFrame, time_col: str, duration: Column
) -> DataFrame:
    """Count the members at risk (``waiting``) and ``converted`` at each duration.

    Durations are in days, so the unpartitioned window processes at most one row per day.
    """
    at_risk_window = Window.orderBy(desc(time_col))
    return (
        members.withColumn(time_col, duration)
        .groupBy(time_col)
        .agg(count("days").alias("ending"), count("paid").alias("converted"))
        .select(
            time_col, F.sum("ending").over(at_risk_window).alias("waiting"), "converted"
        )
        .withColumn("rate", share("converted", "waiting"))
    )


def run_conversion_curve(
    spark: SparkSession, source: str, *, rule: PaymentRule = defaults.PAYMENT_RULE
) -> DataFrame:
    """Estimate cumulative conversion after joining, adjusting for members who joined late.

    One row per ``days_since_joining`` at which a member paid or was censored, with the members at
    risk (``waiting``), the number ``converted``, and the cumulative ``converted_share``.
    """
    cohort = load(spark, source, "cohort_days")
    return conversion_curve(cohort, load_payments(spark, source, rule), rule.paid.end)


def run_conversion_by_frequency(
    spark: SparkSession, source: str, *, rule: PaymentRule = defaults.PAYMENT_RULE
) -> DataFrame:
    """Report the conversion rate for each additional day in the cohort.

    One row per ``member_days`` value at which a member paid or was censored, with the members at
    risk (``waiting``), the number ``converted``, and the conversion ``rate``.
    """
    cohort = load(spark, source, "cohort_days")
    return conversion_by_frequency(
        cohort, load_payments(spark, source, rule), rule.paid.end
    )
