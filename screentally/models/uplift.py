"""The effect of joining the cohort on film purchases, estimated by coarsened exact matching.

Accounts are stratified by prior viewing and purchases. Within a stratum, new members' orders in
their first 30 days are compared with those of non-members on the same calendar days. This controls
for prior behaviour and seasonality. It cannot control for unobserved confounders, so it is weaker
evidence than an experiment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    least,
    sequence,
    sqrt,
    var_samp,
    when,
    zeroifnull,
)

from screentally import defaults
from screentally.functions.days import DayRange
from screentally.functions.numbers import share, sum_or_zero
from screentally.operators.cumulative import get_first_seen_dates
from screentally.operators.frames import expand_grouping_sets, union_by_name
from screentally.operators.joins import dimension_join
from screentally.plans.cohort.membership import normalize_cohort_ids
from screentally.plans.cohort.payments import qualifying_payments
from screentally.plans.identity.profiles import join_account_viewing
from screentally.rules import PaymentRule
from screentally.sources.tables import load
from screentally.workspace import materialize

OUTCOME_DAYS = 30
# Bucket boundaries: an account's level is the number of bounds it exceeds.
VIEWING_HOURS_BOUNDS = (0, 2, 8)
PRIOR_ORDER_BOUNDS = (0, 1, 3)

_STRATUM_COLUMNS = ["viewing_level", "spending_level"]


def cohort_payment_uplift(
    cohort: DataFrame,
    payments: DataFrame,
    sign_ins: DataFrame,
    plays: DataFrame,
    baseline: DayRange,
    enrolment_period: DayRange,
) -> DataFrame:
    """Estimate incremental orders per new member, by stratum and overall (``grain`` is ``all``).

    The population is the accounts signed in during ``baseline``. Treated accounts first joined
    during ``enrolment_period``; controls had not joined by the end of the last 30-day outcome
    window. ``payments`` must include ``order_id``. A stratum missing either group is still
    returned, but has null uplift and is excluded from the overall estimate.
    """
    observation_period = enrolment_period.widen(after=OUTCOME_DAYS - 1)
    orders = payments.groupBy("open_id", "pay_date").agg(
        count_distinct("order_id").alias("orders")
    )
    accounts = materialize(
        _stratify_accounts(sign_ins, plays, orders, baseline)
        .join(
            get_first_seen_dates(normalize_cohort_ids(cohort), "open_id", "dt"),
            "open_id",
            "left",
        )
        .withColumn("joined", when(col("dt") <= observation_period.end, col("dt")))
        .where(col("joined").isNull() | enrolment_period.covers("joined"))
        .select("open_id", *_STRATUM_COLUMNS, "joined")
    )
    outcomes = _compute_outcomes(
        accounts, orders.where(observation_period.covers("pay_date"))
    )

    groups = {"member": col("joined").isNotNull(), "control": col("joined").isNull()}
    strata = outcomes.groupBy(*_STRATUM_COLUMNS).agg(
        *(
            agg_func(when(is_in_group, col("outcome"))).alias(f"{group}_{name}")
            for group, is_in_group in groups.items()
            for name, agg_func in (("n", count), ("mean", avg), ("variance", var_samp))
        )
    )
    weight = when(least("member_n", "control_n") > 0, col("member_n"))
    uplift_variance = sum(
        share(zeroifnull(f"{group}_variance"), f"{group}_n") for group in groups
    )
    member_orders, control_orders = (
        F.sum(weight * col(f"{group}_mean")) / F.sum(weight) for group in groups
    )
    return (
        expand_grouping_sets(strata, {"stratum": _STRATUM_COLUMNS, "all": ()})
        .groupBy("grain", *_STRATUM_COLUMNS)
        .agg(
            F.sum("member_n").alias("members"),
            F.sum("control_n").alias("controls"),
            sum_or_zero(weight).alias("matched_members"),
            member_orders.alias("member_orders"),
            control_orders.alias("control_orders"),
            (member_orders - control_orders).alias("uplift"),
            (sqrt(F.sum(F.pow(weight, 2) * uplift_variance)) / F.sum(weight)).alias(
                "std_error"
            ),
        )
    )


def _stratify_accounts(
    sign_ins: DataFrame, plays: DataFrame, orders: DataFrame, baseline: DayRange
) -> DataFrame:
    """Bucket the accounts seen during ``baseline`` by viewing hours and prior order count."""
    viewing = join_account_viewing(
        sign_ins.where(baseline.covers("dt")),
        plays.where(baseline.covers("partition_day")),
    )
    return (
        union_by_name(viewing, orders.where(col("pay_date") <= baseline.end))
        .groupBy("open_id")
        .agg(
            count("dt").alias("sign_ins"),
            _bucketize(sum_or_zero("dur") / 3600, VIEWING_HOURS_BOUNDS).alias(
                "viewing_level"
            ),
            _bucketize(sum_or_zero("orders"), PRIOR_ORDER_BOUNDS).alias(
                "spending_level"
            ),
        )
        .where(col("sign_ins") > 0)
    )


def _compute_outcomes(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each account's ``outcome``: its order count over a 30-day window.

    Controls have no enrolment date, so each of their orders is weighted by the share of treated
    accounts in the stratum whose window includes the order date. This is equivalent to averaging
    the control's order count over all of those windows.
    """
    treated = accounts.dropna(subset="joined")
    coverage = (
        treated.groupBy(*_STRATUM_COLUMNS, "joined")
        .count()
        .withColumn(
            "pay_date", explode(sequence("joined", col("joined") + OUTCOME_DAYS - 1))
        )
        .groupBy(*_STRATUM_COLUMNS, "pay_date")
        .agg(F.sum("count").alias("covering"))
        .join(treated.groupBy(*_STRATUM_COLUMNS).count(), _STRATUM_COLUMNS)
        .select(
            *_STRATUM_COLUMNS, "pay_date", share("covering", "count").alias("coverage")
        )
    )
    is_in_window = datediff("pay_date", "joined").between(0, OUTCOME_DAYS - 1)
    weighted_orders = dimension_join(
        accounts.join(orders, "open_id"), coverage, [*_STRATUM_COLUMNS, "pay_date"]
    )
    return (
        union_by_name(accounts, weighted_orders)
        .groupBy(*accounts.columns)
        .agg(
            sum_or_zero(
                col("orders") * coalesce(is_in_window.cast("double"), "coverage")
            ).alias("outcome")
        )
    )


def _bucketize(value: Column, bounds: tuple[int, ...]) -> Column:
    return sum((value > bound).cast("int") for bound in bounds)


def run_cohort_payment_uplift(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange = defaults.UPLIFT_JOINING_DAYS,
    baseline: DayRange = defaults.UPLIFT_BASELINE_DAYS,
    rule: PaymentRule = defaults.UPLIFT_PAYMENT_RULE,
) -> DataFrame:
    """Estimate film order uplift for accounts that join during ``days`` versus matched controls.

    Returns one row per stratum and one overall, with the mean 30-day order counts of members and
    controls, their difference as ``uplift``, and its ``std_error``.
    """
    payments = qualifying_payments(
        load(spark, source, "movie_orders"), rule, keep=["order_id"]
    )
    cohort, sign_ins, plays = (
        load(spark, source, table)
        for table in ("cohort_days", "device_accounts", "plays")
    )
    return cohort_payment_uplift(cohort, payments, sign_ins, plays, baseline, days)
