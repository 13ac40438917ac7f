"""Last-touch attribution of movie orders to cohort membership dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    collect_list,
    datediff,
    explode,
    struct,
    to_date,
)

from screentally import defaults
from screentally.functions.days import format_day
from screentally.operators.cumulative import collect_distinct_dates
from screentally.operators.joins import splittable_join
from screentally.plans.cohort.membership import normalize_cohort_ids
from screentally.plans.cohort.payments import qualifying_payments
from screentally.rules import PaymentRule
from screentally.sources.tables import load


def payment_attribution(
    cohort: DataFrame, payments: DataFrame, window_days: int = 30
) -> DataFrame:
    """Attribute each order to the buyer's latest ``cohort_dt`` and ``utype`` in the lookback window.

    ``payments`` must include ``order_id``. Attribution is computed once per buyer and payment date,
    using arrays with at most one element per day, and then joined back to the orders.
    """
    memberships = (
        normalize_cohort_ids(cohort)
        .groupBy("open_id", to_date("dt").alias("day"))
        .agg(F.min("utype").alias("utype"))
        .groupBy("open_id")
        .agg(collect_list(struct("day", "utype")).alias("memberships"))
    )
    memberships_in_window = F.filter(
        "memberships", lambda m: datediff("pay_date", m.day).between(0, window_days)
    )
    attributions = (
        collect_distinct_dates(payments, ["open_id"], "pay_date", "pay_dates")
        .join(memberships, "open_id")
        .withColumn("pay_date", explode("pay_dates"))
        .withColumn("credit", array_max(memberships_in_window))
        .select(
            "open_id",
            "pay_date",
            format_day("credit.day").alias("cohort_dt"),
            "credit.utype",
        )
    )
    orders = payments.select("order_id", "open_id", "pay_date").distinct()
    attributed_orders = splittable_join(
        orders, attributions, ["open_id", "pay_date"], "left"
    )
    return attributed_orders.select(*orders.columns, "cohort_dt", "utype")


def run_payment_attribution(
    spark: SparkSession, source: str, *, rule: PaymentRule = defaults.PAYMENT_RULE
) -> DataFrame:
    """Attribute qualifying movie orders to the buyer's latest cohort date in a 30-day lookback.

    One row per ``order_id``. ``cohort_dt`` and ``utype`` are null for unattributed orders. Ids are
    matched case-insensitively.
    """
    payments = qualifying_payments(
        load(spark, source, "movie_orders"), rule, keep=["order_id"]
    )
    return payment_attribution(load(spark, source, "cohort_days"), payments)
