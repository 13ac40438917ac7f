"""Allocation of subscription revenue to content partners by each subscriber's watch time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, upper

from screentally import defaults
from screentally.functions.days import month_id
from screentally.functions.numbers import MONEY, integer_divide
from screentally.operators.joins import salted_join, splittable_join
from screentally.plans.identity.devices import get_valid_sign_ins
from screentally.plans.payers.lines import load_paid_lines
from screentally.plans.viewing.plays import (
    filter_qualifying_plays,
    filter_plays_by_device_days,
)
from screentally.rules import ANY_PARTNER
from screentally.sources.tables import load
from screentally.workspace import materialize

_PAYER_MONTH_KEYS = ["open_id", "month_id"]


def partner_revenue_share(
    lines: DataFrame, sign_ins: DataFrame, plays: DataFrame
) -> DataFrame:
    """Allocate each payer's monthly spend pro rata by that month's watch time on their devices."""
    payer_id = upper("openid").alias("open_id")
    month = month_id("pay_date").alias("month_id")
    cents = (F.sum("price") * 100).cast("decimal(20,0)")
    spend = lines.groupBy(payer_id, month).agg(cents.alias("cents"))
    sign_ins = get_valid_sign_ins(sign_ins).withColumn("month_id", month_id("dt"))
    payer_sign_ins = materialize(
        salted_join(sign_ins, spend, _PAYER_MONTH_KEYS, "left_semi").distinct()
    )
    device_watch_time = (
        filter_qualifying_plays(
            filter_plays_by_device_days(plays.dropna(subset="partner"), payer_sign_ins),
            ANY_PARTNER,
        )
        .distinct()
        .groupBy("dt", "mac", "partner")
        .agg(F.sum("dur").alias("dur"))
    )
    weights = (
        splittable_join(payer_sign_ins, device_watch_time, ["dt", "mac"])
        .groupBy(*_PAYER_MONTH_KEYS, "partner")
        .agg(F.sum("dur").alias("weight"))
    )
    return (
        _allocate_cents(
            spend.join(weights, _PAYER_MONTH_KEYS, "left").fillna({"weight": 1})
        )
        .groupBy("month_id", "partner")
        .agg(
            (F.sum(col("share").cast("decimal(20,0)")) / 100)
            .cast(MONEY)
            .alias("amount")
        )
        .where(col("amount") > 0)
    )


def _allocate_cents(spend_with_weights: DataFrame) -> DataFrame:
    """Compute each partner's ``share`` in whole cents using the largest remainder method.

    Each window partition is one payer-month, so it has at most one row per partner.
    """
    window = Window.partitionBy(*_PAYER_MONTH_KEYS)
    weighted_cents = col("cents") * col("weight").cast("decimal(17,0)")
    total_weight = F.sum("weight").over(window)
    floored = spend_with_weights.withColumns(
        {
            "floor": integer_divide(weighted_cents, total_weight),
            "remainder": weighted_cents % total_weight,
        }
    )
    remainder_rank = row_number().over(window.orderBy(desc("remainder"), "partner"))
    unallocated_cents = col("cents") - F.sum("floor").over(window)
    return floored.withColumn(
        "share", col("floor") + (remainder_rank <= unallocated_cents).cast("int")
    )


def run_partner_revenue_share(
    spark: SparkSession, source: str, *, snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT
) -> DataFrame:
    """Allocate monthly subscription revenue to content partners, exact to the cent.

    One row per ``month_id`` and ``partner`` with its ``amount``. Revenue from payers with no
    viewing that month is assigned to a null partner, so the amounts sum to the month's revenue.
    """
    sign_ins = load(spark, source, "device_accounts")
    plays = load(spark, source, "plays")
    return partner_revenue_share(
        load_paid_lines(spark, source, snapshot), sign_ins, plays
    )
