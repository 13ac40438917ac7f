"""Paid subscription order lines with resolved payer IDs and pay dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, upper

from screentally import defaults
from screentally.functions.days import parse_date_prefix
from screentally.functions.ids import is_present, resolve_id
from screentally.functions.numbers import sum_money
from screentally.sources.tables import load


def get_paid_lines(orders: DataFrame, snapshot: str) -> DataFrame:
    """Return ``openid``, ``pay_date``, ``order_no`` and ``price`` of a snapshot's paid lines.

    Lines without a positive price or a parseable pay time are dropped; duplicates are kept.
    ``openid`` is empty for guests and null for unknown buyers.
    """
    lines = orders.where((col("dt") == snapshot) & (col("price") > 0)).select(
        resolve_id("qq_openid", "wx_openid").alias("openid"),
        parse_date_prefix("vip_pay_time").alias("pay_date"),
        "order_no",
        "price",
    )
    return lines.where(col("pay_date").isNotNull())


def filter_known_payers(lines: DataFrame) -> DataFrame:
    """Drop order lines from guests and unknown buyers."""
    return lines.where(is_present("openid"))


def normalize_payer_ids(lines: DataFrame) -> DataFrame:
    """Filter to known payers and replace ``openid`` with the upper-cased join key ``open_id``."""
    return (
        filter_known_payers(lines).withColumn("open_id", upper("openid")).drop("openid")
    )


def payer_ledger(lines: DataFrame) -> DataFrame:
    """Aggregate order lines by payer, with one row for all guests and one for unknown buyers."""
    return lines.groupBy("openid").agg(
        F.min("pay_date").alias("first_date"),
        F.max("pay_date").alias("last_date"),
        count_distinct("pay_date").alias("pay_days"),
        count_distinct("order_no").alias("order_count"),
        sum_money("price").alias("amount"),
    )


def load_paid_lines(spark: SparkSession, source: str, snapshot: str) -> DataFrame:
    """Read a snapshot's paid lines from a source."""
    return get_paid_lines(load(spark, source, "vip_orders"), snapshot)


def run_paid_lines(
    spark: SparkSession, source: str, *, snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT
) -> DataFrame:
    """List the paid subscription lines with their resolved payer IDs.

    All subscriber metrics derive from these rows; use them to trace a metric back to its orders.
    """
    return load_paid_lines(spark, source, snapshot)


def run_payer_ledger(
    spark: SparkSession, source: str, *, snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT
) -> DataFrame:
    """Report each payer's first and last pay date, order count and total spend.

    One row per unnormalized ``openid``; the amounts sum to the snapshot's revenue.
    """
    return payer_ledger(load_paid_lines(spark, source, snapshot))
