"""Households as connected components of the account-device graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from screentally import defaults
from screentally.functions.days import DayRange
from screentally.operators.cumulative import (
    get_first_seen_dates,
    count_new_keys,
    running_total,
)
from screentally.operators.graph import find_nearest_sources, bipartite_components
from screentally.operators.joins import salted_join
from screentally.operators.spine import align_days
from screentally.plans.cohort.membership import normalize_cohort_ids
from screentally.plans.identity.devices import get_valid_sign_ins
from screentally.plans.payers.lines import normalize_payer_ids, load_paid_lines
from screentally.sources.tables import load
from screentally.workspace import materialize


def build_account_device_edges(sign_ins: DataFrame) -> DataFrame:
    """Return distinct edges between accounts (``node``) and devices (``hub``), ignoring case.

    The placeholder MAC address is excluded because unrelated devices share it.
    """
    edges = get_valid_sign_ins(sign_ins).select("open_id", "mac").toDF("node", "hub")
    return materialize(edges.distinct())


def household_groups(sign_ins: DataFrame) -> DataFrame:
    """Return each linked account's household id (the minimum account id) and household size."""
    accounts = materialize(bipartite_components(build_account_device_edges(sign_ins)))
    households = accounts.groupBy("component").agg(
        F.min("node").alias("household_id"),
        count("node").alias("accounts"),
        F.sum("anchored_hubs").alias("devices"),
    )
    return salted_join(
        accounts.select("node", "component"), households, ["component"]
    ).select(col("node").alias("open_id"), "household_id", "accounts", "devices")


def household_reach(
    sign_ins: DataFrame, cohort: DataFrame, days: DayRange
) -> DataFrame:
    """Count cumulative accounts and households by day; each unlinked member is one household."""
    households = bipartite_components(
        build_account_device_edges(sign_ins)
    ).withColumnRenamed("node", "open_id")
    members = get_first_seen_dates(
        normalize_cohort_ids(cohort).where(col("dt") <= days.end), "open_id", "dt"
    )
    member_households = members.join(households, "open_id", "left").withColumn(
        "household", coalesce("component", "open_id")
    )
    daily_counts = align_days(
        days,
        members.groupBy("dt").agg(count("open_id").alias("new_accounts")),
        count_new_keys(member_households, "household", "dt", "new_households"),
    )
    report = daily_counts.select(
        "dt",
        running_total("new_accounts").alias("accounts"),
        running_total("new_households").alias("households"),
        zeroifnull("new_households").alias("new_households"),
    )
    return report.where(days.covers("dt"))


def payer_distance(sign_ins: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return each linked account's nearest subscriber and hop count, or nulls if unreachable."""
    subscribers = normalize_payer_ids(order_lines).select(col("open_id").alias("node"))
    distances = find_nearest_sources(build_account_device_edges(sign_ins), subscribers)
    return distances.withColumnsRenamed({"node": "open_id", "origin": "nearest_payer"})


def run_household_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into households based on shared devices.

    One row per linked ``open_id``, with its ``household_id`` and the household's counts of
    ``accounts`` and ``devices``. Uses the full sign-in history.
    """
    return household_groups(load(spark, source, "device_accounts"))


def run_household_reach(
    spark: SparkSession, source: str, *, days: DayRange = defaults.COHORT_DAYS
) -> DataFrame:
    """Report the cohort's cumulative reach, deduplicated by household.

    One row per calendar day: cumulative ``accounts`` and ``households``, and ``new_households``.
    """
    cohort = load(spark, source, "cohort_days")
    return household_reach(load(spark, source, "device_accounts"), cohort, days)


def run_payer_distance(
    spark: SparkSession, source: str, *, snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT
) -> DataFrame:
    """Report each account's shortest-path distance to a subscriber, to gauge subscription sharing.

    One row per linked ``open_id``, with the number of ``hops`` to its ``nearest_payer``. Accounts
    that share a device are one hop apart, and a subscriber is its own nearest payer at 0 hops.
    """
    sign_ins = load(spark, source, "device_accounts")
    return payer_distance(sign_ins, load_paid_lines(spark, source, snapshot))
