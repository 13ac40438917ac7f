"""Streaming cohort reach, conversion and engagement. Late-arriving data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, to_date, when

from screentally import defaults
from screentally.functions.days import format_day
from screentally.functions.numbers import sum_or_zero
from screentally.operators.cumulative import running_total
from screentally.operators.frames import expand_grouping_sets, union_by_name
from screentally.plans.cohort.payments import qualifying_payments
from screentally.plans.viewing.engagement import (
    FIGURES,
    REPORT_SCHEMA,
    cohort_devices,
    split_by_cohort,
)
from screentally.plans.viewing.plays import PLAY_KEY, filter_qualifying_plays
from screentally.rules import MAIN_PARTNER, PaymentRule
from screentally.sources.catalog import read_table
from screentally.sources.tables import load
from screentally.streaming.job import Sink, StreamingJob
from screentally.streaming.state import (
    ArrivalLog,
    FirstSeenState,
    StateTable,
    with_batch_timestamp,
)
from screentally.workspace import Scratch, Workspace


class ReachStream(StreamingJob):
    """Maintains new member counts and cumulative reach for each day with data."""

    name = "live_reach"
    reads = ("cohort_days",)

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.members = FirstSeenState(self.tables, "open_id")
        self.days = StateTable(
            self.tables, "dt string, new_members bigint, cnt bigint", ["dt"]
        )

    def sinks(self, cohort: DataFrame) -> list[Sink]:
        """Emit each day once, and each member whenever its first-seen date changes."""
        updates = (
            with_batch_timestamp(cohort.withColumn("day", to_date("dt")))
            .groupingSets([("dt",), ("open_id",)], "dt", "open_id")
            .agg(*self.members.aggregates("day"))
        )
        return [Sink(updates.dropna(subset="first_day"), self.apply)]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's first-seen date changes into the daily counts."""
        with Scratch(self.spark) as scratch:
            updates = scratch.store(batch_df)
            deltas = self.members.changes(updates, batch_id).withColumnRenamed(
                "change", "new_members"
            )
            daily = (
                union_by_name(self.days.read(), deltas, updates.select("dt").dropna())
                .groupBy("dt")
                .agg(sum_or_zero("new_members").alias("new_members"))
            )
            self.days.upsert(
                daily.withColumn("cnt", running_total("new_members")), batch_id
            )

    def result(self) -> DataFrame:
        return self.days.read()


class ConversionStream(StreamingJob):
    """Appends each converted membership day once, whether the membership or payment arrives first.

    Membership days and pay dates are deduplicated per account, so its state on each side of the
    join is bounded by the number of calendar days. A micro-batch looks up only its own accounts
    and never reads the result table.
    """

    name = "live_conversion"
    reads = ("cohort_days", "movie_orders")

    def __init__(self, workspace: Workspace, rule: PaymentRule) -> None:
        super().__init__(workspace)
        self.rule = rule
        self.pairs = self.tables.claim()

    def sinks(self, cohort: DataFrame, orders: DataFrame) -> list[Sink]:
        members = cohort.select("open_id", to_date("dt").alias("day"))
        payments = qualifying_payments(orders, self.rule).select("open_id", "pay_date")
        members, payments = (df.dropna().dropDuplicates() for df in (members, payments))
        converted = members.join(payments, "open_id").where(
            col("day") <= col("pay_date")
        )
        conversions = converted.select(
            format_day("day").alias("dt"), "open_id"
        ).dropDuplicates()
        return [Sink(conversions, self.pairs)]

    def result(self) -> DataFrame:
        return read_table(self.spark, self.pairs)


class EngagementStream(StreamingJob):
    """Maintains the daily engagement report using static sign-in and cohort data.

    Plays are deduplicated and each device is counted once per day, so all metrics are additive.
    """

    name = "live_engagement"
    reads = ("plays",)

    def __init__(
        self, workspace: Workspace, sign_ins: DataFrame, cohort: DataFrame
    ) -> None:
        super().__init__(workspace)
        self.sign_ins, self.cohort = sign_ins, cohort
        self.records = ArrivalLog(self.tables, "_plays", "dt")
        self.days = StateTable(self.tables, REPORT_SCHEMA, ["dt"])

    def sinks(self, plays: DataFrame) -> list[Sink]:
        """Emit each qualifying play, plus a device-day row identified by a null duration."""
        qualifying_plays = filter_qualifying_plays(plays, MAIN_PARTNER).select(
            *PLAY_KEY
        )
        expanded = expand_grouping_sets(
            qualifying_plays, {"play": PLAY_KEY, "viewer": ("dt", "mac")}
        )
        return [Sink(expanded.drop("grain"), self.apply)]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add the plays and viewers first seen in this micro-batch to the daily metrics."""
        days = self.records.add(batch_df, batch_id)
        new_records = self.records.first_seen(batch_id, days)
        deltas = new_records.groupBy("dt", "mac").agg(
            when(bool_or(col("dur").isNull()), col("mac")).alias("new_viewer"),
            count("dur").alias("vv"),
            F.sum("dur").alias("dur"),
        )
        day_filter = col("dt").isin(days)
        devices = cohort_devices(
            self.sign_ins.where(day_filter), self.cohort.where(day_filter)
        )
        combined = union_by_name(
            self.days.read().where(day_filter),
            split_by_cohort(deltas, devices, "new_viewer"),
        )
        self.days.upsert(
            combined.groupBy("dt").agg(*(F.sum(c).alias(c) for c in FIGURES)), batch_id
        )

    def result(self) -> DataFrame:
        return self.days.read()


def run_stream_cumulative_reach(
    spark: SparkSession,
    source: str,
    *,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the cohort's cumulative reach incrementally as membership rows arrive.

    Streams from the source and returns the result table: ``new_members`` and cumulative reach
    (``cnt``) for each day with data.
    """
    return ReachStream(workspace or Workspace.fresh(spark)).follow(source, every)


def run_stream_cohort_conversion(
    spark: SparkSession,
    source: str,
    *,
    rule: PaymentRule = defaults.PAYMENT_RULE,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each conversion as soon as both the membership and a payment have arrived.

    Streams from the source and returns the stored ``(dt, open_id)`` pairs.
    """
    return ConversionStream(workspace or Workspace.fresh(spark), rule).follow(
        source, every
    )


def run_stream_cohort_engagement(
    spark: SparkSession,
    source: str,
    *,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily viewing metrics for all viewers and for the cohort as plays arrive.

    Streams from the source and returns the daily results with the engagement report's schema.
    """
    sign_ins = load(spark, source, "device_accounts")
    cohort = load(spark, source, "cohort_days")
    job = EngagementStream(workspace or Workspace.fresh(spark), sign_ins, cohort)
    return job.follow(source, every)
