"""Daily subscriber KPIs, updated incrementally as order lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from screentally import defaults
from screentally.functions.days import format_day
from screentally.functions.ids import is_present
from screentally.functions.numbers import sum_money, sum_or_zero
from screentally.operators.frames import union_by_name
from screentally.plans.payers.kpis import KPI_COLUMNS, with_kpis
from screentally.plans.payers.lines import get_paid_lines
from screentally.streaming.job import Sink, StreamingJob
from screentally.streaming.state import FirstSeenState, StateTable, with_batch_timestamp
from screentally.workspace import Scratch, Workspace

_COUNT_COLUMNS = ("arrived", "new_user", "buy_user", "buy_cnt")


class PayerKpiStream(StreamingJob):
    """Maintains KPIs per pay date; a late order line restates its own date and all later dates.

    Streaming state deduplicates payers and orders per day, and tracks each day's revenue and
    each payer's first pay date.
    """

    name = "live_payer_kpis"
    reads = ("vip_orders",)

    def __init__(self, workspace: Workspace, snapshot: str) -> None:
        super().__init__(workspace)
        self.snapshot = snapshot
        self.payers = FirstSeenState(self.tables, "openid")
        count_fields = ", ".join(
            f"{name} bigint" for name in ("total_user", *_COUNT_COLUMNS)
        )
        self.days = StateTable(
            self.tables, f"dt string, {count_fields}, buy_amt decimal(28,2)", ["dt"]
        )

    def sinks(self, orders_df: DataFrame) -> list[Sink]:
        grouping_sets = [("dt",), ("dt", "openid"), ("dt", "order_no"), ("openid",)]
        is_daily_total = grouping("openid") == grouping("order_no")
        updates_df = (
            with_batch_timestamp(
                get_paid_lines(orders_df, self.snapshot).withColumn(
                    "dt", format_day("pay_date")
                )
            )
            .groupingSets(grouping_sets, "dt", "openid", "order_no")
            .agg(
                when(is_daily_total, sum_money("price")).alias("buy_amt"),
                *self.payers.aggregates("pay_date"),
            )
        )
        return [
            Sink(updates_df.dropna("all", subset=["first_day", "buy_amt"]), self.apply)
        ]

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the days whose KPIs changed in this batch."""
        with Scratch(self.spark) as scratch:
            updates_df = scratch.store(batch_df)
            stored_df = self.days.read()
            purchases_df = (
                updates_df.dropna(subset="dt")
                .groupBy("dt")
                .agg(
                    count("openid").alias("buy_user"),
                    count("order_no").alias("buy_cnt"),
                    F.max("buy_amt").alias("buy_amt"),
                )
            )
            new_payer_deltas_df = self.payers.changes(
                updates_df.where("dt IS NULL"), batch_id
            ).select(
                "dt",
                col("change").alias("arrived"),
                when(is_present("openid"), col("change")).alias("new_user"),
            )
            # Prices are positive, so a day's latest running revenue total is also its maximum.
            daily_totals_df = (
                union_by_name(stored_df, purchases_df, new_payer_deltas_df)
                .groupBy("dt")
                .agg(
                    *(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS),
                    F.max("buy_amt").alias("buy_amt"),
                )
            )
            self.days.upsert(
                with_kpis(daily_totals_df)
                .select(*stored_df.columns)
                .subtract(stored_df),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self.days.read().select(*KPI_COLUMNS)


def run_stream_payer_kpis(
    spark: SparkSession,
    source: str,
    *,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
    workspace: Workspace | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily subscriber and revenue KPIs as order lines arrive.

    Streams the source and returns the stored KPIs for every pay date that has order lines.
    """
    return PayerKpiStream(workspace or Workspace.fresh(spark), snapshot).follow(
        source, every
    )
