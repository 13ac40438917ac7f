"""Change tracking across full snapshots of the order systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    nullifzero,
    struct,
    when,
)

from screentally import defaults
from screentally.functions.days import compact_day, format_day
from screentally.functions.numbers import MONEY, sum_money, sum_or_zero
from screentally.operators.frames import union_by_name
from screentally.plans.payers.lines import get_paid_lines
from screentally.sources.schemas import SCHEMAS
from screentally.sources.tables import load
from screentally.sources.versioned import VersionedTable
from screentally.workspace import Workspace

_ORDER_FIELDS = {
    name: dtype
    for name, dtype in SCHEMAS["movie_orders"].items()
    if name not in ("order_id", "dt")
}


class CurrentOrders:
    """Current-state table with one row per movie order, maintained by upserting full snapshots."""

    def __init__(
        self, workspace: Workspace, name: str = "current_movie_orders"
    ) -> None:
        fields_ddl = ", ".join(
            f"{field} {dtype}" for field, dtype in _ORDER_FIELDS.items()
        )
        audit_ddl = "first_dt string, changed_dt string, vanished boolean"
        self.table = VersionedTable(
            workspace, name, f"order_id bigint, {fields_ddl}, {audit_ddl}"
        )

    def merge(self, orders: DataFrame, snapshot: str) -> bool:
        """Upsert a snapshot unless it or a later one is already merged; return True if applied."""
        version_number = int(compact_day(snapshot))
        if any(version.number >= version_number for version in self.table.versions()):
            return False
        fields = struct(*_ORDER_FIELDS)
        incoming = (
            orders.where(col("dt") == snapshot)
            .dropDuplicates(["order_id"])
            .select("order_id", fields.alias("new"))
        )
        existing = self.orders().select(
            "order_id", fields.alias("old"), "first_dt", "changed_dt"
        )
        merged = incoming.join(existing, "order_id", "full").select(
            "order_id",
            coalesce("new", "old").alias("latest"),
            coalesce("first_dt", lit(snapshot)).alias("first_dt"),
            when(col("new") != col("old"), snapshot)
            .otherwise(col("changed_dt"))
            .alias("changed_dt"),
            col("new").isNull().alias("vanished"),
        )
        self.table.write(merged.select("*", "latest.*"), version_number)
        return True

    def catch_up(self, orders: DataFrame) -> None:
        """Merge all snapshots newer than the table's latest version, oldest first."""
        for (snapshot,) in sorted(orders.select("dt").distinct().collect()):
            self.merge(orders, snapshot)

    def orders(self) -> DataFrame:
        """Return the latest state of each order, with its audit dates and soft-delete flag."""
        return self.table.latest()


def vip_snapshot_diff(
    orders: DataFrame, old_snapshot: str, new_snapshot: str
) -> DataFrame:
    """List the subscription orders whose lines differ between two snapshots.

    Each distinct line is counted for both snapshots in one pass. This avoids collecting an order's
    lines, even when many lines share a missing order number.
    """
    snapshot_filters = {
        "old": col("dt") == old_snapshot,
        "new": col("dt") == new_snapshot,
    }

    def line_count(side: str) -> Column:
        return col(f"{side}_lines")

    per_line = (
        orders.where(col("dt").isin(old_snapshot, new_snapshot))
        .groupBy("order_no", "qq_openid", "wx_openid", "vip_pay_time", "price")
        .agg(
            *(
                count_if(condition).alias(f"{side}_lines")
                for side, condition in snapshot_filters.items()
            )
        )
    )
    amounts = {
        f"{side}_amount": col("price")
        * nullifzero(line_count(side)).cast("decimal(18,0)")
        for side in snapshot_filters
    }
    per_order = per_line.groupBy("order_no").agg(
        bool_or(line_count("old") != line_count("new")).alias("differs"),
        *(F.sum(line_count(side)).alias(f"{side}_lines") for side in snapshot_filters),
        *(sum_money(amount).alias(name) for name, amount in amounts.items()),
    )
    added_or_removed = when(line_count("old") == 0, "added").when(
        line_count("new") == 0, "removed"
    )
    change_kind = added_or_removed.otherwise("changed").alias("change_kind")
    return per_order.where("differs").select(
        "order_no", change_kind, *map(line_count, snapshot_filters), *amounts
    )


def revenue_restatement(
    orders: DataFrame, old_snapshot: str, new_snapshot: str
) -> DataFrame:
    """Reconcile revenue between two snapshots for each pay date through ``old_snapshot``.

    The change is broken down into orders ``added`` to the day, ``removed`` from it and ``repriced``
    within it, which together account for the difference between the old and new amounts.
    """
    old_amount = col("old_amount")
    new_amount = col("new_amount")
    lines = union_by_name(
        get_paid_lines(orders, old_snapshot).withColumnRenamed("price", "old_amount"),
        get_paid_lines(orders, new_snapshot).withColumnRenamed("price", "new_amount"),
    )
    metrics = {
        "old_amount": old_amount,
        "added": when(old_amount.isNull(), new_amount),
        "removed": when(new_amount.isNull(), old_amount),
        "repriced": new_amount - old_amount,
        "new_amount": new_amount,
    }
    return (
        lines.where(col("pay_date") <= old_snapshot)
        .groupBy("pay_date", "order_no")
        .agg(*(sum_money(name).alias(name) for name in ("old_amount", "new_amount")))
        .groupBy(format_day("pay_date").alias("dt"))
        .agg(
            *(
                sum_or_zero(amount).cast(MONEY).alias(name)
                for name, amount in metrics.items()
            )
        )
    )


def run_movie_order_merge(
    spark: SparkSession, source: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Merge all movie order snapshots into a current-state table, soft-deleting missing orders.

    One row per ``order_id`` with its latest state and the snapshots in which it first appeared
    (``first_dt``) and last changed (``changed_dt``). Subsequent runs merge only newer snapshots.
    """
    current = CurrentOrders(workspace or Workspace.fresh(spark))
    current.catch_up(load(spark, source, "movie_orders"))
    return current.orders().select(
        "order_id",
        "third_open_id",
        "pay_time",
        "flag",
        "first_dt",
        "changed_dt",
        "vanished",
    )


def run_vip_snapshot_diff(
    spark: SparkSession,
    source: str,
    *,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
    earlier_snapshot: str = defaults.EARLIER_SUBSCRIPTION_SNAPSHOT,
) -> DataFrame:
    """List the subscription orders added, removed or changed, to explain restated revenue.

    One row per ``order_no`` that differs, with its ``change_kind`` and its line count and amount in
    each snapshot. Lines without an order number count as one order.
    """
    return vip_snapshot_diff(
        load(spark, source, "vip_orders"), earlier_snapshot, snapshot
    )


def run_revenue_restatement(
    spark: SparkSession,
    source: str,
    *,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
    earlier_snapshot: str = defaults.EARLIER_SUBSCRIPTION_SNAPSHOT,
) -> DataFrame:
    """Report daily revenue changes between snapshots, to decide how far back to restate.

    One row per pay date, where ``old_amount + added - removed + repriced`` equals ``new_amount``.
    """
    return revenue_restatement(
        load(spark, source, "vip_orders"), earlier_snapshot, snapshot
    )
