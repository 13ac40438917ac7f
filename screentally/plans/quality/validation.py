"""Row-level validation that quarantines invalid records with a rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    row_number,
    when,
)

from screentally.functions.days import parse_date_prefix
from screentally.functions.ids import resolve_id
from screentally.functions.numbers import sum_money
from screentally.operators.frames import repeat_rows, union_by_name
from screentally.rules import ANY_PARTNER
from screentally.sources.catalog import replace_table
from screentally.sources.schemas import conform_to_schema, require_schema
from screentally.sources.tables import load, read_raw_table
from screentally.workspace import Workspace, materialize

OK = "ok"
_MAC_PATTERN = r"\A[0-9A-Fa-f]{12}\z"


def validate_plays(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split playback records into accepted plays and rejected rows with their ``verdict``.

    Identical rows are pre-aggregated to a count before deduplication and expanded afterwards, so a
    record that was resent millions of times does not skew a single task.
    """
    require_schema(plays, "plays")
    plays = conform_to_schema(plays, "plays")
    dedup_window = Window.partitionBy(
        "mac", "partition_day", "start_time", "stop_time", "dur"
    )
    validated = materialize(
        plays.groupBy(*plays.columns)
        .agg(count("partition_day").alias("copies"))
        .withColumn("fault", _play_rejection_reason())
        .withColumn(
            "rank", row_number().over(dedup_window.orderBy(asc_nulls_last("partner")))
        )
    )
    is_accepted = col("fault").isNull() & (col("rank") == 1)
    rejected = validated.select(
        *plays.columns,
        coalesce("fault", lit("repeat")).alias("verdict"),
        (col("copies") - is_accepted.cast("int")).alias("copies"),
    )
    return validated.where(is_accepted).select(*plays.columns), repeat_rows(
        rejected, "copies"
    )


def validate_subscription_lines(orders: DataFrame) -> DataFrame:
    """Add a ``verdict`` indicating whether each line can be counted and attributed to a payer."""
    payer_id = resolve_id("qq_openid", "wx_openid")
    verdict = (
        when(col("price").isNull(), "no_price")
        .when(col("price") <= 0, "not_paid")
        .when(parse_date_prefix("vip_pay_time").isNull(), "bad_time")
        .when(payer_id.isNull(), "null_payer")
        .when(payer_id == "", "empty_payer")
        .when(col("order_no").isNull(), "no_order")
        .otherwise(OK)
    )
    return orders.withColumn("verdict", verdict)


def _play_rejection_reason() -> Column:
    """Return the first failed check's name, or null if all pass. A null check result fails."""
    checks = {
        "bad_mac": col("mac").rlike(_MAC_PATTERN),
        "bad_time": col("start_time") <= col("stop_time"),
        "bad_dur": col("dur").between(ANY_PARTNER.min_seconds, ANY_PARTNER.max_seconds),
    }
    return coalesce(
        *(when(~check.eqNullSafe(True), name) for name, check in checks.items())
    )


def run_play_validation(
    spark: SparkSession, source: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Write deduplicated valid plays, quarantine all other records, and count both by day.

    A record's ``verdict`` is the first of ``bad_mac``, ``bad_time`` and ``bad_dur`` that applies;
    otherwise ``ok`` for one copy of a play and ``repeat`` for its duplicates.
    """
    accepted, rejected = validate_plays(read_raw_table(spark, source, "plays"))
    workspace = workspace or Workspace.fresh(spark)
    accepted = replace_table(
        accepted, workspace.table("valid_plays"), day_column="partition_day"
    )
    rejected = replace_table(rejected, workspace.table("quarantined_plays"))
    return (
        union_by_name(accepted.withColumn("verdict", lit(OK)), rejected)
        .groupBy(col("partition_day").alias("dt"), "verdict")
        .agg(count("verdict").alias("row_count"))
    )


def run_vip_order_validation(
    spark: SparkSession, source: str, *, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine subscription lines that reports drop or cannot attribute, and return totals.

    One row per snapshot and ``verdict``, including ``ok``, with its ``line_count`` and ``amount``.
    """
    validated = validate_subscription_lines(load(spark, source, "vip_orders"))
    quarantine_table = (workspace or Workspace.fresh(spark)).table(
        "quarantined_vip_orders"
    )
    replace_table(validated.where(col("verdict") != OK), quarantine_table)
    return validated.groupBy("dt", "verdict").agg(
        count("verdict").alias("line_count"), sum_money("price").alias("amount")
    )
