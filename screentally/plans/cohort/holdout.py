"""Campaign audience selection with a stratified random holdout group for measuring lift."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date, upper, when

from screentally import defaults
from screentally.functions.days import DayRange
from screentally.functions.ids import is_present
from screentally.operators.frames import union_by_name
from screentally.operators.ranking import with_random_ranks
from screentally.sources.catalog import replace_table
from screentally.sources.tables import load
from screentally.workspace import Workspace, materialize

STRATUM_COLUMNS = ("active_days", "subscriber")


def get_active_non_members(
    sign_ins: DataFrame,
    cohort: DataFrame,
    orders: DataFrame,
    days: DayRange,
    snapshot: str,
) -> DataFrame:
    """Return accounts that signed in during ``days`` and had not joined the cohort by its end."""

    def select_account_dates(df: DataFrame, id_col: str, date_alias: str) -> DataFrame:
        valid_df = df.where(is_present(id_col))
        return valid_df.select(
            upper(id_col).alias("open_id"), to_date("dt").alias(date_alias)
        )

    paid_orders = orders.where((col("dt") == snapshot) & (col("price") > 0))
    return (
        union_by_name(
            select_account_dates(
                sign_ins.where(days.covers("dt")), "third_open_id", "active"
            ).distinct(),
            select_account_dates(
                cohort.where(col("dt") <= days.end), "open_id", "member"
            ),
            select_account_dates(paid_orders, "qq_openid", "paid"),
        )
        .groupBy("open_id")
        .agg(
            count("active").alias("active_days"),
            (count("paid") > 0).alias("subscriber"),
            count("member").alias("member_rows"),
        )
        .where("active_days > 0 AND member_rows = 0")
        .drop("member_rows")
    )


def assign_experiment_arms(
    accounts: DataFrame, holdout_fraction: float, seed: int
) -> DataFrame:
    """Hold out exactly ``holdout_fraction`` of each stratum (rounded half up) by seeded sampling."""
    holdout_size = F.round(col("group_size") * lit(Decimal(str(holdout_fraction))))
    arm = when(col("place") <= holdout_size, "holdout").otherwise("target")
    return with_random_ranks(accounts, STRATUM_COLUMNS, "open_id", seed).select(
        "open_id",
        *STRATUM_COLUMNS,
        col("group_size").alias("stratum_size"),
        arm.alias("arm"),
    )


def run_campaign_holdout_audience(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange = defaults.REPORT_DAYS,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
    share: float = 0.1,
    seed: int = 1,
    workspace: Workspace | None = None,
    table: str = "campaign_audience",
) -> DataFrame:
    """Write the next campaign's audience of active non-members, with a random holdout group.

    One row per upper-cased ``open_id``, with its ``stratum_size`` and ``arm`` (``holdout`` or
    ``target``). Accounts are stratified by ``active_days`` and ``subscriber``. The stored table
    also records the ``seed``.
    """
    table_names = "device_accounts", "cohort_days", "vip_orders"
    accounts = get_active_non_members(
        *(load(spark, source, name) for name in table_names), days, snapshot
    )
    audience = assign_experiment_arms(materialize(accounts), share, seed)
    target = (workspace or Workspace.fresh(spark)).table(table)
    return replace_table(
        audience.withColumn("seed", lit(seed).cast("long")), target
    ).drop("seed")
