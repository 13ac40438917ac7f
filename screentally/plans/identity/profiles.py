"""Account-level profiles for audience segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date

from screentally import defaults
from screentally.functions.days import format_day
from screentally.functions.ids import is_present, is_valid_device_id
from screentally.functions.numbers import MONEY, sum_or_zero
from screentally.operators.frames import union_by_name
from screentally.operators.joins import splittable_join
from screentally.plans.cohort.membership import normalize_cohort_ids
from screentally.plans.identity.devices import get_valid_sign_ins, normalize_sign_ins
from screentally.plans.payers.lines import normalize_payer_ids, load_paid_lines
from screentally.plans.viewing.plays import get_valid_device_day_totals
from screentally.sources.catalog import replace_table
from screentally.sources.tables import load
from screentally.workspace import Workspace


def join_account_viewing(sign_ins: DataFrame, plays: DataFrame) -> DataFrame:
    """Left-join distinct sign-ins to their device's daily ``vv`` and ``dur`` (null if no plays).

    Viewing on a shared device is attributed in full to each account. Sign-ins with an invalid
    device ID get a null ``mac`` and bypass the join, where they would form one hot key per day.
    """
    join_keys = ["dt", "mac"]
    valid_sign_ins = get_valid_sign_ins(sign_ins).distinct()
    is_invalid_mac = ~is_valid_device_id("mac").eqNullSafe(True)
    without_device = normalize_sign_ins(
        sign_ins.where(is_present("third_open_id") & is_invalid_mac)
    ).drop("mac")
    viewing = splittable_join(
        valid_sign_ins, get_valid_device_day_totals(plays), join_keys, "left"
    )
    return union_by_name(viewing, without_device.distinct())


def account_tags(
    cohort: DataFrame, sign_ins: DataFrame, plays: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build a profile for every account with a cohort membership, sign-in or payment."""
    member_days = (
        normalize_cohort_ids(cohort)
        .select("open_id", to_date("dt").alias("day"))
        .distinct()
    )
    by_account_device = join_account_viewing(sign_ins, plays).groupBy("open_id", "mac")
    facts = union_by_name(
        member_days,
        by_account_device.agg(F.sum("dur").alias("dur")),
        normalize_payer_ids(lines).select("open_id", "price"),
    )
    return facts.groupBy("open_id").agg(
        format_day(F.min("day")).alias("first_cohort_dt"),
        count("day").alias("member_days"),
        count("mac").alias("devices"),
        sum_or_zero("dur").alias("watch_dur"),
        sum_or_zero("price").cast(MONEY).alias("vip_amount"),
    )


def run_account_tags(
    spark: SparkSession,
    source: str,
    *,
    snapshot: str = defaults.SUBSCRIPTION_SNAPSHOT,
    workspace: Workspace | None = None,
    table: str = "account_tags",
) -> DataFrame:
    """Rebuild the profile table from membership, devices, viewing and subscription spend.

    One row per upper-cased ``open_id``, for audience segmentation: ``first_cohort_dt``,
    ``member_days``, ``devices``, seconds watched (``watch_dur``) and ``vip_amount``.
    """
    inputs = [
        load(spark, source, name)
        for name in ("cohort_days", "device_accounts", "plays")
    ]
    profiles = account_tags(*inputs, load_paid_lines(spark, source, snapshot))
    return replace_table(profiles, (workspace or Workspace.fresh(spark)).table(table))
