"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from screentally.jobs import discover_jobs
from screentally.plans.identity.profiles import join_account_viewing
from screentally.session import settings
from screentally.sources.tables import load
from tests.support import NO_AUTOMATIC_BROADCAST, get_physical_plan

DAY_COLUMNS = {
    "plays": "partition_day",
    "device_accounts": "dt",
    "cohort_days": "dt",
    "movie_orders": "dt",
    "vip_orders": "dt",
    "client_log": "log_day",
    "app_info": "snapshot_day",
}
# Scan and shuffle counts for each daily report; neither depends on the number of days.
PLAN_BUDGETS = {
    "conversion": (2, 2),
    "reach": (2, 5),
    "payers": (2, 6),
    "engagement": (3, 8),
    "exposure": (2, 3),
}


def skip_materialization(scratch, df, **metrics):
    """Stub out materializing a dimension so its scans and shuffles appear in the report's plan."""
    return df, {name: df.agg(metric).first()[0] for name, metric in metrics.items()}


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_plays_are_filtered_to_payer_devices_before_deduplication(spark, odd_source):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_physical_plan(
            discover_jobs()["viewing_around_first_payment"](spark, odd_source)
        )
    # Plan nodes are listed bottom-up, starting from the scans.
    assert (
        plan.index("Join type: LeftSemi")
        < re.search(r"Keys \[5\].*start_time", plan).start()
    )


def test_sign_ins_with_null_mac_are_filtered_before_join(spark, odd_source):
    sign_ins_df, plays_df = (
        load(spark, odd_source, name) for name in ("device_accounts", "plays")
    )
    plan = get_physical_plan(join_account_viewing(sign_ins_df, plays_df))
    scans = re.findall(r"PushedFilters: .*third_open_id.*", plan)
    assert ["IsNotNull(mac)" in scan for scan in scans] == [True, False]


@pytest.mark.parametrize(
    "name",
    [
        "viewing_sessions",
        "peak_concurrent_plays",
        "app_store_funnel",
        "payment_attribution",
        "rolling_active_devices",
    ],
)
def test_temporal_jobs_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, odd_source, name
):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        plan = get_physical_plan(discover_jobs()[name](spark, odd_source))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)
