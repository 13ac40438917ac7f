"""Tests for stateful jobs: idempotent reruns, late-arriving data and failure recovery."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from screentally.functions.days import DayRange
from screentally.plans.quality.snapshots import CurrentOrders
from screentally.plans.quality.validation import (
    run_vip_order_validation,
    validate_plays,
)
from screentally.plans.viewing.backfill import EngagementBackfill
from screentally.sources.tables import load
from tests.rows import DAY, movie_order, vip_order, play
from tests.support import SimulatedCrash, assert_rows, create_df, write_source_tables


def test_failed_order_merge_preserves_previous_state(spark, workspace):
    orders = [
        movie_order("A", None, dt="2020-01-01"),
        movie_order("A", DAY, dt="2020-01-02"),
    ]
    snapshots_df = create_df(spark, "movie_orders", orders)
    current_orders = CurrentOrders(workspace)
    current_orders.merge(snapshots_df, "2020-01-01")
    failing_df = snapshots_df.repartition(2).withColumn(
        "flag", raise_error(col("dt")).cast("int")
    )
    with pytest.raises(SparkRuntimeException):
        current_orders.merge(failing_df, "2020-01-02")
    assert_rows(current_orders.orders().select("order_id", "changed_dt"), [(1, None)])

    current_orders.catch_up(snapshots_df)
    assert not current_orders.merge(snapshots_df, "2020-01-02")
    assert_rows(
        current_orders.orders().select("order_id", "changed_dt"), [(1, "2020-01-02")]
    )


def test_backfill_reprocesses_chunk_written_but_not_marked_finished(
    spark, workspace, monkeypatch
):
    days = DayRange("2020-01-01", "2020-01-03")
    plays_df = create_df(
        spark, "plays", [play("TV", day=day) for day in days.widen(after=1).each()]
    )
    input_dfs = (
        plays_df,
        create_df(spark, "device_accounts", []),
        create_df(spark, "cohort_days", []),
    )
    first_chunk, second_chunk = days.chunks(2)

    def simulate_crash(*_):
        raise SimulatedCrash

    failing_backfill = EngagementBackfill(workspace, *input_dfs)
    assert failing_backfill.run(days, chunk_days=2, max_chunks=1) == [first_chunk]
    monkeypatch.setattr(failing_backfill, "_mark_finished", simulate_crash)
    with pytest.raises(SimulatedCrash):
        failing_backfill.run(days, chunk_days=2)

    resumed_backfill = EngagementBackfill(workspace, *input_dfs)
    assert resumed_backfill.run(days, chunk_days=2) == [second_chunk]
    assert resumed_backfill.run(days, chunk_days=2) == []
    assert_rows(
        resumed_backfill.result(days).select("dt", "run_no"),
        zip(days.each(), (1, 1, 2)),
    )


def test_play_validation_is_lossless_and_idempotent(spark, odd_source):
    plays_df = load(spark, odd_source, "plays")
    valid_df, rejected_df = validate_plays(plays_df)
    output_rows = valid_df.collect() + rejected_df.drop("verdict").collect()
    assert Counter(output_rows) == Counter(plays_df.collect())
    assert validate_plays(valid_df)[1].isEmpty()


def test_invalid_vip_orders_are_quarantined_unchanged(spark, workspace, tmp_path):
    invalid_orders = {
        "bad_time": vip_order("A", "null", "V1"),
        "empty_payer": vip_order("", DAY, None),
    }
    source = write_source_tables(
        tmp_path, {"vip_orders": [vip_order("A", DAY, "V1"), *invalid_orders.values()]}
    )
    for _ in range(2):
        run_vip_order_validation(spark, source, workspace=workspace)
    assert_rows(
        spark.table(workspace.table("quarantined_vip_orders")),
        [(*row, reason) for reason, row in invalid_orders.items()],
    )
