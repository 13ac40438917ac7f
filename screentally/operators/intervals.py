"""Sessionization and peak concurrency for intervals with ``start`` and ``end`` in microseconds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from screentally.functions.clock import floor_to
from screentally.functions.numbers import sum_or_zero
from screentally.operators.frames import partition_finely


def merge_intervals(
    intervals: DataFrame,
    key: str,
    gap: int,
    grain: int,
    sums: Sequence[str],
    partitioned: bool = False,
) -> DataFrame:
    """Merge each key's intervals into sessions that are more than ``gap`` apart.

    Returns the key, ``start``, ``end``, the ``sums`` columns, and ``covered``: the total time
    during which at least one interval is active.

    Intervals are pre-aggregated by start time into buckets of width ``grain``, so the window
    processes at most one row per key and bucket, even for skewed keys. Sessions are exact if
    ``grain`` is at most ``gap`` plus the shortest interval. ``covered`` is exact if ``grain`` is at
    most the shortest interval.

    Set ``partitioned`` if the input is already partitioned by key and bucket. With no shuffle to
    reduce, a sort-based aggregation gives the same result using less memory.
    """
    aggs = {
        "start": F.min("start"),
        "end": F.max("end"),
        **{name: F.sum(name) for name in sums},
    }
    agg_cols = [expr.alias(name) for name, expr in aggs.items()]
    bucketed = intervals.withColumn("_grain", floor_to(col("start"), grain))
    if partitioned:
        pre_aggregated = _sort_aggregate(bucketed, [key, "_grain"], "start", aggs)
    else:
        pre_aggregated = bucketed.groupBy(key, "_grain").agg(*agg_cols)

    window = Window.partitionBy(key).orderBy("start")
    prev_max_end = col("_reached")
    is_new_session = prev_max_end.isNull() | (col("start") - prev_max_end > gap)
    added_coverage = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    return (
        pre_aggregated.withColumn(
            "_reached",
            F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("_session", count_if(is_new_session).over(window))
        .groupBy(key, "_session")
        .agg(*agg_cols, F.sum(added_coverage).alias("covered"))
        .drop("_session")
    )


def compute_peak_concurrency(
    intervals: DataFrame, key: str, period: int, slot: int
) -> DataFrame:
    """Return ``started`` and ``peak`` for each key and ``period`` with an active interval.

    Intervals are half-open: ``[start, end)``. Concurrency is a running sum of +1 and -1 events.
    To avoid sorting a key's entire period in one task, the sum is computed in two stages: within
    each time bucket of width ``slot``, then across one summary row per bucket.
    """
    if period % slot:
        raise ValueError("a period must consist of whole slots")
    window = Window.partitionBy(key).orderBy("slot")
    slot_period = floor_to(col("slot"), period)
    end_count = col("closing")
    in_slot_period = col("period") == slot_period
    # A bucket's final concurrency holds until just before the next event, even in a later period.
    valid_until = coalesce(when(end_count > 0, lead("first").over(window) - 1), "slot")
    periods = sequence(slot_period, floor_to(col("until"), period), lit(period))
    peak = when(in_slot_period, end_count - col("change") + col("rise")).otherwise(
        end_count
    )
    return (
        _summarize_time_buckets(intervals, key, slot)
        .withColumn("closing", F.sum("change").over(window))
        .withColumn("until", valid_until)
        .withColumn("period", explode(periods))
        .groupBy(key, "period")
        .agg(
            sum_or_zero(when(in_slot_period, col("started"))).alias("started"),
            F.max(peak).alias("peak"),
        )
        .where(col("peak") > 0)
    )


def _summarize_time_buckets(intervals: DataFrame, key: str, slot: int) -> DataFrame:
    """Aggregate interval start and end events per key and time bucket.

    Returns the ``first`` event time, the number of intervals ``started``, the net ``change`` in
    concurrency, and the maximum running change (``rise``).

    All steps reuse one shuffle by key and bucket. Events are summed per timestamp before sorting,
    so intervals that start or end at the same time take up only one row in the sort.
    """
    start_event, end_event = (
        struct(col(column).alias("at"), lit(delta).alias("change"))
        for column, delta in (("start", 1), ("end", -1))
    )
    slot_start = floor_to(col("at"), slot)
    keys = ["slot", key]
    deltas = (
        intervals.select(key, inline(array(start_event, end_event)))
        .transform(partition_finely, slot_start, key)
        .withColumn("slot", slot_start)
        .groupBy(*keys, "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
        .withColumn(
            "rise", F.sum("change").over(Window.partitionBy(*keys).orderBy("at"))
        )
    )
    aggs = {
        "first": F.min("at"),
        "started": F.sum("started"),
        "change": F.sum("change"),
        "rise": F.max("rise"),
    }
    return _sort_aggregate(deltas, keys, "at", aggs)


def _sort_aggregate(
    df: DataFrame, keys: Sequence[str], order: str, aggs: Mapping[str, Column]
) -> DataFrame:
    """Aggregate a DataFrame that is already partitioned by ``keys`` to one row per group.

    A ``groupBy`` would add two hash tables to the task. This needs one sort instead, or none if an
    earlier window has already sorted the groups by ``order``.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = {name: expr.over(full_window) for name, expr in aggs.items()}
    return (
        df.withColumns({**agg_cols, "_position": row_number().over(window)})
        .where(col("_position") == 1)
        .select(*keys, *aggs)
    )
