"""Ordered funnels with a conversion window.

A *chain* is a time-ordered sequence of events, one for each of a run of consecutive stages. Of all
chains that reach a stage, the one with the latest start has the most time remaining, so only that
start time is carried forward. This is done first within short time buckets and then across one
summary row per bucket, so no task sorts more than one bucket of a hot key's events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from screentally.functions.clock import floor_to


def compute_funnel_depth(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    stage_col: str,
    stages: Sequence[str],
    within: int,
    slot: int,
) -> DataFrame:
    """Return each key's ``depth``: the number of ``stages`` completed in order and in time.

    ``within`` is the conversion window and ``slot`` is the time bucket size. Events with equal
    timestamps are treated as in order.
    """
    if slot > within:
        raise ValueError("a slot must not be longer than the time limit")
    stage_flags = events.groupBy(*keys, time_col).agg(
        *(
            bool_or(col(stage_col) == stage).alias(f"_is_{n}")
            for n, stage in enumerate(stages)
        )
    )
    bucketed_flags = stage_flags.withColumn("_slot", floor_to(col(time_col), slot))
    buckets = _summarize_time_buckets(
        bucketed_flags, [*keys, "_slot"], time_col, len(stages)
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    depths = [lit(0)]
    for last in range(len(stages)):
        start_time = col(f"_began_{last}")
        is_in_window = start_time.isNotNull()
        # A chain may also start in an earlier bucket and resume in this one at stage ``first``.
        for first in range(1, last + 1):
            prior_start = col(f"_carried_{first - 1}")
            end_time = col(f"_done_{first}_{last}")
            start_time = greatest(start_time, when(end_time.isNotNull(), prior_start))
            is_in_window |= end_time - prior_start <= within
        buckets = buckets.withColumn(
            f"_carried_{last}", F.max(start_time).over(preceding_window)
        )
        depths.append(when(is_in_window, last + 1))
    return buckets.groupBy(*keys).agg(F.max(greatest(*depths)).alias("depth"))


def _summarize_time_buckets(
    stage_flags: DataFrame, bucket_keys: Sequence[str], time_col: str, stage_count: int
) -> DataFrame:
    """Summarize the chains fully contained in each time bucket.

    ``_began_<last>`` is the latest start time of a chain from stage 0 to ``last``, and
    ``_done_<first>_<last>`` is the earliest end time of a chain from ``first`` to ``last``.
    """
    running_window = Window.partitionBy(*bucket_keys).orderBy(time_col)
    chains, agg_exprs = stage_flags, []
    for last in range(stage_count):
        start_times = [
            F.max(f"_chain_{first}_{last - 1}").over(running_window)
            for first in range(last)
        ]
        chains = chains.withColumns(
            {
                f"_chain_{first}_{last}": when(col(f"_is_{last}"), start_time)
                for first, start_time in enumerate([*start_times, col(time_col)])
            }
        )
        agg_exprs.append(F.max(f"_chain_0_{last}").alias(f"_began_{last}"))
        for first in range(1, last + 1):
            end_time = when(col(f"_chain_{first}_{last}").isNotNull(), col(time_col))
            agg_exprs.append(F.min(end_time).alias(f"_done_{first}_{last}"))
    return chains.groupBy(*bucket_keys).agg(*agg_exprs)
