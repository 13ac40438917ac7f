"""As-of joins and lag lookups over each key's time-ordered events.

A window over a key's full history would send all rows of a hot key to one task. When the lookback
(``reach``) is bounded, the history is split into time buckets that overlap by that amount, and each
bucket is sorted independently. A smaller bucket width (``slot``) reduces skew but replicates more
rows. Timestamps are numeric here; see :mod:`screentally.functions.clock`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lag, last, lit, sequence, struct, when

from screentally.functions.clock import floor_to
from screentally.operators.frames import union_by_name

LOOKBACKS_PER_BUCKET = 8


def with_lookback(
    df: DataFrame, time_col: str, reach: int, slot: int | None = None
) -> DataFrame:
    """Assign rows to overlapping time buckets, each including a lookback of ``reach``.

    Adds the bucket start ``_slot``, and ``_own``, which is false on rows copied to the next bucket.
    """
    slot = slot or max(reach, 1) * LOOKBACKS_PER_BUCKET
    if slot < reach:
        raise ValueError("a slot must be at least as long as the reach")
    slot_start = floor_to(col(time_col), slot)
    slots = sequence(slot_start, floor_to(col(time_col) + reach, slot), lit(slot))
    return df.withColumn("_slot", explode(slots)).withColumn(
        "_own", col("_slot") == slot_start
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    matched_time_col: str,
    tolerance: int | None = None,
    slot: int | None = None,
) -> DataFrame:
    """Left-join each row to the latest right row with the same key at or before its timestamp.

    ``right`` must have one row per key and timestamp; that timestamp is returned in
    ``matched_time_col``. Without a ``tolerance``, all rows of a key are sorted in one task, so both
    sides should be aggregated to daily granularity first.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    right_struct = struct(col(time_col).alias(matched_time_col), *value_cols)
    combined = union_by_name(
        left, right.select(*keys, time_col, right_struct.alias("_offer"))
    )
    is_left = col("_offer").isNull()
    match, partition_cols, output_filter = col("_match"), list(keys), is_left
    if tolerance is not None:
        combined = with_lookback(combined, time_col, tolerance, slot)
        match = when(col(time_col) - match[matched_time_col] <= tolerance, match)
        partition_cols = [*keys, "_slot"]
        output_filter = is_left & col("_own")
    window = Window.partitionBy(*partition_cols).orderBy(time_col, is_left)
    return (
        combined.withColumn("_match", last("_offer", ignorenulls=True).over(window))
        .where(output_filter)
        .select(
            *left.columns,
            *(match[name].alias(name) for name in (matched_time_col, *value_cols)),
        )
    )


def with_previous_value(
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    reach: int,
    slot: int | None = None,
) -> DataFrame:
    """Add ``previous``: the value of the key's preceding event, if it occurred within ``reach``.

    Events must be distinct. Events with the same timestamp are ordered by ``value_col``.
    """
    window = Window.partitionBy(key, "_slot").orderBy(time_col, value_col)
    is_within_lookback = col(time_col) - lag(time_col).over(window) <= reach
    return (
        with_lookback(events, time_col, reach, slot)
        .withColumn("previous", when(is_within_lookback, lag(value_col).over(window)))
        .where("_own")
        .drop("_slot", "_own")
    )
