"""Exact cumulative distinct counts without rescanning history for every day.

An ID is counted once, on its first-seen date. The cumulative count is therefore a running sum of
new IDs: one aggregation by ID, then a window over one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    to_date,
    when,
    zeroifnull,
)


def get_first_seen_dates(df: DataFrame, key: str, date_col: Column | str) -> DataFrame:
    """Return each non-null ``key`` with its earliest date as ``dt``."""
    non_null_df = df.where(col(key).isNotNull())
    return non_null_df.groupBy(key).agg(F.min(to_date(date_col)).alias("dt"))


def count_new_keys(
    df: DataFrame, key: str, date_col: Column | str, output_col: str
) -> DataFrame:
    """Count the keys first seen on each ``dt``, as ``output_col``."""
    return (
        get_first_seen_dates(df, key, date_col)
        .groupBy("dt")
        .agg(count(key).alias(output_col))
    )


def collect_distinct_dates(
    df: DataFrame, keys: Sequence[str], date_col: Column | str, output_col: str
) -> DataFrame:
    """Return one row per key with a sorted array of its distinct dates in ``output_col``.

    The array size is bounded by the date range however many rows a key has, and dates are
    deduplicated map-side before the single shuffle. Gaps, streaks and next dates can then be
    derived without a window over the raw rows.
    """
    return df.groupBy(*keys).agg(
        sort_array(collect_set(to_date(date_col))).alias(output_col)
    )


def cumulative_day_window() -> WindowSpec:
    """Return an unpartitioned cumulative window; use only with one row per calendar day."""
    return Window.orderBy("dt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def running_total(count_col: str) -> Column:
    """Return the cumulative sum of a daily count, treating nulls as 0."""
    return F.sum(zeroifnull(count_col)).over(cumulative_day_window())


def count_rolling_distinct(
    df: DataFrame, key: str, date_col: Column | str, windows: Sequence[int], prefix: str
) -> DataFrame:
    """Compute the exact distinct key count in each trailing window, as ``<prefix>_<days>``.

    Each date on which a key occurs starts an interval that ends at the key's next occurrence or
    when that date leaves the window. A key's intervals never overlap, so counting the intervals
    that cover a date gives the distinct count.
    """
    max_window = max(windows)
    occurrences = collect_distinct_dates(df, [key], date_col, "days").select(
        "days", posexplode("days").alias("position", "day")
    )
    days_to_next = datediff(get("days", col("position") + 1), "day")
    intervals = occurrences.groupBy(
        "day", least(days_to_next, lit(max_window)).alias("length")
    )
    interval_days = intervals.count().withColumn(
        "age", explode(sequence(lit(0), col("length") - 1))
    )
    return interval_days.groupBy(date_add("day", "age").alias("dt")).agg(
        *(
            F.sum(when(col("age") < window, col("count"))).alias(f"{prefix}_{window}")
            for window in windows
        )
    )
