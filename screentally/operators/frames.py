"""Helpers for combining, repartitioning and expanding DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

COPIES_PER_BLOCK = 100_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by an aggregation can replace several outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions for ``rows`` before AQE coalesces them."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def partition_finely(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` so two operations whose keys include them can share one shuffle.

    Each task then holds the state of both operations, and coarser keys increase partition skew.
    Using three times the session's shuffle partitions keeps per-task memory from growing.
    """
    return rows.repartition(3 * get_shuffle_partitions(rows), *keys)


def expand_grouping_sets(
    rows: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per named ``grain``, with nulls in the dimensions that grain excludes.

    This produces the input for a grouping-sets aggregation. Unlike Spark's built-in expansion, it
    preserves the input partitioning and produces no grand total row for empty input.
    """
    dimensions = list(
        dict.fromkeys(name for group_cols in grains.values() for name in group_cols)
    )
    grouping_structs = [
        struct(
            lit(grain).alias("grain"),
            *(
                when(lit(name in group_cols), col(name)).alias(name)
                for name in dimensions
            ),
        )
        for grain, group_cols in grains.items()
    ]
    other_cols = [name for name in rows.columns if name not in dimensions]
    return rows.select(inline(array(*grouping_structs)), *other_cols)


def repeat_rows(
    rows: DataFrame, count_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Copies are first split into blocks and repartitioned, so a row with a large count is exploded
    across many tasks.
    """
    count = col(count_col)
    block_start = col("_first")
    blocks = rows.where(count > 0).withColumn(
        "_first", explode(sequence(lit(1), count, lit(block)))
    )
    return (
        blocks.repartition(*blocks.columns)
        .withColumn(
            "_copy",
            explode(sequence(block_start, least(block_start + block - 1, count))),
        )
        .drop(count_col, "_first", "_copy")
    )
