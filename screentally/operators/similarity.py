"""Exact item-to-item nearest neighbours based on co-occurrence.

Members with identical baskets of items are aggregated first. Each basket is split into slices, and
the slice pairs are distributed across tasks before being exploded into item pairs. This avoids skew
from very large baskets, such as a placeholder address that has installed everything. Co-occurrence
counts are partially aggregated in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
    transform,
)

from screentally.operators.ranking import top_n_per_group
from screentally.workspace import materialize

ITEMS_PER_SLICE = 64


def jaccard(shared: Column, size: Column, other_size: Column) -> Column:
    """Return the Jaccard similarity of two member sets: intersection size over union size."""
    return shared / (size + other_size - shared)


def find_similar_items(
    memberships: DataFrame,
    n: int,
    metric: Callable[[Column, Column, Column], Column] = jaccard,
    items_per_slice: int = ITEMS_PER_SLICE,
) -> DataFrame:
    """Return each ``item``'s ``n`` most similar ``other`` items among those sharing a member.

    ``memberships`` has the columns ``member`` and ``item``. The result also includes ``shared``,
    ``similarity`` and the rank ``place``. Ties are broken by ``other`` in ascending order.
    """
    baskets = materialize(
        memberships.groupBy("member")
        .agg(sort_array(collect_set("item")).alias("items"))
        .groupBy("items")
        .agg(count(lit(1)).alias("members"))
    )
    basket_items = baskets.select(explode("items").alias("item"), "members")
    member_counts = basket_items.groupBy("item").agg(F.sum("members").alias("size"))
    scored = (
        _count_cooccurrences(baskets, items_per_slice)
        .join(member_counts.toDF("other", "other_size"), "other")
        .join(member_counts, "item")
        .withColumn("similarity", metric(col("shared"), col("size"), col("other_size")))
        .select("item", "other", "shared", "similarity")
    )
    return top_n_per_group(scored, ["item"], [desc("similarity"), "other"], n)


def _count_cooccurrences(baskets: DataFrame, slice_size: int) -> DataFrame:
    """Count the members that each pair of distinct items has in common, as ``shared``."""
    starts = sequence(lit(1), F.size("items"), lit(slice_size))
    slices = explode(
        transform(starts, lambda start: F.slice("items", start, slice_size))
    )
    # An explicit count stops AQE from coalescing small partitions that grow greatly when exploded.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        baskets.where(F.size("items") > 1)
        .withColumn("ones", slices)
        .select("ones", slices.alias("others"), "members")
        .repartition(num_partitions, "ones", "others")
        .groupBy("ones", "others")
        .agg(F.sum("members").alias("members"))
        .withColumn("item", explode("ones"))
        .select("item", explode("others").alias("other"), "members")
        .where(col("item") != col("other"))
        .groupBy("item", "other")
        .agg(F.sum("members").alias("shared"))
    )
