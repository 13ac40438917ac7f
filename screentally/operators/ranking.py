"""Top-N, random ranking and exact quantile scores without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from screentally.functions.numbers import MONEY, integer_divide

BUCKET_WIDTH = 1000
NUM_RANDOM_BUCKETS = 4096


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in ``place``.

    Spark also applies a rank filter of this form within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= n)


def with_random_ranks(
    df: DataFrame, group_cols: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Rank each group by a seeded hash of a unique ``key``, adding ``place`` and ``group_size``.

    Rows are ranked within hash buckets and then offset, so no task sorts an entire group.
    """
    key_hash = xxhash64(lit(seed), key)
    bucketed = df.withColumn("_band", pmod(key_hash, lit(NUM_RANDOM_BUCKETS)))
    bucket_keys = [*group_cols, "_band"]
    window = Window.partitionBy(*group_cols)
    bucket_sizes = bucketed.groupBy(*bucket_keys).count()
    offsets = bucket_sizes.select(
        *bucket_keys,
        (F.sum("count").over(window.orderBy("_band")) - col("count")).alias("_before"),
        F.sum("count").over(window).alias("group_size"),
    )
    local_rank = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(key_hash, key)
    )
    ranked = bucketed.join(offsets, bucket_keys).withColumn(
        "place", col("_before") + local_rank
    )
    return ranked.drop("_band", "_before")


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add quantile scores from 1 to ``levels`` by the share of rows with a strictly lower value.

    ``metrics`` maps each score column to a non-null numeric expression with at most two decimal
    places. Ties get the same score. Only each score's minimum value is attached to the input rows.
    """
    values = {name: metric.cast(MONEY) for name, metric in metrics.items()}
    histogram = (
        df.select(posexplode(array(*values.values())).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    quantile = integer_divide(col("lower") * levels, col("total")) + 1
    thresholds = (
        _with_cumulative_counts(histogram)
        .groupBy("measure", quantile.cast("int").alias("level"))
        .agg(F.min("value").alias("lowest"))
        .agg(collect_list(struct("measure", "lowest", "level")))
    )

    def get_score(index: int, value: Column) -> Column:
        matches = F.filter(
            "_thresholds", lambda t: (t.measure == index) & (t.lowest <= value)
        )
        return array_max(matches["level"])

    scores = {
        name: get_score(index, value)
        for index, (name, value) in enumerate(values.items())
    }
    scored = df.withColumn("_thresholds", thresholds.scalar()).withColumns(scores)
    return scored.drop("_thresholds")


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    """Add the row count below each value (``lower``) and the overall row count (``total``).

    The running sum is computed within value-range buckets and then across the bucket totals.
    """
    bucketed = histogram.withColumn("band", floor(col("value") / BUCKET_WIDTH))
    window = Window.partitionBy("measure")
    offsets = (
        bucketed.groupBy("measure", "band")
        .agg(F.sum("count").alias("size"))
        .select(
            "measure",
            "band",
            (F.sum("size").over(window.orderBy("band")) - col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(window).alias("total"),
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy("measure", "band").orderBy("value")
    )
    return bucketed.join(offsets, ["measure", "band"]).withColumn(
        "lower", col("below_band") + running_count - col("count")
    )
