"""Single-pass approximations of play duration quantiles and the most frequent IDs."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from screentally.operators.frames import union_by_name
from screentally.plans.viewing.plays import filter_qualifying_plays
from screentally.rules import ANY_PARTNER
from screentally.sources.tables import load

# The column that identifies a user in each source table.
USER_ID_COLUMNS = {
    "plays": "mac",
    "client_log": "mac",
    "device_accounts": "third_open_id",
    "movie_orders": "third_open_id",
    "vip_orders": "qq_openid",
}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# This sketch size keeps the frequency error below 0.1% of the row count.
MAX_TRACKED_IDS = 3000
MERGE_GROUPS = 256


def approx_play_duration_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of distinct plays per day and partner."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "dur", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_qualifying_plays(plays, ANY_PARTNER)
        .distinct()
        .groupBy("dt", "partner")
        .agg(
            count("dur").alias("vv"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def approx_hot_ids(
    sources: Mapping[str, DataFrame], min_share: float = 0.0075
) -> DataFrame:
    """Find uppercased IDs with an estimated row share of at least ``min_share`` in each source.

    Each source must have a single column. Only frequent-item sketches are shuffled, not the raw
    IDs. They are merged in two stages so that no task receives a sketch from every input partition.
    The default threshold returns every ID with at least 1% of the rows and none with under 0.5%.
    """
    ids = union_by_name(
        *(df.toDF("id").withColumn("source", lit(name)) for name, df in sources.items())
    )
    return (
        ids.dropna(subset="id")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("source", "merge_group")
        .agg(
            count("id").alias("rows"),
            expr(f"approx_top_k_accumulate(upper(id), {MAX_TRACKED_IDS})").alias(
                "sketch"
            ),
        )
        .groupBy("source")
        .agg(
            F.sum("rows").alias("source_rows"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS})").alias("sketch"),
        )
        .select(
            "source",
            inline(expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")),
            "source_rows",
        )
        .toDF("source", "id_value", "est_rows", "source_rows")
        .where(col("est_rows") >= col("source_rows") * min_share)
    )


def run_approx_play_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail play durations for each day and partner.

    ``vv`` is the exact distinct play count; ``p50``, ``p90`` and ``p99`` are observed durations.
    """
    return approx_play_duration_quantiles(load(spark, source, "plays"))


def run_approx_hot_ids(spark: SparkSession, source: str) -> DataFrame:
    """Find placeholder and shared IDs that distort a source's user counts.

    One row per ``source`` and frequent ``id_value``, with its estimated row count (``est_rows``)
    and the source's count of rows with a non-null ID (``source_rows``).
    """
    return approx_hot_ids(
        {
            table: load(spark, source, table, [column])
            for table, column in USER_ID_COLUMNS.items()
        }
    )
