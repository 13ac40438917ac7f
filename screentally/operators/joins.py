"""Skew-resistant joins between large fact tables and lookups with few rows per key.

* :func:`dimension_join` is for lookups that are expected to be small enough to broadcast.
* :func:`splittable_join` is for join keys that include the date, which already spreads a hot id.
* :func:`salted_join` is for skewed data, where one key may account for a large share of the facts.
  Iterative callers run :func:`find_skewed_keys` once and pass the result to
  :func:`join_with_skewed_keys`.

All joins accept ``inner``, ``left``, ``left_semi`` or ``left_anti`` for ``how``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from screentally.workspace import Scratch

BROADCAST_BYTES = 16 * 1024 * 1024
ROWS_PER_SHARD = 20_000
MAX_SHARDS = 4096
MAX_SALTED_KEYS = 1024


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold."""
    return df.agg(_estimate_total_bytes(df)).first()[0] <= max_bytes


def _estimate_total_bytes(df: DataFrame) -> Column:
    return coalesce(F.sum(octet_length(to_json(struct(*df.columns)))), lit(0))


def dimension_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if the dimension fits in ``max_bytes``, otherwise a shuffle join.

    The dimension is materialized once and its size is measured during the write, so the size check
    and the broadcast use the same rows. Streaming queries instead reread it in each micro-batch.
    """
    if facts.isStreaming:
        can_broadcast = fits_broadcast(dimension, max_bytes)
        return facts.join(
            broadcast(dimension) if can_broadcast else dimension, list(keys), how
        )
    scratch = Scratch(facts.sparkSession)
    materialized, metrics = scratch.store_observed(
        dimension, size=_estimate_total_bytes(dimension)
    )
    if metrics["size"] <= max_bytes:
        return facts.join(broadcast(materialized), list(keys), how)
    return salted_join(facts, materialized, keys, how)


def splittable_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed fact partitions.

    AQE only does this when both sides read directly from a shuffle, which a lookup aggregated by
    the join keys does not. Adding a hash of the keys as an extra join key forces that shuffle.
    """
    left, right = (df.withColumn("_hash", xxhash64(*keys)) for df in (facts, lookup))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Detect skewed keys in ``facts`` and join with those keys salted across shards."""
    return join_with_skewed_keys(
        facts, lookup, keys, find_skewed_keys(facts, keys, rows_per_shard), how
    )


def find_skewed_keys(
    facts: DataFrame,
    keys: Sequence[str],
    rows_per_shard: int = ROWS_PER_SHARD,
    counted: str | None = None,
) -> DataFrame:
    """Return the hash and shard count of each key with more than ``rows_per_shard`` rows.

    For pre-aggregated input, ``counted`` names the row count column.

    At most ``MAX_SALTED_KEYS`` keys are returned to limit the broadcast size. Any key beyond that
    limit accounts for less than 0.1% of the facts and is joined without salting.
    """
    shard_count = least(ceil(col("count") / rows_per_shard), lit(MAX_SHARDS))
    return (
        facts.groupBy(xxhash64(*keys).alias("_hash"))
        .agg(F.sum(counted or lit(1)).alias("count"))
        .where(col("count") > rows_per_shard)
        .orderBy(desc("count"), "_hash")
        .limit(MAX_SALTED_KEYS)
        .select("_hash", shard_count.alias("_shards"))
    )


def join_with_skewed_keys(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join with any ``skewed_keys`` salted, replicating lookup rows for those keys only.

    The salt is a hash of the row's content, so a retried task assigns the row to the same shard.
    """
    if skewed_keys is None:
        return facts.join(lookup, list(keys), how)
    left, right = (
        df.withColumn("_hash", xxhash64(*keys))
        .join(broadcast(skewed_keys), "_hash", "left")
        .drop("_hash")
        for df in (facts, lookup)
    )
    shard_count = coalesce("_shards", lit(1))
    hashable_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    left = left.withColumn("_shard", pmod(xxhash64(*hashable_cols), shard_count))
    right = right.withColumn("_shard", explode(sequence(lit(0), shard_count - 1)))
    return (
        left.drop("_shards")
        .join(right.drop("_shards"), [*keys, "_shard"], how)
        .drop("_shard")
    )
