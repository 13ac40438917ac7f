"""Mix data sources by temperature sampling, using only built-in Spark functions.

A source's weight is proportional to its share of the tokens raised to an exponent between 0
(uniform weights) and 1 (original proportions).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from screentally.errors import ConfigurationError
from screentally.llm.rows import pack_rows, row_key, unpack_rows
from screentally.operators.joins import dimension_join
from screentally.workspace import Scratch, materialize

MAX_EPOCHS = 4.0
# The default target closes this fraction of the gap between the corpus entropy and uniform entropy.
EVENING = 0.75
_BISECTION_STEPS = 50
# Prevents floating-point error from rounding a source's quota down by one token.
_TOLERANCE_FACTOR = 1 + 1e-14


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes, mapping token count to number of sources."""

    counts: Mapping[int, int]

    def norm(self, exponent: float) -> float:
        """Return the sum of sizes raised to ``exponent``; at 1, this is the total token count."""
        return math.fsum(count * size**exponent for size, count in self.counts.items())

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights, normalized by that of a uniform distribution."""
        num_sources = sum(self.counts.values())
        norm = self.norm(exponent)
        weights = (
            (size**exponent / norm, count) for size, count in self.counts.items()
        )
        entropy_nats = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return entropy_nats / math.log(num_sources) if num_sources > 1 else 1.0

    def epochs(self, exponent: float, budget: int) -> float:
        """Return the number of epochs over the smallest source, which is repeated the most."""
        return budget * min(self.counts) ** (exponent - 1) / self.norm(exponent)

    def exponent(
        self, budget: int, target_entropy: float | None, max_epochs: float
    ) -> float:
        """Find the largest exponent meeting the target, or the nearest ``max_epochs`` allows."""
        if budget > max_epochs * self.norm(1) > 0:
            raise ConfigurationError(
                f"{budget} tokens take more than {max_epochs} epochs"
            )
        if len(self.counts) < 2:
            return 1.0
        if target_entropy is None:
            target_entropy = self.entropy(1) + EVENING * (1 - self.entropy(1))
        target_exponent = _bisect_nearest_feasible(
            1.0, 0.0, lambda x: self.entropy(x) >= target_entropy
        )
        min_exponent = _bisect_nearest_feasible(
            0.0, 1.0, lambda x: self.epochs(x, budget) <= max_epochs
        )
        return max(target_exponent, min_exponent)


def mix_sources(
    documents: DataFrame,
    *,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    tokens: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of up to ``budget`` tokens, defaulting to the corpus token count.

    Weights are smoothed until their normalized entropy reaches ``target_entropy`` (0 to 1), subject
    to no ``source`` exceeding ``max_epochs`` epochs. Each source is hash-partitioned into blocks,
    which are reordered every epoch and read up to the first document that would exceed the source's
    quota. Sample counts of documents in the same source therefore differ by at most one.

    Returns one row per sample, with its ``epoch``, its ``n_tokens``, its source's ``weight``, and a
    ``position`` from 0 to 1. Sorting by ``position`` interleaves the sources.

    A document's token count comes from the ``tokens`` column if given, or else is its word count
    plus an end token, and is at least 1. Null is treated as a regular source. Duplicate rows each
    count toward the quota and are sampled together. The result is deterministic for a given
    ``seed``, regardless of row order or partitioning.
    """
    default_token_count = regexp_count("text", lit(r"\S+")) + 1
    token_count = greatest(col(tokens) if tokens else default_token_count, lit(1)).cast(
        "bigint"
    )
    key = row_key("source", *([tokens] if tokens else []))
    with Scratch(documents.sparkSession) as scratch:
        doc_sizes = scratch.store(
            documents.select(
                key, struct("source").alias("source"), token_count.alias("n_tokens")
            )
            .groupBy("key", "source", "n_tokens")
            .agg(F.sum("n_tokens").alias("size"))
        )
        # Using sqrt(rows) blocks per source limits each window partition to about sqrt(rows) rows.
        source_stats = scratch.store(
            doc_sizes.groupBy("source").agg(
                F.sum("size").alias("total"),
                ceil(sqrt(F.count("size"))).alias("blocks"),
            )
        )
        # Safe to collect: distinct sizes sum to <= total tokens, so there are < sqrt(2 * tokens).
        sizes = SourceSizes(dict(source_stats.groupBy("total").count().collect()))
        budget = round(sizes.norm(1)) if budget is None else budget
        exponent = sizes.exponent(budget, target_entropy, max_epochs)
        weight = F.pow("total", lit(exponent)) / sizes.norm(exponent)
        quotas = source_stats.withColumns(
            {"weight": weight, "quota": floor(weight * budget * _TOLERANCE_FACTOR)}
        )
        samples = materialize(
            _sample_to_quota(dimension_join(doc_sizes, quotas, ["source"]), seed)
        )
    sampled_docs = pack_rows(documents, key).join(samples, "key")
    return unpack_rows(sampled_docs, **{name: name for name in samples.columns[1:]})


def _sample_to_quota(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Permute each source's blocks per epoch, and keep the rows that fit within its ``quota``."""

    def seeded_hash(*columns: str) -> Column:
        return xxhash64(lit(seed), *columns)

    def sum_preceding_sizes(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucketed = doc_sizes.withColumn("block", pmod(seeded_hash("key"), "blocks"))
    block_window = Window.partitionBy("source", "block").orderBy(
        seeded_hash("key"), "key"
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        seeded_hash("epoch", "block"), "block"
    )
    last_epoch = expr("CAST(quota DIV total AS int)")
    blocks = (
        bucketed.groupBy("source", "block", "total", "quota")
        .agg(F.sum("size").alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn(
            "block_start",
            col("epoch") * col("total") + sum_preceding_sizes(epoch_window),
        )
        .where("block_start < quota")
        .select("source", "block", "epoch", "block_start")
    )
    start = col("block_start") + col("offset")
    return (
        bucketed.withColumn("offset", sum_preceding_sizes(block_window))
        .join(blocks, ["source", "block"])
        .where(start + col("size") <= col("quota"))
        .select(
            "key",
            "epoch",
            "n_tokens",
            "weight",
            (start / col("quota")).alias("position"),
        )
    )


def _bisect_nearest_feasible(
    target: float, feasible: float, predicate: Callable[[float], bool]
) -> float:
    """Bisect from ``feasible`` to the value nearest ``target`` that satisfies ``predicate``."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_STEPS):
        midpoint = (target + feasible) / 2
        target, feasible = (
            (target, midpoint) if predicate(midpoint) else (midpoint, feasible)
        )
    return feasible
