"""Filter documents by perplexity under a per-language model trained on trusted text.

A model has much lower perplexity on its own training data. Documents are therefore split into two
folds by text hash, and each fold is scored by a model trained on the other fold's trusted
documents. The trusted documents' scores then provide a held-out baseline for high-quality text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from screentally.llm.kneser_ney import train
from screentally.llm.perplexity import compute_perplexities
from screentally.llm.rows import (
    broadcast_if_small,
    pack_rows,
    row_key,
    text_of,
    unpack_rows,
)
from screentally.workspace import Scratch, materialize

_LEVELS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRule:
    """Settings for the language model and the perplexity cutoff.

    The model uses n-grams up to ``order`` over all tokens of each language's trusted text. A
    language's cutoff is the given ``quantile`` of its trusted documents' perplexities. With fewer
    than ``min_trusted`` such documents the spread is unreliable, so the cutoff is at least their
    median times a pooled factor: the same quantile, over all trusted documents, of perplexity
    divided by the language's median. If a language has no scored trusted documents, its cutoff is
    the quantile across all languages.
    """

    order: int = 3
    quantile: float = 0.995
    min_trusted: int = 20


def with_quality(
    documents: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Add ``n_tokens``, ``perplexity``, the per-``lang`` ``cutoff`` and a ``keep`` flag.

    ``trusted`` lists the ``doc_id`` of known-good documents, all of which are used for training.
    The cutoff is inclusive. A document is also kept if it cannot be evaluated, because the other
    fold of its language has no trusted text or no trusted document has a score; ``perplexity`` or
    ``cutoff`` is then null. A null language is treated as a separate language, and null or empty
    text contains only the end-of-text token. Duplicate rows get the same result.
    """
    quality = _evaluate_quality(documents, trusted, rule)
    annotated = pack_rows(documents, row_key("lang")).join(quality, "key")
    return unpack_rows(annotated, **{name: name for name in quality.columns[1:]})


def drop_low_quality(
    documents: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the documents that :func:`with_quality` flags as ``keep``, without adding columns."""
    rejected_keys = (
        _evaluate_quality(documents, trusted, rule).where(~col("keep")).select("key")
    )
    packed_rows = pack_rows(documents, row_key("lang"))
    return unpack_rows(
        packed_rows.join(broadcast_if_small(rejected_keys), "key", "left_anti")
    )


def _evaluate_quality(
    documents: DataFrame, trusted: DataFrame, rule: QualityRule
) -> DataFrame:
    fold = pmod(xxhash64(coalesce("text", lit(""))), lit(2))
    texts = documents.select(
        row_key("lang"),
        col("doc_id").cast("bigint"),
        xxhash64("lang").alias("language"),
        xxhash64("lang", fold).alias("own_half"),
        xxhash64("lang", 1 - fold).alias("other_half"),
        text_of().alias("text"),
    )
    with Scratch(documents.sparkSession) as scratch:
        trusted_ids = trusted.select(
            col("doc_id").cast("bigint"), lit(True).alias("is_trusted")
        )
        trusted_ids = broadcast_if_small(scratch.store(trusted_ids.distinct()))
        training_texts = texts.join(trusted_ids, "doc_id").select(
            col("own_half").alias("group"), "text"
        )
        model = train(training_texts, rule.order, scratch)

        text_sizes = texts.select(
            "key", "doc_id", "language", octet_length("text").alias("size")
        )
        metadata, metrics = scratch.store_observed(text_sizes, size=F.sum("size"))
        held_out_texts = texts.select("key.digest", "other_half", "text").toDF(
            "key", "group", "text"
        )
        perplexities = compute_perplexities(
            held_out_texts, model, metrics["size"] or 0, scratch
        )
        perplexities = perplexities.withColumnRenamed("key", "digest")
        scores = scratch.store(
            metadata.distinct()
            .join(trusted_ids, "doc_id", "left")
            .join(perplexities, col("key.digest") == col("digest"), "left")
        )
        # Safe to broadcast: only modeled languages have a cutoff, and training checked their count.
        cutoffs = broadcast(_compute_cutoffs(scores, rule))
        return materialize(
            scores.join(cutoffs, "language", "left").select(
                "key",
                "n_tokens",
                "perplexity",
                exp(col("highest") / _LEVELS_PER_NAT).alias("cutoff"),
                coalesce(_quantize_perplexity() <= col("highest"), lit(True)).alias(
                    "keep"
                ),
            )
        )


def _quantize_perplexity() -> Column:
    """Quantize perplexity to log-scale levels spaced 0.1% apart."""
    return ceil(log("perplexity") * _LEVELS_PER_NAT)


def _exact_quantile(expression: str, quantile: float) -> Column:
    """Compute an exact quantile. Tasks merge per-level counts rather than individual scores."""
    return expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {expression})")


def _compute_cutoffs(scores: DataFrame, rule: QualityRule) -> DataFrame:
    """Compute the ``highest`` accepted perplexity level for each scored language.

    Perplexity depends on model size, so a language with few trusted documents falls back to the
    pooled margin above the median rather than the pooled cutoff.
    """
    level = when(col("is_trusted"), _quantize_perplexity()).alias("level")
    levels = scores.dropna(subset="perplexity").select("language", level)
    language_stats = levels.groupBy("language").agg(
        count("level").alias("trusted"),
        _exact_quantile("level", 0.5).alias("median"),
        _exact_quantile("level", rule.quantile).alias("own"),
    )
    pooled_stats = levels.join(broadcast(language_stats), "language").agg(
        _exact_quantile("level - median", rule.quantile).alias("margin"),
        _exact_quantile("level", rule.quantile).alias("pooled"),
    )
    cutoff_level = coalesce(
        when(col("trusted") >= rule.min_trusted, col("own")),
        greatest("own", col("median") + col("margin")),
        "pooled",
    )
    return language_stats.crossJoin(broadcast(pooled_stats)).select(
        "language", cutoff_level.alias("highest")
    )
