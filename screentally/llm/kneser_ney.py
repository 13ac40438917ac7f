"""Train interpolated modified Kneser-Ney language models, one per group of texts.

The estimator follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling", 1998: three discounts per order, and continuation counts below the highest order.

    P(w | context) = discounted(context, w) + backoff(context) * P(w | shorter context)

A group's vocabulary is every token in its texts, plus one unknown token for out-of-vocabulary
tokens. The recursion ends in the uniform distribution over that vocabulary.

The model is stored so that scoring needs no explicit backoff. Each known n-gram stores its gain,
``log(P / (backoff * lower-order P))``, plus its log backoff as the next token's context. The terms
telescope, so a text's log-likelihood is the sum of the weights of its n-grams across all orders.
Weights are aligned with each shard's n-gram tree, which is far more compact than n-gram hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when, zeroifnull

from screentally.errors import ConfigurationError
from screentally.llm.gram_counts import (
    Contexts,
    NGrams,
    Shard,
    count_ngrams,
    hash_ngram_tree,
)
from screentally.llm.ngrams import END, hash_empty_contexts
from screentally.llm.parcels import (
    Columns,
    ShardPass,
    joined,
    unwrapped,
    compress_columns,
)
from screentally.llm.rows import Batches
from screentally.operators.frames import union_by_name
from screentally.workspace import Scratch

# Fixed-point scale for weights. Using integers makes their sums independent of summation order.
UNITS_PER_NAT = 100_000
# Minimum share of all occurrences for an n-gram to be common; bounds the common n-grams per order.
MIN_COMMON_FRACTION = 1 / (1 << 20)
_MIN_COMMON_COUNT = 16
# Capped because each group's smoothing parameters are broadcast.
MAX_GROUPS = 1 << 20

# Weight types.
_GAIN, _BACKOFF = 0, 1
_COUNT_STATS_SCHEMA = (
    "group bigint, order int, count bigint, different bigint, total bigint, seen bigint"
)


@dataclass(frozen=True)
class LanguageModel:
    """About ``size`` weights, materialized as ``parcel`` payloads with an ``is_common`` flag.

    A common payload lists each weight as an n-gram hash, a weight type and a float32 bit pattern.
    Every other payload holds a shard, which :func:`rare_weights` decodes to the same format.
    """

    order: int
    weights: DataFrame
    size: int


def train(texts_df: DataFrame, order: int, scratch: Scratch) -> LanguageModel:
    """Fit one n-gram model of the given ``order`` per ``group``, using all of its ``text``."""
    count_dfs, num_tokens = count_ngrams(texts_df, order, scratch)
    shards_df = union_by_name(*count_dfs)
    stats_df = shards_df.mapInArrow(
        partial(_compute_count_stats, order), _COUNT_STATS_SCHEMA
    )
    params_df, num_rows = scratch.store_counted(_compute_smoothing_params(stats_df))
    if num_rows > MAX_GROUPS * order:
        raise ConfigurationError(f"too many languages: more than {MAX_GROUPS} models")
    table = params_df.toArrow().sort_by(
        [("group", "ascending"), ("order", "ascending")]
    )
    params = {
        name: table[name].to_numpy().reshape(-1, order) for name in table.column_names
    }
    scratch.release(params_df)

    common_count = max(_MIN_COMMON_COUNT, math.ceil(num_tokens * MIN_COMMON_FRACTION))
    broadcast_params = texts_df.sparkSession.sparkContext.broadcast(params)
    compute_weights = partial(_compute_weights, order, broadcast_params, common_count)
    weights_df = scratch.store(
        shards_df.mapInArrow(compute_weights, "is_common boolean, parcel binary")
    )
    scratch.release(*count_dfs)
    # Below the highest order, each n-gram also has a backoff weight as a context.
    num_weights = params["different"].sum() + params["different"][:, :-1].sum()
    return LanguageModel(order, weights_df, int(num_weights))


def rare_weights(shard: Columns, order: int, served: ShardPass) -> Columns:
    """Decode a stored shard's weights for the n-grams that belong to the given pass."""
    chunks = []
    for n, (_, _, hashes, context_hashes) in enumerate(
        hash_ngram_tree(*shard[3 * order :]), 1
    ):
        gains, backoff_codes, backoffs = shard[3 * n - 3 : 3 * n]
        rows = np.flatnonzero(served.serves(hashes) & (gains != 0))
        bits = (
            gains[rows] if n < order else _to_float32_bits(gains[rows] / UNITS_PER_NAT)
        )
        chunks.append(_to_weight_columns(hashes[rows], _GAIN, bits))
        rows = np.flatnonzero(served.serves(context_hashes) & (backoff_codes != 0))
        chunks.append(
            _to_weight_columns(
                context_hashes[rows], _BACKOFF, backoffs[backoff_codes[rows] - 1]
            )
        )
    return joined(chunks)


def _compute_count_stats(order: int, batches: Batches) -> Batches:
    """Aggregate the n-grams each shard owns by group, order and ``count`` (capped at 5)."""
    for batch in batches:
        for columns in unwrapped(batch):
            shard = Shard(columns, order)
            group_idx = np.arange(len(shard.groups))
            for n, ngrams in enumerate(shard.grams, 1):
                group_idx = group_idx[ngrams.suffix]
                counts = ngrams.count[ngrams.is_own]
                raw_counts = ngrams.seen[ngrams.is_own]
                bins = group_idx[ngrams.is_own] * 6 + np.minimum(counts, 5)
                num_distinct = np.bincount(bins)
                nonempty_bins = np.flatnonzero(num_distinct)
                yield pa.record_batch(
                    {
                        "group": shard.groups[nonempty_bins // 6],
                        "order": np.full(len(nonempty_bins), n, np.int32),
                        "count": nonempty_bins % 6,
                        "different": num_distinct[nonempty_bins],
                        "total": np.bincount(bins, counts)[nonempty_bins].astype(
                            np.int64
                        ),
                        "seen": np.bincount(bins, raw_counts)[nonempty_bins].astype(
                            np.int64
                        ),
                    }
                )


def _num_ngrams_with_count(count: int) -> Column:
    return zeroifnull(F.sum(when(col("count") == count, col("different"))))


def _estimate_discount(count: int) -> Column:
    """Estimate the discount for ``count``, falling back to ``count / 2`` if data is too sparse."""
    scale = try_divide(
        _num_ngrams_with_count(1),
        _num_ngrams_with_count(1) + 2 * _num_ngrams_with_count(2),
    )
    estimate = count - (count + 1) * scale * try_divide(
        _num_ngrams_with_count(count + 1), _num_ngrams_with_count(count)
    )
    return when((estimate > 0) & (estimate < count), estimate).otherwise(count / 2)


def _compute_smoothing_params(stats_df: DataFrame) -> DataFrame:
    """Compute the three discounts and the n-gram count totals for each group and order."""
    return stats_df.groupBy("group", "order").agg(
        *(_estimate_discount(count).alias(f"discount_{count}") for count in (1, 2, 3)),
        *(F.sum(name).alias(name) for name in ("seen", "total", "different")),
        _num_ngrams_with_count(1).alias("once"),
        _num_ngrams_with_count(2).alias("twice"),
        (
            F.sum("different") - _num_ngrams_with_count(1) - _num_ngrams_with_count(2)
        ).alias("more"),
    )


def _compute_weights(
    order: int, figures: Broadcast, common_count: int, batches: Batches
) -> Batches:
    for batch in batches:
        for columns in unwrapped(batch):
            payloads = _serialize_shard_weights(
                Shard(columns, order), figures.value, common_count
            )
            yield pa.record_batch({"is_common": [True, False], "parcel": payloads})


def _serialize_shard_weights(
    shard: Shard, figures: dict[str, np.ndarray], common_count: int
) -> list[bytes]:
    """Compute a shard's weights, serializing common ones as a list and rare ones as a tree.

    In the tree, each n-gram stores its gain, and one n-gram per context stores the dictionary code
    of that context's backoff. In both columns, 0 means no value.
    """
    common, rare = [], []
    for ngrams, contexts, gain, log_backoff in _interpolate_orders(shard, figures):
        is_common = ngrams.seen >= common_count
        mask = ngrams.is_own & is_common
        common.append(
            _to_weight_columns(ngrams.number[mask], _GAIN, _to_float32_bits(gain[mask]))
        )
        # No backoff is added to highest-order gains, so they can be quantized now.
        is_highest_order = ngrams is shard.grams[-1]
        gain = (
            np.rint(_round_to_float32(gain) * UNITS_PER_NAT).astype(np.int32)
            if is_highest_order
            else _to_float32_bits(gain)
        )
        rare.append(gain * (ngrams.is_own & ~is_common))

        is_common = (contexts.sums[0] >= common_count) | (ngrams is shard.grams[0])
        mask = contexts.is_own & is_common
        common.append(
            _to_weight_columns(
                contexts.number[mask], _BACKOFF, _to_float32_bits(log_backoff[mask])
            )
        )
        rare += _encode_context_weights(
            contexts.place, _to_float32_bits(log_backoff), contexts.is_own & ~is_common
        )
    return [compress_columns(*joined(common)), compress_columns(*rare, *shard.tree)]


def _encode_context_weights(
    context_idx: np.ndarray, bits: np.ndarray, mask: np.ndarray
) -> Columns:
    """Dictionary-encode ``bits``, storing a 1-based code on one n-gram per context in ``mask``."""
    codes, dictionary = pd.factorize(bits, size_hint=1)
    representative_idx = np.zeros(len(bits), np.int64)
    ngram_codes = np.zeros(len(context_idx), np.int64)
    representative_idx[context_idx] = np.arange(len(context_idx))
    ngram_codes[representative_idx] = (codes + 1) * mask
    return ngram_codes, dictionary


def _interpolate_orders(
    shard: Shard, figures: dict[str, np.ndarray]
) -> Iterator[tuple[NGrams, Contexts, np.ndarray, np.ndarray]]:
    """Interpolate each order with the one below, yielding n-gram gains and context log backoffs."""
    rows = np.searchsorted(figures["group"][:, 0], shard.groups)
    discounts = np.stack([figures[f"discount_{n}"][rows].T for n in (1, 2, 3)], axis=1)
    sums = np.stack(
        [figures[name][rows, 0] for name in ("seen", "total", "once", "twice", "more")]
    )
    # A group's empty context is owned by the shard that owns its END token.
    unigrams = shard.grams[0]
    group_idx = np.arange(len(rows))
    is_owned = np.isin(
        group_idx, unigrams.suffix[unigrams.is_own & (unigrams.first == END)]
    )
    empty_contexts = Contexts(
        unigrams.suffix, hash_empty_contexts(shard.groups), sums, is_owned
    )
    # Start from a uniform distribution over the group's unigrams plus the unknown token.
    lower_prob = 1 / (figures["different"][rows, 0] + 1)
    for ngrams, contexts, order_discounts in zip(
        shard.grams, chain([empty_contexts], shard.contexts()), discounts
    ):
        group_idx, context_idx, (_, total, *counts_of_counts) = (
            group_idx[ngrams.suffix],
            contexts.place,
            contexts.sums,
        )
        context_group = np.empty_like(total)
        context_group[context_idx] = group_idx
        backoff = (
            sum(
                discount[context_group] * count
                for discount, count in zip(order_discounts, counts_of_counts)
            )
            / total
        )
        # The empty context precedes every token, so fold the uniform probability into its backoff.
        context_weight = backoff * lower_prob if contexts is empty_contexts else backoff
        discounted_prob = (
            ngrams.count - order_discounts[np.minimum(ngrams.count, 3) - 1, group_idx]
        ) / total[context_idx]
        backoff_prob = (
            _round_to_float32(backoff)[context_idx] * lower_prob[ngrams.suffix]
        )
        gain = np.log1p(discounted_prob / backoff_prob).astype(np.float32)
        lower_prob = _round_to_float32(discounted_prob + backoff_prob)
        del discounted_prob, backoff_prob, context_group, backoff
        yield ngrams, contexts, gain, np.log(context_weight).astype(np.float32)


def _to_weight_columns(
    hashes: np.ndarray, weight_type: int, bits: np.ndarray
) -> Columns:
    return hashes, np.full(len(hashes), weight_type, np.int8), bits.astype(np.uint32)


def _to_float32_bits(weights: np.ndarray) -> np.ndarray:
    return weights.astype(np.float32).view(np.uint32)


def _round_to_float32(values: np.ndarray) -> np.ndarray:
    """Round to the model's single precision."""
    return values.astype(np.float32).astype(np.float64)
