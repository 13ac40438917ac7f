"""Score texts by joining their n-gram counts with a sharded language model.

Common n-grams are the join's hot keys. Their number is bounded, so their weights are broadcast and
summed map-side. Counts of all other n-grams are shuffled to their model shard as compressed
payloads, producing one partial sum per text and shard. When the text is much larger than the model,
each shard is replicated and its payloads are split across the replicas (``lanes``). Large inputs
are joined in multiple passes, each covering a subset of the shards, and only the per-text sums are
kept between passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

from screentally.llm.arrays import RaggedArray, find_run_offsets
from screentally.llm.kneser_ney import UNITS_PER_NAT, LanguageModel, rare_weights
from screentally.llm.ngrams import hash_empty_contexts, hash_ngrams
from screentally.llm.parcels import (
    PAYLOAD_SCHEMA,
    TEXT_BYTES_PER_TASK,
    Columns,
    ShardPass,
    to_payload_batch,
    group_by_task,
    coalesce_chunks,
    coalesce_partitions,
    joined,
    plan_passes,
    argsort_hashes,
    get_shard_slices,
    hash_to_shard,
    unwrapped,
    compress_columns,
)
from screentally.llm.rows import Batches, map_slices
from screentally.operators.frames import union_by_name
from screentally.workspace import Scratch

MIN_SHARDS = 16
NGRAMS_PER_SHARD = 2_000_000

_SUMS_SCHEMA = "key bigint, weight bigint, n_tokens bigint"


def compute_perplexities(
    texts: DataFrame,
    model: LanguageModel,
    text_bytes: int,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Compute ``n_tokens`` and ``perplexity`` per ``key``, scoring ``text`` within its ``group``.

    The end-of-text marker counts as a token. Texts whose group has no model are dropped.
    ``text_bytes`` is the total text size and determines the number of join passes and tasks.
    The result is stored in ``scratch`` if given, otherwise for the lifetime of the application.
    """
    scratch = scratch or Scratch(texts.sparkSession)
    common = model.weights.where("is_common").toArrow()
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        _merge_weights(unwrapped(common))
    )
    passes = plan_passes(
        max(MIN_SHARDS, math.ceil(model.size / NGRAMS_PER_SHARD)), text_bytes
    )
    rare = coalesce_partitions(model.weights.where(~col("is_common")), passes[0].width)
    texts = coalesce_partitions(texts, text_bytes / TEXT_BYTES_PER_TASK)

    previous_sums = []
    for shard_pass in passes:
        lanes = max(math.ceil(text_bytes / TEXT_BYTES_PER_TASK / shard_pass.shards), 1)
        counts = map_slices(
            texts,
            partial(
                _partition_text_ngrams, model.order, common_broadcast, shard_pass, lanes
            ),
            PAYLOAD_SCHEMA,
        )
        weights = rare.mapInArrow(
            partial(_partition_model_weights, model.order, shard_pass, lanes),
            PAYLOAD_SCHEMA,
        )
        left, right = (
            group_by_task(side, shard_pass.width * lanes) for side in (counts, weights)
        )
        pass_sums = left.cogroup(right).applyInArrow(
            _join_and_sum_weights, _SUMS_SCHEMA
        )
        partial_sums = union_by_name(
            pass_sums.withColumn("all_tokens", col("n_tokens")), *previous_sums
        )
        sums = scratch.store(
            partial_sums.groupBy("key").agg(
                F.sum("weight").alias("weight"),
                F.max("n_tokens").alias("n_tokens"),
                F.sum("all_tokens").alias("all_tokens"),
            )
        )
        scratch.release(*previous_sums)
        previous_sums = [sums]
    # Duplicate keys scale the weight and token count equally, so their ratio is unaffected.
    cross_entropy = -col("weight") / col("all_tokens") / UNITS_PER_NAT
    return sums.select("key", "n_tokens", exp(cross_entropy).alias("perplexity"))


def _merge_weights(weights: Iterable[Columns]) -> tuple[np.ndarray, np.ndarray]:
    """Sum each n-gram's gain and backoff, returning sorted n-grams and fixed-point weights."""
    ngrams, is_backoff, log_weights = joined(
        (
            ngrams,
            backoff_flags.astype(bool),
            weight_bits.astype(np.uint32).view(np.float32),
        )
        for ngrams, backoff_flags, weight_bits in chain(
            [np.zeros((3, 0), np.int64)], weights
        )
    )
    sort_order = np.argsort(ngrams, stable=True)
    ngrams, is_backoff, log_weights = (
        ngrams[sort_order],
        is_backoff[sort_order],
        log_weights[sort_order],
    )
    offsets = find_run_offsets(ngrams)
    max_weights = np.full(2 * len(offsets) - 2, -np.inf, np.float32)
    # Hash collisions are possible among billions of n-grams.
    np.maximum.at(
        max_weights, 2 * RaggedArray(ngrams, offsets).owners() + is_backoff, log_weights
    )
    max_weights[np.isinf(max_weights)] = 0
    merged_weights = max_weights[::2].astype(np.float64) + max_weights[1::2]
    return ngrams[offsets[:-1]], np.rint(merged_weights * UNITS_PER_NAT).astype(
        np.int32
    )


class _WeightTable:
    """Hash table of common n-gram weights. Missing n-grams map to index -1 and weight 0."""

    def __init__(self, ngrams: np.ndarray, weights: np.ndarray) -> None:
        self.places = pd.Index(ngrams).get_indexer
        self.values = np.append(weights, 0).astype(np.int64)


def _partition_model_weights(
    order: int, served: ShardPass, lanes: int, batches: Batches
) -> Batches:
    """Partition this pass's rare n-gram weights by shard and emit them to every replica."""
    extract_weights = partial(rare_weights, order=order, served=served)
    chunks = map(extract_weights, chain.from_iterable(map(unwrapped, batches)))
    for ngrams, backoff_flags, weight_bits in coalesce_chunks(chunks):
        sort_order = argsort_hashes(ngrams)
        for shard, shard_slice in get_shard_slices(
            hash_to_shard(ngrams[sort_order], served.shards)
        ).items():
            indices = sort_order[shard_slice]
            payload = compress_columns(
                np.diff(ngrams[indices], prepend=0),
                backoff_flags[indices],
                weight_bits[indices],
            )
            yield to_payload_batch(
                {shard * lanes + replica: payload for replica in range(lanes)}
            )


def _partition_text_ngrams(
    order: int, common: Broadcast, served: ShardPass, lanes: int, slices: Batches
) -> Batches:
    """Partition buffered rare n-grams into per-shard payloads; one also holds the map-side sums."""
    weights = _WeightTable(*common.value)
    chunks = (
        _split_common_and_rare(order, weights, served, batch)
        for batch in _filter_modeled_groups(weights, slices)
    )
    for ngrams, text_keys, *common_sums in coalesce_chunks(chunks):
        sort_order = argsort_hashes(ngrams)
        ngrams = ngrams[sort_order]
        text_keys = text_keys[sort_order]
        sums_shard, replica = divmod(
            int(common_sums[0][0]) % (served.width * lanes), lanes
        )
        sums_shard += served.first
        payloads = {}
        for shard, shard_slice in (
            {sums_shard: slice(0)}
            | get_shard_slices(hash_to_shard(ngrams, served.shards))
        ).items():
            key_indices, keys = pd.factorize(
                text_keys[shard_slice], size_hint=len(common_sums[0])
            )
            offsets = find_run_offsets(ngrams[shard_slice])
            deltas = np.diff(ngrams[shard_slice][offsets[:-1]], prepend=0)
            sum_columns = (
                common_sums if shard == sums_shard else [[]] * len(common_sums)
            )
            payloads[shard * lanes + replica] = compress_columns(
                deltas, np.diff(offsets), key_indices, keys, *sum_columns
            )
        yield to_payload_batch(payloads)


def _filter_modeled_groups(common: _WeightTable, slices: Batches) -> Batches:
    """Drop texts whose group has no model."""
    for batch in slices:
        has_model = common.places(hash_empty_contexts(batch["group"].to_numpy())) >= 0
        if has_model.any():
            yield batch if has_model.all() else batch.filter(has_model)


def _split_common_and_rare(
    order: int, common: _WeightTable, served: ShardPass, batch: pa.RecordBatch
) -> Columns:
    """Extract this pass's rare n-grams and sum the weights of its common ones.

    Returns the rare n-grams and their text keys, then each text's key, common weight and token
    count. Tokens and their empty-context weights are counted in the first pass only.
    """
    keys = batch["key"].to_numpy()
    groups = batch["group"].to_numpy()
    ngrams_by_order = hash_ngrams(batch["text"], groups, order)
    n_tokens = (ngrams_by_order[0].lengths - 1) * (served.first == 0)
    weight_sums = n_tokens * common.values[common.places(hash_empty_contexts(groups))]
    rare_chunks = []
    for hashes, offsets in ngrams_by_order:
        pass_indices = np.flatnonzero(served.serves(hashes))
        ngrams = RaggedArray(
            hashes[pass_indices], np.searchsorted(pass_indices, offsets)
        )
        weight_indices = common.places(ngrams.values)
        weight_sums += RaggedArray(common.values[weight_indices], ngrams.offsets).sums()
        rare_indices = np.flatnonzero(weight_indices < 0)
        rare_chunks.append(
            (ngrams.values[rare_indices], np.repeat(keys, ngrams.lengths)[rare_indices])
        )
    # Copy the keys: a view would keep the whole batch in memory, including its texts.
    return [*joined(rare_chunks), keys.copy(), weight_sums, n_tokens]


def _join_and_sum_weights(parcels: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each n-gram occurrence in a model shard and sum the weights per text."""
    model_ngrams, weights = _merge_weights(
        (deltas.cumsum(), *rest) for deltas, *rest in unwrapped(shard)
    )
    sums = [np.zeros((3, 0), np.int64)]
    for deltas, counts, key_indices, keys, *common_sums in unwrapped(parcels):
        ngrams = deltas.cumsum()
        totals = np.zeros_like(keys)
        if len(model_ngrams):
            indices = np.searchsorted(model_ngrams[:-1], ngrams)
            matched_weights = np.multiply(
                weights[indices], model_ngrams[indices] == ngrams, dtype=np.int64
            )
            np.add.at(totals, key_indices, np.repeat(matched_weights, counts))
        sums += [
            common_sums,
            np.stack([keys, totals, np.zeros_like(keys)])[:, totals != 0],
        ]
    return pa.table(joined(sums), ["key", "weight", "n_tokens"])
