"""Sharded n-gram counting, where each shard holds all the counts needed for its estimates.

N-grams are partitioned by their second-to-last token, which co-locates those sharing a context or
suffix at every order above unigrams. To limit skew, the n-grams of a hot key (``busy``) are salted
across several shards by their last token. Unigram counts and the sums of contexts ending in a hot
key are then only partial, so one more shuffle aggregates them and returns the totals to each shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, octet_length

from screentally.llm.ngrams import (
    hash_empty_contexts,
    hash_with_prefix,
    extract_ngram_columns,
)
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
TOKENS_PER_SHARD = 1_000_000


@dataclass
class NGrams:
    """A shard's n-grams of one order.

    ``suffix`` indexes the n-gram without its ``first`` token in the next lower order; for unigrams
    it indexes the group. ``seen`` is the raw occurrence count. Below the highest order, ``count``
    is the continuation count: the number of distinct preceding tokens. ``is_own`` is true in
    exactly one of the shards that hold the n-gram.
    """

    first: np.ndarray
    suffix: np.ndarray
    number: np.ndarray
    context: np.ndarray
    seen: np.ndarray
    count: np.ndarray
    is_own: np.ndarray


@dataclass
class Contexts:
    """The distinct contexts of :class:`NGrams`; ``place`` maps each n-gram to its context index.

    ``sums`` holds five aggregates per context: total ``seen``, total ``count``, and the number of
    n-grams with a count of 1, 2 and 3+. As with n-grams, ``is_own`` is true in exactly one shard.
    """

    place: np.ndarray
    number: np.ndarray
    sums: np.ndarray
    is_own: np.ndarray


class Shard:
    """A shard's ``groups`` and its ``grams`` for each order, decoded from its ``tree``."""

    def __init__(self, columns: Columns, order: int) -> None:
        self._busy, raw_counts, *rest = columns
        self.groups = rest[0]
        self.tree = rest[: 2 + 2 * order]
        levels = list(hash_ngram_tree(*self.tree))
        counts = [(raw_counts, raw_counts)]
        for _, suffix_idx, *_ in levels[:0:-1]:
            counts.append(
                (_sum_by_index(suffix_idx, counts[-1][0]), np.bincount(suffix_idx))
            )
        self.grams = [
            NGrams(*level, *counts.pop(), np.ones(len(level[0]), bool))
            for level in levels
        ]
        if totals := rest[len(self.tree) :]:
            unigrams = self.grams[0]
            unigram_totals, self._spread_totals = np.split(
                np.stack(totals), [len(unigrams.number)], axis=1
            )
            unigrams.is_own[:], unigrams.seen, unigrams.count = unigram_totals[:3]

    def partial_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a key and five partial sums for each entry that needs cross-shard aggregation."""
        unigrams = self.grams[0]
        keys = [unigrams.number]
        sums = [np.pad([unigrams.seen, unigrams.count], [(0, 3), (0, 0)])]
        for ngrams, is_salted in self._spread():
            contexts = _aggregate_contexts(ngrams, np.flatnonzero(is_salted))
            keys.append(~contexts.number)
            sums.append(contexts.sums)
        return np.concatenate(keys), np.concatenate(sums, axis=1)

    def contexts(self) -> Iterator[Contexts]:
        """Yield the contexts of each order above unigrams, with their sums across all shards."""
        totals = self._spread_totals
        for ngrams, is_salted in self._spread():
            contexts = _aggregate_contexts(ngrams, slice(None))
            salted_idx = pd.unique(contexts.place[is_salted])
            chunk, totals = np.split(totals, [len(salted_idx)], axis=1)
            contexts.is_own[salted_idx], contexts.sums[:, salted_idx] = (
                chunk[0],
                chunk[1:],
            )
            yield contexts

    def _spread(self) -> Iterator[tuple[NGrams, np.ndarray]]:
        """Yield the n-grams of each order above unigrams, with a mask of those with a hot key."""
        mask = None
        for ngrams in self.grams[1:]:
            mask = (
                np.isin(ngrams.context, self._busy)
                if mask is None
                else mask[ngrams.suffix]
            )
            yield ngrams, mask


def hash_ngram_tree(
    groups: np.ndarray, vocabulary: np.ndarray, *levels: np.ndarray
) -> Iterator[Columns]:
    """Yield the first tokens, suffix indices, n-gram hashes and context hashes of each order."""
    hashes = context_hashes = hash_empty_contexts(groups)
    for n, (first_tokens, suffix_idx) in enumerate(
        _decode_levels(vocabulary, levels), 1
    ):
        hashes = hash_with_prefix(hashes[suffix_idx], first_tokens)
        context_hashes = (
            hash_with_prefix(context_hashes[suffix_idx], first_tokens)
            if n > 1
            else context_hashes[suffix_idx]
        )
        yield first_tokens, suffix_idx, hashes, context_hashes


def count_ngrams(
    texts_df: DataFrame, order: int, scratch: Scratch
) -> tuple[list[DataFrame], int]:
    """Return materialized DataFrames with one ``parcel`` per :class:`Shard`, and the token count."""
    stored_df, text_metrics = scratch.store_observed(
        texts_df, text=F.sum(octet_length("text"))
    )
    text_bytes = text_metrics["text"] or 0
    texts_df = coalesce_partitions(stored_df, text_bytes / TEXT_BYTES_PER_TASK)
    partial_counts_df = map_slices(
        texts_df, partial(_count_shard_keys, order), "token bigint, load bigint"
    )
    key_counts_df, key_metrics = scratch.store_observed(
        partial_counts_df.groupBy("token").agg(F.sum("load").alias("load")),
        total=F.sum("load"),
    )
    num_tokens = key_metrics["total"] or 0
    passes = plan_passes(
        max(MIN_SHARDS, math.ceil(num_tokens / TOKENS_PER_SHARD)), text_bytes
    )
    num_shards = passes[0].shards
    # Give each key one shard per half shard of load, so there are at most 2 * num_shards hot keys.
    num_salts = ceil(col("load") * 2 * num_shards / max(num_tokens, 1)).alias("spread")
    hot_keys = key_counts_df.select("token", num_salts).where("spread > 1").toArrow()
    scratch.release(key_counts_df)

    def merge_shard_counts(parcels: pa.Table) -> pa.Table:
        return _merge_counts(hot_keys["token"].to_numpy(), parcels)

    def append_shard_totals(shard: pa.Table, totals_table: pa.Table) -> pa.Table:
        return _append_totals(order, shard, totals_table)

    pass_dfs = []
    for shard_pass in passes:
        payloads_df = map_slices(
            texts_df,
            partial(_partition_counts, order, hot_keys, shard_pass),
            PAYLOAD_SCHEMA,
        )
        pass_dfs.append(
            scratch.store(
                group_by_task(payloads_df, shard_pass.width).applyInArrow(
                    merge_shard_counts, PAYLOAD_SCHEMA
                )
            )
        )
    scratch.release(stored_df)

    partial_sums_df = union_by_name(*pass_dfs).mapInArrow(
        partial(_emit_partial_sums, order, num_shards), PAYLOAD_SCHEMA
    )
    totals_df = scratch.store(
        group_by_task(partial_sums_df, num_shards).applyInArrow(
            _reduce_partial_sums, PAYLOAD_SCHEMA
        )
    )
    result_dfs = []
    for shard_pass, pass_df in zip(passes, pass_dfs):
        pass_totals_df = totals_df.where(
            col("task").between(
                shard_pass.first, shard_pass.first + shard_pass.width - 1
            )
        )
        cogrouped = group_by_task(pass_df, shard_pass.width).cogroup(
            group_by_task(pass_totals_df, shard_pass.width)
        )
        result_dfs.append(
            scratch.store(cogrouped.applyInArrow(append_shard_totals, "parcel binary"))
        )
        scratch.release(pass_df)
    scratch.release(totals_df)
    return result_dfs, num_tokens


def _compute_shard_keys(groups: np.ndarray, *token_ids: np.ndarray) -> np.ndarray:
    """Hash each n-gram's group and second-to-last token (or only token) into its shard key."""
    return hash_with_prefix(hash_empty_contexts(groups), token_ids[:2][-1])


def _count_shard_keys(order: int, slices: Batches) -> Batches:
    """Count the n-grams per shard key."""
    ngrams = (
        extract_ngram_columns(batch["text"], batch["group"].to_numpy(), min(order, 2))
        for batch in slices
    )
    for (shard_keys,) in coalesce_chunks(
        [_compute_shard_keys(*columns)] for columns in ngrams
    ):
        yield pa.record_batch(
            list(np.unique(shard_keys, return_counts=True)), ["token", "load"]
        )


def _partition_counts(
    order: int, busy: pa.Table, served: ShardPass, slices: Batches
) -> Batches:
    """Pre-aggregate n-gram counts for the shards in this pass and emit per-shard payloads."""
    get_hot_key_indices = pd.Index(busy["token"].to_numpy()).get_indexer
    num_salts = np.append(busy["spread"].to_numpy(), 1)

    def assign_shards(batch: pa.RecordBatch) -> Columns:
        groups, *token_ids = extract_ngram_columns(
            batch["text"], batch["group"].to_numpy(), order
        )
        shard_keys = _compute_shard_keys(groups, *token_ids)
        salts = hash_to_shard(token_ids[0], num_salts[get_hot_key_indices(shard_keys)])
        shard_ids = (hash_to_shard(shard_keys, served.shards) + salts) % served.shards
        pass_rows = np.flatnonzero(
            (shard_ids >= served.first) & (shard_ids < served.first + served.width)
        )
        return [column[pass_rows] for column in (shard_ids, groups, *token_ids)]

    for shard_ids, *columns in coalesce_chunks(map(assign_shards, slices)):
        sort_idx = argsort_hashes(shard_ids << 32)
        payloads = {}
        for shard_id, shard_slice in get_shard_slices(shard_ids[sort_idx]).items():
            rows = sort_idx[shard_slice]
            payloads[shard_id] = compress_columns(
                *_build_count_tree(None, *(column[rows] for column in columns))
            )
        yield to_payload_batch(payloads)


def _merge_counts(busy: np.ndarray, parcels: pa.Table) -> pa.Table:
    """Merge the partial counts for one shard."""
    counts = _build_count_tree(
        *joined(_flatten_count_tree(*columns) for columns in unwrapped(parcels))
    )
    return pa.table(
        to_payload_batch({parcels["task"][0].as_py(): compress_columns(busy, *counts)})
    )


def _build_count_tree(
    raw_counts: np.ndarray | None, groups: np.ndarray, *token_ids: np.ndarray
) -> Columns:
    """Aggregate n-gram counts into a tree, encoding each n-gram as a first token and a suffix."""
    indices, groups = pd.factorize(groups)
    codes, vocabulary = pd.factorize(
        np.concatenate(token_ids), size_hint=len(indices) // 4
    )
    # Frequent tokens get small codes, which compress well.
    sort_idx = np.argsort(-np.bincount(codes), stable=True)
    vocabulary = vocabulary[sort_idx]
    ranks = np.empty_like(sort_idx)
    levels = []
    ranks[sort_idx] = np.arange(len(sort_idx))
    for column in np.split(codes, len(token_ids)):
        ngrams, indices = np.unique(
            indices * len(vocabulary) + ranks[column], return_inverse=True
        )
        suffix_idx, first_codes = np.divmod(ngrams, len(vocabulary))
        levels += [first_codes, np.diff(suffix_idx, prepend=0)]
    return [_sum_by_index(indices, raw_counts), groups, vocabulary, *levels]


def _decode_levels(
    vocabulary: np.ndarray, levels: Columns
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Decode the first tokens and suffix indices of each order's n-grams."""
    return [
        (vocabulary[codes], deltas.cumsum())
        for codes, deltas in zip(levels[::2], levels[1::2])
    ]


def _flatten_count_tree(
    raw_counts: np.ndarray,
    groups: np.ndarray,
    vocabulary: np.ndarray,
    *levels: np.ndarray,
) -> Columns:
    """Expand a count tree into flat count, group and token id columns."""
    indices, token_ids = slice(None), []
    for first_tokens, suffix_idx in reversed(_decode_levels(vocabulary, levels)):
        token_ids.append(first_tokens[indices])
        indices = suffix_idx[indices]
    return [raw_counts, groups[indices], *reversed(token_ids)]


def _sum_by_index(indices: np.ndarray, values: np.ndarray | None) -> np.ndarray:
    return np.bincount(indices, values).astype(np.int64)


def _aggregate_contexts(ngrams: NGrams, rows: np.ndarray | slice) -> Contexts:
    """Aggregate the selected n-gram ``rows`` by context."""
    context_idx, context_hashes = pd.factorize(ngrams.context[rows])
    size = len(context_hashes)
    raw_counts = ngrams.seen[rows]
    counts = ngrams.count[rows]
    counts_of_counts = np.bincount(
        (np.minimum(counts, 3) - 1) * size + context_idx, minlength=3 * size
    )
    sums = np.vstack(
        [
            _sum_by_index(context_idx, raw_counts),
            _sum_by_index(context_idx, counts),
            counts_of_counts.reshape(3, size),
        ]
    )
    return Contexts(context_idx, context_hashes, sums, np.ones(size, bool))


def _emit_partial_sums(order: int, shards: int, batches: Batches) -> Batches:
    """Hash-partition each shard's partial sums by key into payloads for the reduce tasks."""
    for batch in batches:
        for shard_id, columns in zip(batch["task"].to_pylist(), unwrapped(batch)):
            keys, sums = Shard(columns, order).partial_sums()
            sort_idx, payloads = argsort_hashes(keys), {}
            for task_id, task_slice in get_shard_slices(
                hash_to_shard(keys[sort_idx], shards)
            ).items():
                rows = sort_idx[task_slice]
                payloads[task_id] = compress_columns(
                    [shard_id], np.diff(keys[rows], prepend=0), *sums[:, rows]
                )
            yield to_payload_batch(payloads)


def _reduce_partial_sums(parcels: pa.Table) -> pa.Table:
    """Reduce partial sums by key and return totals and ownership flags to each source shard."""
    payloads = sorted(unwrapped(parcels), key=lambda columns: columns[0][0])
    shard_ids, sizes, keys, *sums = joined(
        (shard_id, [len(deltas)], deltas.cumsum(), *sums)
        for shard_id, deltas, *sums in payloads
    )
    key_idx, _ = pd.factorize(keys)
    totals = np.stack(
        [
            ~pd.Index(keys).duplicated(),
            *(_sum_by_index(key_idx, row)[key_idx] for row in sums),
        ]
    )
    task_id = [parcels["task"][0].as_py()]
    shard_totals = zip(
        shard_ids.tolist(), np.split(totals, np.cumsum(sizes)[:-1], axis=1)
    )
    return pa.table(
        to_payload_batch(
            {
                shard_id: compress_columns(task_id, *chunk)
                for shard_id, chunk in shard_totals
            }
        )
    )


def _append_totals(order: int, shard: pa.Table, totals_table: pa.Table) -> pa.Table:
    """Append the global totals to a shard's counts, in the same order as its partial sums."""
    (columns,) = unwrapped(shard)
    keys, _ = Shard(columns, order).partial_sums()
    _, *totals = joined(
        sorted(unwrapped(totals_table), key=lambda payload: payload[0][0])
    )
    ranks = np.empty_like(keys)
    ranks[argsort_hashes(keys)] = np.arange(len(keys))
    return pa.table(
        {"parcel": [compress_columns(*columns, *(column[ranks] for column in totals))]}
    )
