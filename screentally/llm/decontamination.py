"""Detect benchmark items in documents to keep evaluation data from leaking into training data.

A window roughly the size of each item slides over every text, one word at a time. Windows whose
SimHash is close to one of the item's become candidates, which are then verified by exact weighted
shingle overlap.

Window sizes form a roughly geometric series, each at least four fifths of the next. An item is
indexed at the largest size that fits it, so an exact copy always yields an identical fingerprint.
So does a copy with truncated ends or one changed word, because the item's first, middle and last
halves are indexed too. Other near duplicates rely on the Hamming radius. Fingerprints are computed
over word bigrams, which are less sensitive to edits than shingles.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    log1p,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from screentally.llm.arrays import RaggedArray
from screentally.llm.rows import (
    KEY_TYPE,
    Batches,
    broadcast_if_small,
    map_slices,
    pack_rows,
    row_key,
    text_of,
    unpack_rows,
)
from screentally.llm.simhash import HammingIndex, WindowHasher
from screentally.llm.words import hash_normalized_words, shingles
from screentally.operators.frames import union_by_name
from screentally.operators.joins import splittable_join
from screentally.workspace import Scratch, materialize

# Fingerprint windows in small batches and look them up in large ones, so that the running counts
# and the index tables each stay in the CPU cache during their phase.
_WINDOW_BATCH_SIZE = 1 << 12
_LOOKUP_BATCH_SIZE = 1 << 17
# Adjacent windows of a long item have nearly identical fingerprints, so index them with a stride.
_INDEXED_PER_WINDOW = 64
# Windows with fewer bigrams than this are too common in a corpus to be selective.
_MIN_HALF_WINDOW = 3


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for matching a passage to a benchmark item.

    A passage matches if it contains at least ``threshold`` of the item's total shingle weight,
    with ``shingle_words`` words per shingle. Shingles are IDF-weighted across items, so shared
    templates contribute little. Candidates are 64-bit fingerprints within Hamming distance
    ``radius``. Items are broadcast in blocks of about ``block_words`` words, and the documents are
    scanned once per block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    block_words: int = 200_000


def with_contamination(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Add a ``contaminated`` flag by matching against ``items`` (``item_id``, ``text``).

    ``item_ids`` lists the matched items, and ``similarity`` is the highest score, or 0 if none
    match. Case, punctuation and whitespace are ignored. Items whose text is null or shorter than a
    shingle never match. Items with a null id can match but are omitted from ``item_ids``.
    """
    joined_df = pack_rows(documents, row_key()).join(
        _find_contamination(documents, items, rule), "key", "left"
    )
    return unpack_rows(
        joined_df,
        contaminated=col("similarity").isNotNull(),
        item_ids=coalesce("item_ids", array()),
        similarity=coalesce("similarity", lit(0.0)),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop documents that :func:`with_contamination` would flag, leaving the rest unchanged."""
    contaminated_df = _find_contamination(documents, items, rule)
    return unpack_rows(
        pack_rows(documents, row_key()).join(contaminated_df, "key", "left_anti")
    )


def window_size(num_bigrams: int) -> int:
    """Return the largest window size that fits ``num_bigrams``; odd, to avoid SimHash ties."""
    size = 1
    while (next_size := max(size + 2, (size * 5 // 4 - 1) | 1)) <= num_bigrams:
        size = next_size
    return size


def iter_indexed_windows(num_bigrams: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the window sizes and start offsets to index for an item of ``num_bigrams`` bigrams."""
    full_size = window_size(num_bigrams)
    half_size = window_size((num_bigrams - 1) // 2)
    yield full_size, np.arange(
        0, num_bigrams - full_size + 1, full_size // _INDEXED_PER_WINDOW + 1
    )
    if half_size >= _MIN_HALF_WINDOW:
        yield half_size, np.array(
            [0, (num_bigrams - half_size) // 2, num_bigrams - half_size]
        )


def _find_contamination(
    documents: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the ``item_ids`` and highest ``similarity`` for each contaminated document key."""
    spark = documents.sparkSession
    texts_df = documents.select(row_key(), text_of().alias("text"))
    with Scratch(spark) as scratch:
        weighted_df, metrics = scratch.store_observed(
            _build_weighted_items(items, rule, scratch), words=F.sum(F.size("pairs"))
        )
        num_blocks = max(math.ceil((metrics["words"] or 0) / rule.block_words), 1)
        block_col = pmod(xxhash64("item"), lit(num_blocks))
        match_dfs = []
        for block_id in range(num_blocks):
            broadcast_items = spark.sparkContext.broadcast(
                weighted_df.where(block_col == block_id).toArrow()
            )
            match_fn = partial(_match_items, broadcast_items, rule)
            schema = f"key {KEY_TYPE}, item_id bigint, similarity double"
            match_dfs.append(scratch.store(map_slices(texts_df, match_fn, schema)))
            broadcast_items.unpersist()
        contaminated_df = (
            union_by_name(*match_dfs)
            .groupBy("key")
            .agg(
                sort_array(collect_set("item_id")).alias("item_ids"),
                F.max("similarity").alias("similarity"),
            )
        )
        return broadcast_if_small(materialize(contaminated_df))


def _build_weighted_items(
    items: DataFrame, rule: ContaminationRule, scratch: Scratch
) -> DataFrame:
    """Compute the bigrams (``pairs``) and IDF-weighted ``shingles`` of each distinct ``item``."""

    def hash_ngrams(slices: Batches) -> Batches:
        for batch in slices:
            words = hash_normalized_words(batch["text"])
            columns = {"item": batch["item"]}
            for name, size in (("pairs", 2), ("shingles", rule.shingle_words)):
                hashes, offsets = shingles(words, size)
                columns[name] = RaggedArray(hashes.view(np.int64), offsets).as_lists()
            yield pa.record_batch(columns).filter(words.lengths >= rule.shingle_words)

    item_key = struct(
        col("item_id").cast("bigint").alias("id"), xxhash64("text").alias("digest")
    )
    texts_df = items.select(item_key.alias("item"), text_of().alias("text")).distinct()
    schema = "item struct<id: bigint, digest: bigint>, pairs array<bigint>, shingles array<bigint>"
    hashed_df, num_items = scratch.store_counted(
        map_slices(texts_df, hash_ngrams, schema)
    )
    shingles_df = hashed_df.select(
        "item", explode(array_distinct("shingles")).alias("hash")
    )
    weights_df = shingles_df.groupBy("hash").agg(
        log1p(num_items / count("item")).alias("weight")
    )
    return (
        splittable_join(shingles_df, weights_df, ["hash"])
        .groupBy("item")
        .agg(sort_array(collect_list(struct("hash", "weight"))).alias("shingles"))
        .join(hashed_df.select("item", "pairs"), "item")
    )


def _match_items(items: Broadcast, rule: ContaminationRule, slices: Batches) -> Batches:
    if not items.value.num_rows:
        return
    index = _ItemIndex(items.value, rule)
    for batch in slices:
        if matches := index.matches(hash_normalized_words(batch["text"])):
            rows, item_indices = map(list, zip(*matches))
            columns = (
                batch["key"].take(rows),
                index.ids.take(item_indices),
                pa.array(matches.values()),
            )
            yield pa.record_batch(list(columns), ["key", "item_id", "similarity"])


class _ItemIndex:
    """An index of window fingerprints for a block of benchmark items, grouped by window size."""

    def __init__(self, items: pa.Table, rule: ContaminationRule) -> None:
        self.rule = rule
        self.ids = items["item"].combine_chunks().field("id")
        self.pairs = [row.values.to_numpy().view(np.uint64) for row in items["pairs"]]
        self.shingles = [
            row.values.field("hash").to_numpy() for row in items["shingles"]
        ]
        self.weights = [
            row.values.field("weight").to_numpy() for row in items["shingles"]
        ]

        windows_by_size = defaultdict(list)
        for item_idx, bigrams in enumerate(self.pairs):
            for size, offsets in iter_indexed_windows(len(bigrams)):
                fingerprints = WindowHasher(bigrams, size).fingerprints(size)[offsets]
                windows_by_size[size].append(
                    (fingerprints, np.full(len(fingerprints), item_idx), offsets)
                )
        self.rungs = {}
        for size, windows in windows_by_size.items():
            fingerprints, item_indices, offsets = map(np.concatenate, zip(*windows))
            self.rungs[size] = (
                HammingIndex(fingerprints, rule.radius),
                item_indices,
                offsets,
            )

    def matches(self, words: RaggedArray) -> dict[tuple[int, int], float]:
        """Return the highest similarity for each (text, item) pair that meets the threshold."""
        hashes, offsets = shingles(words, self.rule.shingle_words)
        best_scores = {}
        # Check the closest candidates first, so an exact match skips the remaining alignments.
        candidates = sorted(self._candidates(shingles(words, 2)))
        for row, item_idx, start in dict.fromkeys(
            candidate[1:] for candidate in candidates
        ):
            if best_scores.get((row, item_idx)) != 1:
                text_shingles = hashes[offsets[row] : offsets[row + 1]].view(np.int64)
                similarity = self._similarity(text_shingles, item_idx, start)
                if similarity >= best_scores.get((row, item_idx), self.rule.threshold):
                    best_scores[row, item_idx] = similarity
        return best_scores

    def _candidates(self, bigrams: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (Hamming distance, text index, item index, aligned item start) per candidate."""
        for size, min_remaining, fingerprints, starts in self._windows(bigrams):
            index, item_indices, offsets = self.rungs[size]
            hits, entries = index.search(fingerprints)
            rows = np.searchsorted(bigrams.offsets, starts[hits], side="right") - 1
            positions = starts[hits] - bigrams.offsets[rows]
            in_bounds = positions + min_remaining <= bigrams.lengths[rows]
            distances = np.bitwise_count(
                fingerprints[hits] ^ index.fingerprints[entries]
            )
            columns = (
                distances,
                rows,
                item_indices[entries],
                positions - offsets[entries],
            )
            yield from zip(*(column[in_bounds].tolist() for column in columns))

    def _windows(
        self, bigrams: RaggedArray
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (window size, minimum remaining bigrams, fingerprints, start offsets) in batches.

        A text shorter than the window size is treated as a single window.
        """
        max_size = max(self.rungs)
        step = max(_WINDOW_BATCH_SIZE, max_size)
        lookup_size = math.ceil(_LOOKUP_BATCH_SIZE / step) * step
        for batch_start in range(0, len(bigrams.values), lookup_size):
            starts = np.arange(
                batch_start, min(batch_start + lookup_size, len(bigrams.values))
            )
            fingerprints_by_size = defaultdict(list)
            for offset in starts[::step].tolist():
                hasher = WindowHasher(
                    bigrams.values[offset : offset + step + max_size], max_size
                )
                for size in self.rungs:
                    fingerprints_by_size[size].append(hasher.fingerprints(size)[:step])
            for size, chunks in fingerprints_by_size.items():
                yield size, size, np.concatenate(chunks), starts

        short_rows = np.flatnonzero(bigrams.lengths < max_size)
        starts = bigrams.offsets[short_rows]
        lengths = bigrams.lengths[short_rows]
        text_fingerprints = np.zeros(len(short_rows), np.uint64)
        for i, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
            (text_fingerprints[i],) = WindowHasher(
                bigrams.values[start:][:length], length
            ).fingerprints(length)
        for size in self.rungs:
            yield size, 0, text_fingerprints[lengths < size], starts[lengths < size]

    def _similarity(
        self, text_shingles: np.ndarray, item_idx: int, start: int
    ) -> float:
        """Return the item's weighted shingle containment in the item-sized window at ``start``."""
        end = start + len(self.pairs[item_idx]) + 2 - self.rule.shingle_words
        window = text_shingles[max(start, 0) : max(end, 0)]
        item_shingles = self.shingles[item_idx]
        positions = np.minimum(
            np.searchsorted(item_shingles, window), len(item_shingles) - 1
        )
        is_matched = np.zeros(len(item_shingles), bool)
        is_matched[positions[item_shingles[positions] == window]] = True
        # Round because floating-point error can put four of five equal weights just below 0.8.
        return round(
            float(
                self.weights[item_idx][is_matched].sum() / self.weights[item_idx].sum()
            ),
            12,
        )
