"""Executor-side MinHash LSH forest operations: compute signatures and verify candidate pairs.

A text's signature is split into one *path* per tree, packed into an integer with its first symbol
in the high bits. Each tree is a prefix trie stored as sorted leaves, so a node is a contiguous
range of leaves (Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search",
2005).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from screentally.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from screentally.llm.rows import Batches
from screentally.llm.words import hash_normalized_words, shingles

_PAIR_BATCH_SIZE = 1 << 20
_WORD_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and search parameters for the LSH forest.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. The search starts with full paths of ``depth`` symbols in each of the
    ``trees``, and shortens the prefix until the estimated recall reaches ``target_recall``.
    Nodes are compared in blocks of up to about ``block_texts`` texts and ``block_bytes`` bytes.
    In a node with more than ``crowd`` leaves, each leaf is first compared with a single pivot leaf.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.999995
    trees: int = 32
    depth: int = 7
    block_texts: int = 4096
    block_bytes: int = 4 << 20
    crowd: int = 1024

    def recall(self, similarity: float | np.ndarray, length: int) -> float | np.ndarray:
        """Return the probability that two texts share a ``length``-symbol prefix in any tree."""
        return 1 - (1 - similarity**length) ** self.trees

    def lengths(self) -> range:
        """Return descending prefix lengths, until recall at ``threshold`` meets the target."""
        all_lengths = range(self.depth, 0, -1)
        sufficient_lengths = (
            n
            for n in all_lengths
            if self.recall(self.threshold, n) >= self.target_recall
        )
        return range(self.depth, next(sufficient_lengths, 1) - 1, -1)

    def cut(self, length: int) -> int:
        """Return the right shift, in bits, that truncates a path to ``length`` symbols."""
        return (self.depth - length) * (63 // self.depth)

    def paths(self, hashes: RaggedArray) -> np.ndarray:
        """Compute each text's path in each tree from its shingle hashes."""
        seeds = mix64(
            np.arange(1, self.depth * self.trees + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        values = hashes.values.astype(np.uint32)
        permuted = np.empty_like(values)
        minhashes = np.empty((len(seeds), len(hashes.lengths)), np.uint64)
        for row, multiplier in zip(minhashes, seeds.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            row[:] = np.minimum.reduceat(permuted, hashes.offsets[:-1])
        symbols = mix64(minhashes + seeds[:, None]) >> 64 - 63 // self.depth
        levels = symbols.view(np.int64).reshape(self.depth, self.trees, -1)
        return sum(
            level << self.cut(length) for length, level in enumerate(levels, 1)
        ).T


def sign(forest: LSHForestConfig, slices: Batches) -> Batches:
    """Yield each ``key`` with its word digest (``wording``), byte ``size`` and LSH ``paths``."""
    for batch in slices:
        word_hashes = hash_normalized_words(batch["text"])
        paths = forest.paths(shingles(word_hashes, forest.shingle_words))
        digests = [xxhash.xxh3_128_digest(row.tobytes()) for row in word_hashes.rows()]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "wording": pa.array(digests, pa.binary()),
                "size": batch["size"],
                "paths": RaggedArray(
                    paths.ravel(), np.arange(len(paths) + 1) * forest.trees
                ).as_lists(),
            }
        )


def near_pivots(forest: LSHForestConfig, least: float, slices: Batches) -> Batches:
    """Yield ``key`` and ``root`` where ``text`` and ``root_text`` have similarity >= ``least``."""
    for batch in slices:
        pivots = batch["root_text"].dictionary_encode()
        num_rows = len(batch)
        texts = pa.concat_arrays([batch["text"], pivots.dictionary])
        pairs = np.arange(num_rows), num_rows + pivots.indices.to_numpy()
        similarity = _jaccard(texts, *pairs, forest.shingle_words)
        yield batch.select(["key", "root"]).filter(similarity >= least)


def verify_candidate_pairs(
    forest: LSHForestConfig, length: int, leaves: pa.Table
) -> pa.Table:
    """Verify each tile's pairs that first collide at prefix ``length``, and aggregate the links.

    A tile pairs two blocks of one node, ``low`` and ``high``, or one block with itself. Individual
    links are not emitted. Each linked leaf produces one row: its union-find ``root``, its number of
    ``partners`` (including their exact duplicates), and its contribution to the ``links`` found and
    to the estimated total link count at each prefix length (``implied``).
    """
    sort_keys = ["tree", "prefix", "low", "high", "block", "path"]
    (leaves,) = (
        leaves.sort_by([(name, "ascending") for name in sort_keys])
        .combine_chunks()
        .to_batches()
    )
    num_leaves = len(leaves)
    copies = leaves["copies"].to_numpy()
    parents = np.arange(num_leaves)
    neighbor_counts = np.zeros(num_leaves, np.int64)
    link_counts = np.zeros(num_leaves, np.int64)
    estimates = np.zeros((num_leaves, len(forest.lengths())))
    for left, right in _iter_candidate_pairs(forest, length, leaves):
        similarity = _jaccard(leaves["text"], left, right, forest.shingle_words)
        is_link = similarity >= forest.threshold
        left = left[is_link]
        right = right[is_link]
        similarity = similarity[is_link]
        np.add.at(neighbor_counts, left, copies[right])
        np.add.at(neighbor_counts, right, copies[left])
        np.add.at(link_counts, left, 1)
        for column, prefix_length in zip(estimates.T, forest.lengths()):
            np.add.at(column, left, 1 / forest.recall(similarity, prefix_length))
        _union(parents, left, right)
    columns = {
        "key": leaves["key"],
        "root": leaves["key"].take(_find(parents, np.arange(num_leaves))),
        "partners": neighbor_counts,
        "links": link_counts,
        "implied": RaggedArray(
            estimates.ravel(), np.arange(num_leaves + 1) * estimates.shape[1]
        ).as_lists(),
    }
    return pa.table(columns).filter(neighbor_counts > 0)


def _iter_candidate_pairs(
    forest: LSHForestConfig, length: int, leaves: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's candidate pairs as arrays of left and right row indices.

    Pairs that share a longer prefix in any tree, or a prefix of this length in an earlier tree, are
    skipped, so each pair belongs to exactly one tile in the whole search. Pairs within a pivot
    cluster (``family``) are already resolved and are skipped too.
    """
    tree, prefix, low, high, block, cluster = (
        leaves[name].to_numpy()
        for name in ("tree", "prefix", "low", "high", "block", "family")
    )
    paths = leaves["paths"].flatten().to_numpy().reshape(len(leaves), -1).T
    tile_offsets = find_run_offsets(tree, prefix, low, high)
    block_offsets = find_run_offsets(tree, prefix, low, high, block)
    tile_end, block_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (tile_offsets, block_offsets)
    )
    indices = np.arange(len(leaves))
    right_start = np.where(low == high, indices + 1, block_end)
    pair_counts = tile_end - right_start

    for batch_start, batch_end in pairwise(
        find_run_offsets(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)
    ):
        left = np.repeat(
            indices[batch_start:batch_end], pair_counts[batch_start:batch_end]
        )
        right = concat_ranges(
            right_start[batch_start:batch_end], pair_counts[batch_start:batch_end]
        )
        is_cross_cluster = cluster[left] != cluster[right]
        left = left[is_cross_cluster]
        right = right[is_cross_cluster]
        for other_tree, path in enumerate(paths):
            diff_bits = path[left] ^ path[right]
            is_new = (diff_bits >> forest.cut(length) != 0) | (tree[left] <= other_tree)
            if length < forest.depth:
                is_new &= diff_bits >> forest.cut(length + 1) != 0
            left, right = left[is_new], right[is_new]
        for start, stop in pairwise(find_run_offsets(tile_end[left])):
            yield left[start:stop], right[start:stop]


def _jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_size: int
) -> np.ndarray:
    """Compute exact Jaccard similarities, using bitsets of the shingles found in multiple texts."""
    text_indices, inverse = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    hashes = shingles(hash_normalized_words(texts.take(text_indices)), shingle_size)
    order = np.argsort(hashes.values, kind="stable")
    values = hashes.values[order]
    text_ids = hashes.owners()[order]
    distinct = find_run_offsets(values, text_ids)[:-1]
    values = values[distinct]
    text_ids = text_ids[distinct]

    doc_freqs = np.diff(find_run_offsets(values))
    columns = np.repeat(
        np.arange(np.count_nonzero(doc_freqs > 1)), doc_freqs[doc_freqs > 1]
    )
    bitsets = np.zeros((len(text_indices), columns.max(initial=0) // 64 + 1), np.uint64)
    rows = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    masks = np.uint64(1) << (columns & 63).astype(np.uint64)
    np.add.at(bitsets.ravel(), rows * bitsets.shape[1] + (columns >> 6), masks)

    left_ids, right_ids = inverse.reshape(2, -1)
    batch_size = max(_WORD_BATCH_SIZE // bitsets.shape[1], 1)
    batches = (
        slice(start, start + batch_size)
        for start in range(0, len(left_ids), batch_size)
    )
    popcounts = (
        np.bitwise_count(bitsets[left_ids[batch]] & bitsets[right_ids[batch]])
        for batch in batches
    )
    intersection_sizes = np.concatenate(
        [counts.sum(axis=1, dtype=np.int64) for counts in popcounts]
    )
    set_sizes = np.bincount(text_ids)
    return intersection_sizes / (
        set_sizes[left_ids] + set_sizes[right_ids] - intersection_sizes
    )


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find root of each node, applying path compression."""
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
