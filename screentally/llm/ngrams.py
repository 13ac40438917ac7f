"""Extract n-grams over all tokens of a text and hash each n-gram to a single integer.

A token's id is a 64-bit hash of its bytes, so no task has to hold a vocabulary. An n-gram's hash
combines its group, such as a language, with its token ids in reverse order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from screentally.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
)
from screentally.llm.words import tokens

# Ids of the start-of-text and end-of-text tokens.
START, END = 1, 2


def token_ids(texts: pa.Array) -> RaggedArray:
    """Return the token ids of each text.

    A token that repeats the previous token gets an alternate id. Otherwise, backoff would make the
    repetition as likely as the word itself, even if no reference text repeats that word.
    """
    hashes, offsets = tokens(texts).hashes
    repeat_indices = np.setdiff1d(
        np.flatnonzero(hashes[1:] == hashes[:-1]) + 1, offsets
    )
    hashes[repeat_indices] = mix64(hashes[repeat_indices])
    return RaggedArray(hashes.view(np.int64), offsets)


def extract_ngram_columns(
    texts: pa.Array, groups: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the group and reversed ids of the n-gram ending at each token, including ``END``."""
    padded = _add_boundary_tokens(texts)
    columns = [np.repeat(groups, padded.lengths - 1)]
    for _ in range(order):
        columns.append(np.delete(padded.values, padded.offsets[:-1]))
        padded = _shift_right(padded)
    return columns


def hash_empty_contexts(groups: np.ndarray) -> np.ndarray:
    """Return the hash of the empty n-gram for each group."""
    return mix64(groups.view(np.uint64) + GOLDEN_RATIO_64).view(np.int64)


def hash_with_prefix(ngram_hashes: np.ndarray, prefix_ids: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram with one token prepended."""
    hashes = ngram_hashes.view(np.uint64) >> 32
    hashes ^= ngram_hashes.view(np.uint64)
    hashes *= GOLDEN_RATIO_64
    hashes += prefix_ids.view(np.uint64)
    return hashes.view(np.int64)


def hash_ngrams(texts: pa.Array, groups: np.ndarray, order: int) -> list[RaggedArray]:
    """For each order, hash the n-grams ending at every token, including ``START`` and ``END``.

    Texts are left-padded with start tokens.
    """
    padded = _add_boundary_tokens(texts)
    hashes_by_order = [
        hash_with_prefix(
            np.repeat(hash_empty_contexts(groups), padded.lengths), padded.values
        )
    ]
    for _ in range(order - 1):
        padded = _shift_right(padded)
        hashes_by_order.append(hash_with_prefix(hashes_by_order[-1], padded.values))
    return [RaggedArray(hashes, padded.offsets) for hashes in hashes_by_order]


def _add_boundary_tokens(texts: pa.Array) -> RaggedArray:
    ids = token_ids(texts)
    positions = np.repeat(ids.offsets, 2)[1:-1]
    boundary_ids = np.tile([START, END], len(texts))
    return RaggedArray(
        np.insert(ids.values, positions, boundary_ids),
        lengths_to_offsets(ids.lengths + 2),
    )


def _shift_right(rows: RaggedArray) -> RaggedArray:
    """Shift each row right by one position, repeating its first value."""
    values = np.roll(rows.values, 1)
    row_starts = rows.offsets[:-1]
    values[row_starts] = rows.values[row_starts]
    return RaggedArray(values, rows.offsets)
