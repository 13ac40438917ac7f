"""Compute sliding-window SimHash fingerprints and search them by Hamming distance."""

from __future__ import annotations

import numpy as np

from screentally.llm.arrays import lengths_to_offsets, concat_ranges

BITS = 64
_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << BITS // _BLOCKS, dtype=np.uint16)


class WindowHasher:
    """Computes SimHash fingerprints over sliding windows of 64-bit feature hashes.

    Per-bit prefix sums make the cost per window independent of its size. Counters use the smallest
    dtype that fits ``max_window_size`` and are packed several to a machine word. Overflow into an
    adjacent counter cancels out when two prefix sums are subtracted.
    """

    def __init__(self, features: np.ndarray, max_window_size: int) -> None:
        self._count_type = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(features.view(np.uint8)).astype(
            self._count_type, copy=False
        )
        packed_counts = bits.reshape(-1, BITS).view(np.uint64)
        self._running = np.zeros(
            (len(packed_counts) + 1, packed_counts.shape[1]), np.uint64
        )
        np.cumsum(packed_counts, axis=0, out=self._running[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of each window of ``window_size`` features."""
        counts = (
            (self._running[window_size:] - self._running[:-window_size])
            .ravel()
            .view(self._count_type)
        )
        return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within Hamming distance ``radius`` of a query.

    Matching fingerprints differ by at most a quarter of the radius in at least one of their four
    blocks. Each block therefore has a table that indexes a fingerprint under every block value
    within that distance (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
    hashing", 2012).
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = _BLOCK_VALUES[np.bitwise_count(_BLOCK_VALUES) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            neighbors = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbors, minlength=len(_BLOCK_VALUES))
            entries = (np.argsort(neighbors, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        pairs = []
        for block, (has_entries, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hit_indices = np.flatnonzero(has_entries.take(block))
            buckets = block[hit_indices].astype(np.intp)
            counts = offsets[1:][buckets] - offsets[buckets]
            query_indices = np.repeat(hit_indices, counts)
            candidate_indices = entries[concat_ranges(offsets[buckets], counts)]
            distances = np.bitwise_count(
                queries[query_indices] ^ self.fingerprints.take(candidate_indices)
            )
            matches = np.flatnonzero(distances <= self.radius)
            pairs.append(
                query_indices[matches] * len(self.fingerprints)
                + candidate_indices[matches]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.fingerprints))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
