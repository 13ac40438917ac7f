"""Blockwise suffix sorting with a difference cover.

Suffixes are sorted one bucket at a time, so the full suffix array is never held in memory. Each
bucket is sorted by a short prefix. Ties take one lookup, however long the common prefix is: some
shift smaller than the prefix length maps both suffixes to positions in a pre-ranked sample
(Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from screentally.llm.arrays import sliding_uint64_view, find_run_offsets

PERIOD = 64
# A minimum difference cover: every integer is the difference of two elements, modulo the period.
COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])
BUCKET_SUFFIXES = 1 << 14


def _build_shift_table() -> np.ndarray:
    """For each pair of remainders, compute the smallest shift that maps both into the cover."""
    offsets = np.arange(PERIOD)
    in_cover = np.isin((offsets[:, None] + offsets) % PERIOD, COVER)
    return np.argmax(in_cover[:, None] & in_cover[None, :], axis=2)


_SHIFTS = _build_shift_table()
_COVER_INDICES = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts suffixes of the zero-padded ``data`` by at least their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._data = np.concatenate([data, np.zeros(3 * PERIOD + depth, np.uint8)])
        self._heads = sliding_uint64_view(self._data, ">")
        self._ranks = self._rank_sample(len(data) // PERIOD + 2)

    def buckets(
        self, suffixes: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given start positions, in buckets of about ``size``."""
        for bucket, tie_offsets in self._by_prefix(suffixes, size):
            self._settle(bucket, tie_offsets)
            yield bucket

    def repeated(self, suffixes: np.ndarray, size: int = BUCKET_SUFFIXES) -> np.ndarray:
        """Flag each suffix that shares its first ``depth`` bytes with another in ``suffixes``."""
        is_repeated = np.zeros(len(self._data), bool)
        prev_suffix = suffixes[:0]
        for bucket in self.buckets(suffixes, size):
            positions = np.concatenate([prev_suffix, bucket])
            prefixes = self._strings(self._depth)[positions]
            matches = np.flatnonzero(prefixes[1:] == prefixes[:-1])
            is_repeated[positions[matches]] = is_repeated[positions[matches + 1]] = True
            prev_suffix = bucket[-1:]
        return is_repeated[suffixes]

    def _strings(self, size: int) -> np.ndarray:
        """Return a sliding-window view of the data as strings of ``size`` bytes."""
        return np.ndarray(
            len(self._data) - size + 1, f"S{size}", self._data, strides=(1,)
        )

    def _by_prefix(
        self, suffixes: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each bucket sorted by ``PERIOD``-byte prefix, with the offsets of its tied runs."""
        keys = self._heads[suffixes].astype(np.uint64)
        stride = max(size // 32, 1)
        splitters = np.unique(np.sort(keys[::stride])[:: max(size // stride, 1)])
        bucket_ids = np.searchsorted(splitters, keys).astype(
            np.min_scalar_type(len(splitters))
        )
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)).tolist():
            bucket = suffixes[np.flatnonzero(bucket_ids == bucket_id)]
            prefixes = self._strings(PERIOD)[bucket]
            sort_idx = np.argsort(prefixes)
            yield bucket[sort_idx], find_run_offsets(prefixes[sort_idx])

    def _rank_sample(self, num_periods: int) -> np.ndarray:
        """Rank the suffixes that start at cover positions, using prefix doubling."""
        sample = (np.arange(num_periods)[:, None] * PERIOD + COVER).ravel()
        ranks = np.zeros(len(sample), np.int64)
        num_ranks = 0
        for bucket, tie_offsets in self._by_prefix(sample, BUCKET_SUFFIXES):
            local_ranks = np.repeat(
                np.arange(1, len(tie_offsets)), np.diff(tie_offsets)
            )
            ranks[_to_sample_indices(bucket)] = num_ranks + local_ranks
            num_ranks += len(tie_offsets) - 1
        prefix_len = PERIOD
        while prefix_len < self._depth and num_ranks < len(sample):
            step = prefix_len // PERIOD * len(COVER)
            next_ranks = np.pad(ranks, (0, step))[step:]
            distinct, inverse = np.unique(
                ranks * (num_ranks + 1) + next_ranks, return_inverse=True
            )
            ranks = inverse + 1
            num_ranks = len(distinct)
            prefix_len = 2 * prefix_len
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``PERIOD`` bytes, returning -1, 0 or 1."""
        shifts = _SHIFTS[left % PERIOD, right % PERIOD]
        left_ranks, right_ranks = (
            self._ranks[_to_sample_indices(side + shifts)] for side in (left, right)
        )
        return np.sign(left_ranks - right_ranks)

    def _settle(self, bucket: np.ndarray, tie_offsets: np.ndarray) -> None:
        """Sort all tied runs in place with a vectorized three-way quicksort."""
        sizes = np.diff(tie_offsets)
        indices = np.arange(len(bucket))
        is_unsorted = sizes > 1
        while is_unsorted.any():
            indices = indices[np.repeat(is_unsorted, sizes)]
            sizes = sizes[is_unsorted]
            suffixes = bucket[indices]
            pivots = suffixes[np.cumsum(sizes) - sizes // 2 - 1]
            signs = self._compare(suffixes, np.repeat(pivots, sizes))
            partition_ids = 3 * np.repeat(np.arange(len(sizes)), sizes) + signs
            sort_idx = np.argsort(partition_ids, kind="stable")
            bucket[indices] = suffixes[sort_idx]
            run_offsets = find_run_offsets(partition_ids[sort_idx])
            sizes = np.diff(run_offsets)
            is_unsorted = (sizes > 1) & (signs[sort_idx[run_offsets[:-1]]] != 0)


def _to_sample_indices(positions: np.ndarray) -> np.ndarray:
    periods, remainders = np.divmod(positions, PERIOD)
    return periods * len(COVER) + _COVER_INDICES[remainders]
