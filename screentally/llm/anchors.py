"""Group sliding text windows by minimizer, so identical windows always share a group.

A window's *anchor* is its minimizer: the lowest hash among its fixed-size substrings (Roberts
et al., "Reducing storage requirements for biological sequence comparison", 2004). It depends only
on the window's content. Adjacent windows usually share it, so they can be shuffled as one run.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from screentally.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64_view,
    find_run_offsets,
)

_WINDOW_BATCH_SIZE = 1 << 15
_MAX_MERGE_LENGTH = 1024
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor; ``hits`` counts its occurrences per run."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    hits: np.ndarray


def find_anchor_runs(
    texts: RaggedArray, window_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    """Group each text's windows of ``window_bytes`` bytes into runs by anchor.

    Identical windows select their anchor at the same relative offset, and therefore at different
    absolute positions. If an anchor has one hit across all texts, its run's windows are unique.
    """
    change_points, hashes = _find_anchor_changes(
        texts.values, window_bytes, anchor_bytes
    )
    text_starts = texts.offsets[:-1]
    ends = np.maximum(texts.offsets[1:] - window_bytes + 1, text_starts)
    bounds = np.sort(np.concatenate([change_points, text_starts, ends]))
    rows = np.searchsorted(text_starts, bounds[:-1], side="right") - 1
    valid_indices = np.flatnonzero(
        (bounds[:-1] < bounds[1:]) & (bounds[:-1] < ends[rows])
    )
    rows = rows[valid_indices]
    starts = bounds[valid_indices]
    stops = bounds[valid_indices + 1]
    anchors = hashes[np.searchsorted(change_points, starts, side="right") - 1]

    # Periodic text repeats the same anchor every few bytes, so merge those runs.
    starts = starts - text_starts[rows]
    stops = stops - text_starts[rows]
    run_offsets = find_run_offsets(rows, anchors, starts // _MAX_MERGE_LENGTH)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    counts = stops[last] - starts[first]
    return AnchorRuns(
        rows[first],
        starts[first],
        counts,
        anchors[first].view(np.int64),
        np.diff(run_offsets),
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor hashes."""
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    num_candidates = window_bytes - anchor_bytes + 1
    previous_position = -1
    for batch_start in range(0, len(data) - window_bytes + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_substrings(
            data[batch_start:][: _WINDOW_BATCH_SIZE + window_bytes - 1], anchor_bytes
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, num_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = find_run_offsets(minima)[:-1]
        positions = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
        is_new = positions + batch_start != previous_position
        change_points.append(run_starts[is_new] + batch_start)
        anchors.append(hashes[positions[is_new]])
        previous_position = positions[-1] + batch_start
    return np.concatenate(change_points), np.concatenate(anchors)


def _hash_substrings(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes by repeatedly doubling the hashed width."""
    width = min(size, 8)
    hashes = (
        sliding_uint64_view(data)[: len(data) - width + 1] << 64 - 8 * width
    ) + GOLDEN_RATIO_64
    while step := min(width, size - width):
        mixed = hashes[:-step] * GOLDEN_RATIO_64
        mixed ^= mixed >> 32
        mixed += hashes[step:]
        hashes, width = mixed, width + step
    return hashes * GOLDEN_RATIO_64
