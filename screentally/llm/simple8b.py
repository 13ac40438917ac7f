"""Simple-8b encoding of unsigned 32-bit ids.

Each 64-bit word has a 4-bit selector that specifies how many ids are packed into its other 60 bits
(Anh and Moffat, "Index compression using 64-bit words", 2010). Ids are encoded in fixed-size blocks
with stored offsets, which allows random access to any range and vectorization across blocks.

To keep a rare large id from increasing the bit width of its neighbours, each block has an *escape
code*: an all-ones value that is a placeholder for the next id in a separate list.

The layout is little-endian: the id count (8 bytes); each block's escape code, word end offset and
escaped-id end offset (8 bytes each); the words; the escaped ids (4 bytes each).
"""

from __future__ import annotations

import numpy as np

BLOCK_SIZE = 2048
# Ids per word and bits per id, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

_LAYOUTS = list(zip(COUNTS.tolist(), WIDTHS.tolist()))
_ESCAPES = (2 ** np.minimum(WIDTHS[2:], 32) - 1).astype(np.uint32)
_MAX_ESCAPED = BLOCK_SIZE // 32


def encode(ids: np.ndarray) -> bytes:
    """Encode ids, padding the last block with zeros."""
    blocks = np.pad(
        ids.astype(np.uint32, copy=False), (0, -len(ids) % BLOCK_SIZE)
    ).reshape(-1, BLOCK_SIZE)
    thresholds = np.partition(blocks, -_MAX_ESCAPED - 1, axis=1)[:, -_MAX_ESCAPED - 1]
    escapes = _ESCAPES[np.searchsorted(_ESCAPES[:-1], thresholds, side="right")]
    is_escaped = blocks >= escapes[:, None]
    codes = np.minimum(blocks, escapes[:, None])

    selectors = _choose_selectors(codes)
    starts = _find_word_starts(selectors)
    words = _pack_words(codes.ravel(), starts, selectors[starts])
    word_ends = np.searchsorted(starts, np.arange(1, len(blocks) + 1) * BLOCK_SIZE)
    block_table = np.column_stack(
        [escapes, word_ends, np.count_nonzero(is_escaped, axis=1).cumsum()]
    )
    parts = (
        block_table.astype("<i8"),
        words.astype("<u8"),
        blocks[is_escaped].astype("<u4"),
    )
    return len(ids).to_bytes(8, "little") + b"".join(part.tobytes() for part in parts)


def decode(
    data: bytes | memoryview, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the ids in the index range ``[start, end)``, decoding only the blocks that contain them."""
    count = int.from_bytes(data[:8], "little")
    end = count if end is None else min(end, count)
    block_table = np.frombuffer(data, "<i8", 3 * -(-count // BLOCK_SIZE), 8).reshape(
        -1, 3
    )
    word_offsets, escape_offsets = (
        np.append(0, block_table[:, column]) for column in (1, 2)
    )
    words = np.frombuffer(data, "<u8", word_offsets[-1], 8 + block_table.nbytes)
    escaped_ids = np.frombuffer(
        data, "<u4", escape_offsets[-1], 8 + block_table.nbytes + words.nbytes
    )

    start_block = min(start, end) // BLOCK_SIZE
    end_block = -(-end // BLOCK_SIZE)
    blocks = _unpack_words(
        words[word_offsets[start_block] : word_offsets[end_block]]
    ).reshape(-1, BLOCK_SIZE)
    is_escaped = blocks == block_table[start_block:end_block, :1].astype(np.uint32)
    blocks[is_escaped] = escaped_ids[
        escape_offsets[start_block] : escape_offsets[end_block]
    ]
    return blocks.ravel()[
        start - start_block * BLOCK_SIZE : end - start_block * BLOCK_SIZE
    ]


def _choose_selectors(codes: np.ndarray) -> np.ndarray:
    """For each position, choose the selector that packs the most ids without crossing a block boundary."""
    selectors = np.full(codes.shape, len(_LAYOUTS) - 1, np.uint8)
    window_max, window_size = codes, 1
    for count, width in reversed(_LAYOUTS[:-1]):
        step, window_size = count - window_size, count
        window_max = np.maximum(window_max[:, :-step], window_max[:, step:])
        fits = window_max < 1 << width
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start index of each packed word, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions = positions[positions & (BLOCK_SIZE - 1) > 0]
    return np.flatnonzero(is_start)


def _pack_words(
    codes: np.ndarray, starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = selectors.astype(np.uint64) << 60
    for selector, (count, width) in enumerate(_LAYOUTS):
        word_indices = np.flatnonzero(selectors == selector)
        if width and len(word_indices):
            positions = starts[word_indices]
            packed = words[word_indices]
            for slot in range(count):
                packed |= codes[slot:][positions].astype(np.uint64) << slot * width
            words[word_indices] = packed
    return words


def _unpack_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    ends = np.cumsum(COUNTS[selectors])
    codes = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
    for selector, (count, width) in enumerate(_LAYOUTS):
        word_indices = np.flatnonzero(selectors == selector)
        if width and len(word_indices):
            positions = ends[word_indices] - count
            packed = words[word_indices]
            for slot in range(count):
                codes[slot:][positions] = (
                    packed >> slot * width & (1 << width) - 1
                ).astype(np.uint32)
    return codes
