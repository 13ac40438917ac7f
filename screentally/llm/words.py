"""Split batches of texts into hashed words, tokens and shingles."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screentally.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    as_byte_arrays,
    hash_spans,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_SPACE, _WORD, _MARK, _LINE_BREAK = range(4)


def _classify_byte(byte: int) -> int:
    if byte >= 0x80 or chr(byte).isalnum():
        return _WORD
    if chr(byte).isspace():
        return _LINE_BREAK if chr(byte) == "\n" else _SPACE
    return _MARK


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Tokens(NamedTuple):
    """The token hashes of each text, and each token's byte span in the concatenated ``data``."""

    hashes: RaggedArray
    is_word: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    """Tokenize texts into alphanumeric runs, punctuation runs and line breaks.

    Each character at or above U+2000 is a separate token, to support scripts without spaces.
    """
    data, offsets = as_byte_arrays(texts)
    byte_classes = np.frombuffer(
        bytearray(data.data).translate(_BYTE_CLASSES), np.uint8
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True

    # In UTF-8, Latin-1 symbols start with C2, general punctuation and symbols with E2, and
    # CJK punctuation with E3 80.
    char_starts = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    lead_bytes = data[char_starts]
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    is_punctuation = (lead_bytes <= 0xE2) | (
        (lead_bytes == 0xE3) & (data[char_starts + 1] == 0x80)
    )
    byte_classes[concat_ranges(char_starts[is_punctuation], widths[is_punctuation])] = (
        _MARK
    )
    is_boundary[char_starts] = is_boundary[char_starts + widths] = True

    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]
    is_token_byte = byte_classes != _SPACE
    starts = np.flatnonzero(is_boundary[:-1] & is_token_byte)
    lengths = np.flatnonzero(is_boundary[1:] & is_token_byte) + 1 - starts
    hashes = RaggedArray(
        hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )
    return Tokens(hashes, byte_classes[starts] == _WORD, data, starts, lengths)


def hash_normalized_words(texts: pa.Array) -> RaggedArray:
    """Hash each text's words, ignoring case and punctuation."""
    tokenized = tokens(pc.utf8_lower(texts))
    return tokenized.hashes.where(tokenized.is_word)


def shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash each n-gram of ``size`` words. Shorter texts, including empty ones, are padded to one shingle."""
    pad_lengths = np.maximum(size - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    lengths = words.lengths + pad_lengths
    num_windows = len(padded) - size + 1
    hashes = padded[:num_windows].copy()
    for shift in range(1, size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[shift : shift + num_windows]
    counts = lengths - size + 1
    return RaggedArray(
        mix64(hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]),
        lengths_to_offsets(counts),
    )
