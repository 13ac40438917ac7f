"""Encode batches of texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from screentally.llm.arrays import (
    RaggedArray,
    as_byte_arrays,
    lengths_to_offsets,
    concat_ranges,
)

REMEMBERED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256
_SEPARATOR = " \x01 "
_SPACES, _MARKS = " \n", ".,;:!?#$%&*"
_LETTER, _MARK, _SPACE = range(1, 4)
_CHAR_CLASSES = {_LETTER: string.ascii_letters, _MARK: _MARKS, _SPACE: _SPACES}
_BYTE_CLASSES = bytes(
    sum(
        char_class
        for char_class in _CHAR_CLASSES
        if chr(n) in _CHAR_CLASSES[char_class]
    )
    for n in range(256)
)
_PROBE_TEXT = (
    " It's  one\nof 12 34\t's ... , x\r\ny \N{COMBINING ACUTE ACCENT}e "
    + "a".join(_MARKS)
)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_into_words(texts: pa.Array) -> pa.Array:
    """Split texts before whitespace and before punctuation that follows a letter."""
    data, offsets = as_byte_arrays(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _SPACE) | (
        (byte_classes[1:] == _MARK) & (byte_classes[:-1] == _LETTER)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = RaggedArray(data, boundaries).as_binaries().view(pa.string())
    return pa.LargeListArray.from_arrays(np.searchsorted(boundaries, offsets), words)


def encodes_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits at every boundary that :func:`split_into_words` does."""

    def split_text(text: str) -> list[str]:
        return split_into_words(pa.array([text]))[0].as_py()

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        len(split_text(token.content)) > 1 for token in added_tokens
    ):
        return False
    word_pre_tokens = list(
        chain.from_iterable(map(pre_tokenize, split_text(_PROBE_TEXT)))
    )
    return pre_tokenize(_PROBE_TEXT) == word_pre_tokens and not pre_tokenize(_SPACES)


def token_ids(
    texts: pa.Array, tokenizer: Tokenizer, cache: dict[str, bytes] | None
) -> RaggedArray:
    """Encode whole texts without adding special tokens.

    If the tokenizer satisfies :func:`encodes_by_word`, pass a dictionary as ``cache``. Each distinct
    word is then encoded once, and short words are cached for later batches until the cache is full.
    """
    if cache is None:
        rows = [_encode([text.as_py()], tokenizer)[0] for text in texts]
        return RaggedArray(
            np.concatenate(rows),
            lengths_to_offsets(np.fromiter(map(len, rows), np.int64)),
        )

    word_lists = split_into_words(texts)
    dict_array = word_lists.flatten().dictionary_encode()
    words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded = list(map(cache.get, words))
    cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
    for index, ids in zip(
        cache_misses, _encode_words([words[index] for index in cache_misses], tokenizer)
    ):
        encoded[index] = ids
        if (
            len(cache) < REMEMBERED_WORDS
            and len(words[index]) <= _MAX_CACHED_WORD_LENGTH
        ):
            cache[words[index]] = ids

    lookup_table = np.frombuffer(b"".join(encoded), np.uint32)
    token_counts = np.fromiter(map(len, encoded), np.int64) // lookup_table.itemsize
    word_indices = dict_array.indices.to_numpy()
    lengths = token_counts[word_indices]
    ids = lookup_table[
        concat_ranges(lengths_to_offsets(token_counts)[word_indices], lengths)
    ]
    return RaggedArray(ids, lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()])


def _encode_words(words: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Return each word's token ids as packed uint32 values.

    To amortize per-call overhead, each batch is encoded as one text with a separator after every
    word. If the separator's id also occurs inside a word, that batch's words are encoded separately.
    """
    (separator_ids,) = _encode([_SEPARATOR], tokenizer)
    encoded = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        (ids,) = _encode([_SEPARATOR.join([*batch, ""])], tokenizer)
        ends = (
            np.flatnonzero(ids == separator_ids).tolist()
            if len(separator_ids) == 1
            else []
        )
        if len(ends) == len(batch):
            data = ids.tobytes()
            encoded += [
                data[4 * prev_end + 4 : 4 * end]
                for prev_end, end in pairwise([-1, *ends])
            ]
        else:
            encoded += [ids.tobytes() for ids in _encode(batch, tokenizer)]
    return encoded


def _encode(texts: list[str], tokenizer: Tokenizer) -> list[np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, np.uint32) for encoding in encodings]
