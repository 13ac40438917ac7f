"""Tests for word hashing, shingling and tokenization against plain Python string operations."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from screentally.llm.arrays import RaggedArray
from screentally.llm.words import hash_normalized_words, shingles, tokens


def assert_hashes_match_values(hashes: RaggedArray, rows: list[list]) -> None:
    """Assert that two hashes are equal if and only if their source values are equal."""
    assert hashes.lengths.tolist() == [len(row) for row in rows]
    flat_values = [value for row in rows for value in row]
    flat_hashes = hashes.values.tolist()
    assert (
        len(set(flat_values))
        == len(set(flat_hashes))
        == len(set(zip(flat_values, flat_hashes)))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé\x00 \n", max_size=40), min_size=1, max_size=5),
    st.integers(1, 4),
)
def test_shingles_match_lowercase_word_ngrams(texts, size):
    words = [re.findall(r"\w+", text.lower()) for text in texts]
    expected_shingles = [
        [tuple(row[n : n + size]) for n in range(max(len(row) - size + 1, 1))]
        for row in words
    ]
    word_hashes = hash_normalized_words(pa.array(["left out", *texts]).slice(1))
    assert_hashes_match_values(word_hashes, words)
    assert_hashes_match_values(shingles(word_hashes, size), expected_shingles)


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert_hashes_match_values(
        hash_normalized_words(pa.array([" ".join(words * 2)])), [words * 2]
    )


def test_tokenization_splits_words_punctuation_newlines_and_ideographs():
    texts = pa.array(["Où est-il?! 12b\nOù", "", "漢字。a—«b»", "b"])
    expected = [
        ["Où", "est", "-", "il", "?!", "12b", "\n", "Où"],
        [],
        list("漢字。a—«b»"),
        ["b"],
    ]
    assert_hashes_match_values(tokens(texts).hashes, expected)
    words = [["où", "est", "il", "12b", "où"], [], list("漢字ab"), ["b"]]
    assert_hashes_match_values(hash_normalized_words(texts), words)
