"""Tests for LZ78 phrase fingerprints against the exact Jaccard similarity of phrase sets."""

from __future__ import annotations

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screentally.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    find_lz78_phrase_ends,
    estimate_jaccard,
    with_fingerprints,
)
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_passthrough,
    documents,
    random_text,
)
from tests.support import assert_rows, create_df, get_physical_plan


def extract_phrases(data: bytes) -> set[bytes]:
    phrases, start = set(), 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in phrases:
            phrases.add(data[start:end])
            start = end
    return phrases


def jaccard_similarity(first: bytes, second: bytes) -> float:
    phrases_a = extract_phrases(first)
    phrases_b = extract_phrases(second)
    return (
        len(phrases_a & phrases_b) / len(phrases_a | phrases_b)
        if phrases_a | phrases_b
        else 1.0
    )


@settings(deadline=None, database=None)
@given(*[st.text("abé\x00", max_size=100).map(str.encode)] * 2)
def test_phrases_and_jaccard_are_exact_for_short_texts(first, second):
    assert {
        first[start:end] for start, end in pairwise([0, *find_lz78_phrase_ends(first)])
    } == extract_phrases(first)
    assert estimate_jaccard(
        fingerprint(first), fingerprint(second)
    ) == jaccard_similarity(first, second)


@pytest.mark.parametrize("shared_words", [0, 1000, 2000, 2900])
def test_jaccard_estimate_is_within_sampling_error_for_long_texts(shared_words):
    first = random_text(1, 3000).encode()
    second = (
        f"{random_text(1, shared_words)} {random_text(2, 3000 - shared_words)}".encode()
    )
    estimate = estimate_jaccard(fingerprint(first), fingerprint(second))
    assert estimate == pytest.approx(jaccard_similarity(first, second), abs=0.1)


def test_fingerprints_full_text_of_edge_case_documents(spark):
    result_df = with_fingerprints(
        with_fingerprints(documents(spark, EDGE_CASE_DOCUMENTS), size=4)
    )
    expected = [
        (row[0], fingerprint((row[1] or "").encode())) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(
        collect_and_check_passthrough(result_df, "doc_id", "fingerprint"), expected
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_and_check_passthrough(with_fingerprints(documents(spark, []))) == []


def test_similarity_of_empty_and_null_fingerprints(spark):
    sample_fp = fingerprint(b"some text")
    pairs_df = create_df(
        spark,
        "a string, b string",
        [("", ""), ("", sample_fp), (sample_fp, sample_fp), (None, sample_fp)],
    )
    assert [
        row[0] for row in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ] == [1.0, 0.0, 1.0, None]
