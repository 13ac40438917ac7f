"""Tests for suffix sorting and repeated substring removal against brute-force references."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from screentally.llm.anchors import find_anchor_runs
from screentally.llm.arrays import as_byte_arrays
from screentally.llm.difference_cover import COVER, PERIOD, SuffixSorter
from screentally.llm.jobs import run_repeated_passages
from screentally.llm.repeats import with_repeats_removed
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_passthrough,
    documents,
    random_text,
)
from tests.support import assert_rows, to_tuples

PERIODIC = st.tuples(st.text("abé\x00", max_size=5), st.integers(1, 70))
REPETITIVE = st.lists(PERIODIC, max_size=6).map(
    lambda parts: "".join(part * times for part, times in parts).encode()
)


def window_counts(texts: list[bytes], length: int) -> Counter:
    return Counter(
        data[n : n + length] for data in texts for n in range(len(data) - length + 1)
    )


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's document ID, removed spans and remaining bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    counts, results = window_counts(texts, length), []
    for row, data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if counts[data[n : n + length]] > 1:
                removal_mask[n : n + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                row[0],
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def test_difference_cover_generates_all_residues():
    assert set(np.subtract.outer(COVER, COVER).ravel() % PERIOD) == set(range(PERIOD))


@settings(deadline=None, database=None)
@given(REPETITIVE, st.sampled_from([7, 100, 10_000]))
def test_concatenated_buckets_equal_suffix_array(data, bucket_size):
    data = data * 2 + b"$"
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), depth=len(data))
    suffix_array = np.concatenate(
        list(sorter.buckets(np.arange(len(data)), bucket_size))
    )
    assert suffix_array.tolist() == sorted(range(len(data)), key=lambda n: data[n:])


@settings(deadline=None, database=None)
@given(REPETITIVE, st.sampled_from([1, 5, 64, 65, 200]))
def test_adjacent_suffixes_identify_all_repeats(data, depth):
    starts = np.arange(len(data) - depth + 1)
    counts = window_counts([data], depth)
    is_repeated = SuffixSorter(np.frombuffer(data, np.uint8), depth).repeated(
        starts, size=50
    )
    assert is_repeated.tolist() == [counts[data[n : n + depth]] > 1 for n in starts]


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE, min_size=1, max_size=4), st.sampled_from([1, 5, 9, 20]))
def test_duplicate_windows_share_an_anchor_with_multiple_hits(texts, anchor_bytes):
    runs = find_anchor_runs(as_byte_arrays(pa.array(texts)), 20, anchor_bytes)
    seen_windows = Counter()
    anchors = {}
    hit_counts = Counter()
    for row, start, count, anchor, n_hits in zip(*runs):
        hit_counts[anchor] += n_hits
        for n in range(start, start + count):
            seen_windows[texts[row][n : n + 20]] += 1
            assert anchors.setdefault(texts[row][n : n + 20], anchor) == anchor
    assert seen_windows == window_counts(texts, 20)
    assert all(
        hit_counts[anchors[window]] > 1
        for window, count in seen_windows.items()
        if count > 1
    )


def test_removes_exactly_the_repeated_bytes(spark):
    passage = random_text(1, 80)[:200]
    short_passage = random_text(2, 80)[:199]
    texts = [
        f"<{passage}>",
        f"({passage}){passage}[",
        f"<{short_passage}>",
        f"({short_passage})",
        "é" * 101,
    ]
    texts += [
        random_text(3, 80)[:150],
        random_text(3, 80)[150:],
        random_text(3, 80),
        "y" * 200,
        random_text(9007, 40_000),
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(texts),
        (20, f"ä{passage[:-1]}é!"),
        (21, f"¤{passage[:-1]}è?"),
    ]
    result_df = with_repeats_removed(documents(spark, rows))
    assert_rows(
        collect_and_check_passthrough(result_df, "doc_id", "removed", "kept"),
        brute_force(rows, 200),
    )
    assert (
        collect_and_check_passthrough(with_repeats_removed(documents(spark, []))) == []
    )


def test_splitting_skewed_anchors_does_not_change_result(spark):
    lines = [random_text(seed, 30)[:size] for seed, size in enumerate([20, 38, 39, 90])]
    rows = [
        (n, f"{random_text(n + 9, 12)}{n}{lines[n % 4]}{n}{random_text(-n - 999, 12)}")
        for n in range(400)
    ]
    result_df = with_repeats_removed(
        documents(spark, rows), length=40, shard_bytes=1000
    )
    assert_rows(
        collect_and_check_passthrough(result_df, "doc_id", "removed", "kept"),
        brute_force(rows, 40),
    )


def test_matches_brute_force_on_sample_corpus(spark, sources):
    rows = to_tuples(pq.read_table(f"{sources['sample']}/documents.parquet"))
    expected = []
    for row, (doc_id, spans, remaining_bytes) in zip(rows, brute_force(rows, 200)):
        size = len(row[1].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append((doc_id, size, size - len(remaining_bytes), len(spans), digest))
    assert_rows(run_repeated_passages(spark, sources["sample"]), expected)
