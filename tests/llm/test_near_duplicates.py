"""Tests for the near-duplicate similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import logging
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from screentally.llm import near_duplicates
from screentally.llm.jobs import run_duplicate_classes
from screentally.llm.lsh_forest import LSHForestConfig
from screentally.llm.near_duplicates import drop_near_duplicates, with_duplicate_classes
from screentally.llm.words import hash_normalized_words, shingles
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_passthrough,
    documents,
    replace_words,
    random_text,
)
from tests.support import assert_rows, to_tuples

NEAR_DUPLICATE_CLUSTER = [
    replace_words(random_text(1, 120), n, n * 7 % 120 * (n % 2), mark=f"m{n}x")
    for n in range(90)
]
EDIT_CHAIN = [
    replace_words(random_text(2, 200), *range(0, 30 * n, 10)) for n in range(7)
]
AT_THRESHOLD = [
    random_text(3, 104),
    random_text(3, 84),
    random_text(4, 104),
    random_text(4, 83),
]
DUPLICATES = [NEAR_DUPLICATE_CLUSTER[0]] * 30 + [
    NEAR_DUPLICATE_CLUSTER[0].upper(),
    "two words",
    "Two,  words!",
    "two words more",
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *enumerate(NEAR_DUPLICATE_CLUSTER + EDIT_CHAIN + AT_THRESHOLD + DUPLICATES),
    (None, EDIT_CHAIN[0]),
]
FORESTS = [
    LSHForestConfig(),
    LSHForestConfig(block_texts=16, block_bytes=200_000),
    LSHForestConfig(block_texts=16, block_bytes=200_000, crowd=1),
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    """Return each row's document ID, class ID, link count and class member indices."""
    words = [re.findall(r"[^\W_]+", (row[1] or "").lower()) for row in rows]
    shingle_sets = [
        {tuple(doc_words[n : n + 5]) for n in range(max(len(doc_words) - 4, 1))}
        for doc_words in words
    ]
    inverted_index = defaultdict(list)
    for index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    overlaps = Counter(
        pair for indices in inverted_index.values() for pair in combinations(indices, 2)
    )
    link_counts = Counter()
    classes = [frozenset([index]) for index in range(len(rows))]
    for (left, right), count in overlaps.items():
        if 5 * count >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - count
        ):
            link_counts.update([left, right])
            merged = classes[left] | classes[right]
            for index in merged:
                classes[index] = merged
    class_ids = [
        min({rows[n][0] for n in members} - {None}, default=None) for members in classes
    ]
    return [
        (row[0], class_ids[n], link_counts[n], classes[n]) for n, row in enumerate(rows)
    ]


def test_prefix_collision_rate_matches_recall_formula():
    texts = [random_text(seed, size) for seed in range(400) for size in (104, 84)]
    forest = LSHForestConfig()
    paths = forest.paths(shingles(hash_normalized_words(pa.array(texts)), 5))
    for length in (1, 4, 7):
        matches = (paths[::2] ^ paths[1::2]) >> forest.cut(length) == 0
        assert np.mean(matches) == pytest.approx(0.8**length, abs=0.02)


@pytest.mark.parametrize("forest", FORESTS)
def test_classes_and_link_counts_match_brute_force_regardless_of_tiling(spark, forest):
    result_df = with_duplicate_classes(documents(spark, ROWS), forest)
    expected = [row[:3] for row in brute_force(ROWS)]
    assert_rows(
        collect_and_check_passthrough(result_df, "doc_id", "class_id", "n_links"),
        expected,
    )


def test_prefixes_are_shortened_only_while_estimated_recall_is_below_target(
    spark, caplog
):
    def get_searched_prefix_lengths(edit_positions: range) -> list[int]:
        texts = [random_text(seed, 200) for seed in range(150)]
        texts += [replace_words(text, *edit_positions) for text in texts]
        caplog.clear()
        with caplog.at_level(logging.INFO, "screentally.llm.near_duplicates"):
            forest = LSHForestConfig(trees=4, target_recall=0.8)
            result_df = with_duplicate_classes(
                documents(spark, enumerate(texts)), forest
            )
        assert result_df.where("n_links = 1").count() >= 0.75 * len(texts)
        return [record.args[1] for record in caplog.records if "symbols" in record.msg]

    assert get_searched_prefix_lengths(range(1)) == [7]
    assert get_searched_prefix_lengths(range(20, 100, 20))[:2] == [7, 6]


@pytest.mark.parametrize("forest", FORESTS[::2])
def test_deduplication_keeps_one_row_per_class(spark, forest):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df, forest)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        members: class_id for _, class_id, _, members in brute_force(ROWS)
    }
    assert_rows(
        collect_and_check_passthrough(deduplicated_df, "doc_id"),
        zip(representatives.values()),
    )
    assert (
        collect_and_check_passthrough(drop_near_duplicates(documents(spark, []))) == []
    )


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Record the number of leaves sent to pairwise verification at each prefix length."""
    sizes = []
    original_verified = near_duplicates._verified

    def record_tile_size(tiles_df, *args):
        sizes.append(tiles_df.count())
        return original_verified(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", record_tile_size)
    return sizes


def test_counts_links_of_highly_similar_duplicates_without_pairwise_comparison(
    spark, tile_sizes
):
    texts = [
        replace_words(random_text(1, 300), n % 300, mark=f"m{n}x") for n in range(3000)
    ]
    result_df = with_duplicate_classes(documents(spark, enumerate(texts)))
    assert Counter(collect_and_check_passthrough(result_df, "class_id", "n_links")) == {
        (0, 2999): 3000
    }
    assert set(tile_sizes) == {0}


def test_drops_less_similar_duplicates_without_pairwise_comparison(spark, tile_sizes):
    texts = [
        replace_words(random_text(1, 100), n % 100, mark=f"m{n}x") for n in range(3000)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, enumerate([*texts, random_text(2, 100)]))
    )
    assert sorted(collect_and_check_passthrough(deduplicated_df, "doc_id")) == [
        (0,),
        (3000,),
    ]
    assert set(tile_sizes) == {0}


def test_finds_all_links_in_sample_corpus(spark, sources):
    rows = to_tuples(pq.read_table(f"{sources['sample']}/documents.parquet"))
    expected = [row[:3] for row in brute_force(rows)]
    assert_rows(run_duplicate_classes(spark, sources["sample"]), expected)
