"""Tests for contamination detection, with SimHash and the Hamming index checked by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from screentally.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    window_size,
    with_contamination,
)
from screentally.llm.simhash import HammingIndex, WindowHasher
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_passthrough,
    documents,
    replace_words,
    random_text,
)
from tests.support import assert_rows, create_df

ITEM_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("size", [1, 9, 255, 301])
def test_window_fingerprint_matches_bitwise_majority(size):
    features = np.random.default_rng(size).integers(
        0, 2**64, 1500, np.uint64
    ) | np.uint64(0xF0F)
    bits = (features[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    bit_counts = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(
        axis=2
    )
    expected = [
        sum(1 << n for n in np.flatnonzero(2 * row > size).tolist())
        for row in bit_counts
    ]
    assert WindowHasher(features, size).fingerprints(size).tolist() == expected
    assert len(WindowHasher(features[: size - 1], size).fingerprints(size)) == 0


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 100, np.uint64).repeat(2)
    flip_masks = [
        sum(1 << n for n in rng.permutation(64)[: k % 14].tolist()) for k in range(5000)
    ]
    queries = rng.choice(fingerprints, len(flip_masks)) ^ np.array(
        flip_masks, np.uint64
    )
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


def test_window_size_is_close_to_item_length():
    assert all(
        0.75 * num_pairs <= window_size(num_pairs) <= num_pairs
        for num_pairs in range(3, 3000)
    )


@pytest.mark.parametrize("block_words", [200_000, 300])
def test_flags_contaminated_documents_and_keeps_clean_ones(spark, block_words):
    short_item = random_text(1, 5)
    medium_item = random_text(2, 50)
    long_item = random_text(3, 400)
    items = [(1, short_item), (2, medium_item), (2, medium_item), (3, long_item)]
    items += [(4, None), (5, "w1"), (None, random_text(6, 20))]
    contaminated_docs = {
        10: (short_item, [1]),
        11: (
            f"{random_text(11, 30_000)}\n({medium_item.upper().replace(' ', ', ')})",
            [2],
        ),
        12: (f"{long_item} {random_text(12, 9)} {medium_item} {medium_item}", [2, 3]),
        13: (
            f"{random_text(13, 9)} {replace_words(medium_item, 25)} {random_text(14, 9)}",
            [2],
        ),
        14: (f"{random_text(15, 9)} {random_text(3, 360)}", [3]),
        15: (random_text(6, 20), []),
    }
    words = medium_item.split()
    half_item_docs = [(20, " ".join(words[:25])), (21, " ".join(words[25:]))]
    clean_docs = [
        *EDGE_CASE_DOCUMENTS,
        *half_item_docs,
        (22, " ".join(words[::-1])),
        (10, "clean, under a used id"),
    ]
    docs_df = documents(
        spark,
        [
            *clean_docs,
            *((doc_id, text) for doc_id, (text, _) in contaminated_docs.items()),
        ],
    )
    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    rule = ContaminationRule(block_words=block_words)

    result_df = with_contamination(docs_df, benchmark_df, rule)
    actual = collect_and_check_passthrough(
        result_df, "doc_id", "contaminated", "item_ids", "similarity"
    )
    expected = [
        (doc_id, True, item_ids) for doc_id, (_, item_ids) in contaminated_docs.items()
    ]
    assert_rows(
        [row[:3] for row in actual],
        expected + [(row[0], False, []) for row in clean_docs],
    )
    similarities = {row[0]: row[3] for row in actual if row[1]}
    assert similarities == pytest.approx(
        dict.fromkeys(contaminated_docs, 1) | {13: 41 / 46, 14: 356 / 396}
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, rule)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), [row[:2] for row in clean_docs])


def max_window_containment(text: str, item: str) -> float:
    """Return the largest fraction of the item's shingles in any item-sized window of ``text``."""
    text_shingles, item_shingles = (
        list(zip(*(string.split()[n:] for n in range(5)))) for string in (text, item)
    )
    windows = (
        set(text_shingles[start : start + len(item_shingles)])
        for start in range(len(text_shingles))
    )
    return max(len(window.intersection(item_shingles)) for window in windows) / len(
        item_shingles
    )


@pytest.mark.parametrize("radius", [0, 11])
def test_detects_all_truncated_or_single_edit_items_meeting_threshold(spark, radius):
    items = {size: random_text(size, size) for size in (9, 14, 26, 32, 46, 56, 70)}
    variant_docs = []
    for item_id, item in items.items():
        words = item.split()
        for position in range(len(words)):
            prefix = words[:position]
            suffix = words[position:]
            truncated = [prefix, suffix, suffix[: -position or None]]
            edited = [
                [*prefix, "x", *suffix],
                [*prefix, "x", *suffix[1:]],
                prefix + suffix[1:],
            ]
            variant_docs += [
                (item_id, " ".join(["y"] * 20 + variant + ["z"] * 20))
                for variant in truncated + edited
            ]
    docs_df = documents(spark, enumerate(text for _, text in variant_docs))
    result_df = with_contamination(
        docs_df,
        create_df(spark, ITEM_SCHEMA, items.items()),
        ContaminationRule(radius=radius),
    )
    expected = [
        [n] if max_window_containment(text, items[n]) >= 0.8 else []
        for n, text in variant_docs
    ]
    assert_rows(result_df.select("doc_id", "item_ids"), list(enumerate(expected)))


def test_detects_items_at_any_offset_in_long_document(spark):
    items = [(n, random_text(n, 6)) for n in range(1, 401)]
    items_text = " ".join(text for _, text in items)
    docs_df = documents(
        spark, [(n, f"{random_text(0, 130_000 + n)} {items_text}") for n in range(6)]
    )
    result_df = with_contamination(
        docs_df, create_df(spark, ITEM_SCHEMA, items), ContaminationRule(radius=0)
    )
    assert_rows(result_df.select("item_ids"), [([n for n, _ in items],)] * 6)


def test_template_shared_by_many_items_is_not_flagged(spark):
    template = random_text(0, 60)
    benchmark_df = create_df(
        spark,
        ITEM_SCHEMA,
        [(n, f"{template} {random_text(n, 8)}") for n in range(1, 41)],
    )
    docs_df = documents(
        spark,
        [
            (1, f"{template} {random_text(99, 8)}"),
            (2, f"{template} {random_text(7, 8)}"),
        ],
    )
    assert_rows(
        with_contamination(docs_df, benchmark_df).select("doc_id", "item_ids"),
        [(1, []), (2, [7])],
    )


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, EDGE_CASE_DOCUMENTS), create_df(spark, ITEM_SCHEMA, [])
    ).count() == len(EDGE_CASE_DOCUMENTS)
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, random_text(1, 20))])
    assert (
        collect_and_check_passthrough(
            with_contamination(documents(spark, []), benchmark_df)
        )
        == []
    )


def test_detects_very_long_items(spark):
    benchmark_df = create_df(
        spark, ITEM_SCHEMA, [(1, random_text(1, 20_000)), (2, "la " * 3000)]
    )
    docs_df = documents(
        spark,
        [(1, random_text(1, 30_000)), (2, "la " * 9000), (3, random_text(3, 30_000))],
    )
    assert_rows(
        with_contamination(docs_df, benchmark_df).select("item_ids"),
        [([1],), ([2],), ([],)],
    )
