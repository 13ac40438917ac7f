"""Tests for choosing the sampling exponent and sampling sources by weight."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length

from screentally.errors import ConfigurationError
from screentally.llm.mixing import SourceSizes, mix_sources
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_passthrough,
    documents,
    random_text,
)
from tests.support import assert_rows

SIZES = SourceSizes({9000: 1, 400: 2, 200: 1})
SOURCES = ["big"] * 600 + ["medium"] * 80 + [None] * 20
ROWS = [
    (n, random_text(n, 5 + n % 20), "en", source) for n, source in enumerate(SOURCES)
]


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    assert SIZES.entropy(SIZES.exponent(10_000, 0.8, max_epochs=100)) == pytest.approx(
        0.8
    )
    capped_exponent = SIZES.exponent(10_000, 0.8, max_epochs=2)
    assert (
        SIZES.epochs(capped_exponent, 10_000) == pytest.approx(2)
        and SIZES.entropy(capped_exponent) < 0.8
    )
    assert SIZES.exponent(10_000, 0.1, max_epochs=2) == 1
    assert SIZES.exponent(10, 1.0, max_epochs=2) == pytest.approx(0, abs=1e-6)
    with pytest.raises(ConfigurationError):
        SIZES.exponent(20_001, 0.8, max_epochs=2)


def test_each_source_fills_its_quota_with_evenly_repeated_documents(spark):
    mixed_df = mix_sources(
        documents(spark, ROWS), budget=8000, target_entropy=0.85, max_epochs=9
    )
    samples = collect_and_check_passthrough(
        mixed_df, "source", "doc_id", "epoch", "n_tokens", "weight", "position"
    )
    token_totals = Counter()
    for _, text, _, source in ROWS:
        token_totals[source] += len(text.split()) + 1
    exponent = SourceSizes(Counter(token_totals.values())).exponent(8000, 0.85, 9)

    for source, total in token_totals.items():
        weight = total**exponent / sum(size**exponent for size in token_totals.values())
        source_samples = sorted(
            (row for row in samples if row[0] == source), key=lambda row: row[-1]
        )
        start, quota = 0, int(8000 * weight)
        for _, doc_id, epoch, n_tokens, actual_weight, position in source_samples:
            assert (
                n_tokens == len(ROWS[doc_id][1].split()) + 1 and epoch == start // total
            )
            assert (actual_weight, position) == pytest.approx((weight, start / quota))
            start += n_tokens
        assert quota - 25 < start <= quota
        assert len({row[1:3] for row in source_samples}) == len(source_samples)
    assert max(row[2] for row in samples) >= 2


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_samples(rows, partitions, seed):
        mixed_df = mix_sources(documents(spark, rows, partitions), seed=seed)
        return sorted(
            collect_and_check_passthrough(mixed_df, "doc_id", "epoch", "position")
        )

    assert (
        collect_samples(ROWS, 1, seed=1)
        == collect_samples(ROWS[::-1], 5, seed=1)
        != collect_samples(ROWS, 1, seed=2)
    )


def test_zero_target_entropy_samples_each_edge_case_row_once(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "n_tokens", length("text")
    )
    mixed_df = mix_sources(docs_df, target_entropy=0, tokens="n_tokens")
    expected = [(*row[:2], max(len(row[1] or ""), 1)) for row in EDGE_CASE_DOCUMENTS]
    assert_rows(
        collect_and_check_passthrough(mixed_df, "doc_id", "text", "n_tokens"), expected
    )
    assert collect_and_check_passthrough(mix_sources(documents(spark, []))) == []
