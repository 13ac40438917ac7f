"""Tests for perplexity against a reference model and for quality filtering on held-out labels."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from screentally.errors import ConfigurationError
from screentally.llm import kneser_ney, parcels
from screentally.llm.corpus import load_table, load_trusted_ids
from screentally.llm.gram_counts import Shard, count_ngrams
from screentally.llm.kneser_ney import train
from screentally.llm.ngrams import END, START, token_ids
from screentally.llm.perplexity import (
    MIN_SHARDS,
    TEXT_BYTES_PER_TASK,
    compute_perplexities,
)
from screentally.llm.quality import QualityRule, drop_low_quality, with_quality
from screentally.workspace import Scratch
from tests.llm.disk import track_stored_bytes
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_passthrough,
    documents,
    random_text,
)
from tests.support import assert_rows, create_df


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text from a Markov chain, so each word depends on the previous one."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (3 * word_id + int(rng.paretovariate(0.9))) % 60
        words.append(f"w{word_id}" + ("." if word_id % 7 == 0 else ""))
    return " ".join(words)


class ReferenceKneserNey:
    """Recursive, in-memory reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[list[int]], order: int, size: int) -> None:
        self.order, self.size = order, size
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for ids in texts for ngram in self.grams(ids))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *(self.discount(count_of_counts, count) for count in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts: Counter, count: int) -> float:
        if not count_of_counts[count] or not count_of_counts[1]:
            return count / 2
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = (
            count
            - (count + 1) * scale * count_of_counts[count + 1] / count_of_counts[count]
        )
        return estimate if 0 < estimate < count else count / 2

    def grams(self, ids: list[int]) -> list[tuple]:
        padded = [START] * (self.order - 1) + ids + [END]
        return [tuple(padded[n : n + self.order]) for n in range(len(ids) + 1)]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.size
        counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        count = counts.get(ngram[-1], 0)
        if not counts:
            return lower_order_prob
        discount_mass = sum(
            discounts[min(ngram_count, 3)] for ngram_count in counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, ids: list[int]) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(ids)])
        )


@pytest.mark.parametrize(("order", "lanes"), [(1, 1), (3, 1), (4, 3), (6, 1)])
def test_sharded_join_matches_reference_perplexity(spark, order, lanes):
    train_rows = [
        (n % 2, generate_markov_text(n, 150 if n % 2 else 4)) for n in range(60)
    ]
    texts = [generate_markov_text(n, n % 50) for n in range(40, 90)] + [
        "",
        "Quite UNSEEN UNSEEN 123 !",
    ]
    eval_rows = [(key, key % 3, text) for key, text in enumerate(texts * 2)]
    with Scratch(spark) as scratch:
        model = train(
            create_df(spark, "group bigint, text string", train_rows), order, scratch
        )
        assert 0 < model.weights.where("is_common").count() < model.size
        eval_df = create_df(
            spark, "key bigint, group bigint, text string", eval_rows + eval_rows[:9]
        )
        scores = compute_perplexities(
            eval_df, model, lanes * MIN_SHARDS * TEXT_BYTES_PER_TASK
        ).collect()

    def tokenize(text: str) -> list[int]:
        return token_ids(pa.array([text])).values.tolist()

    train_tokens = [[tokenize(text) for _, text in train_rows[n::2]] for n in (0, 1)]
    vocabularies = [{END, *tokenize("UNSEEN")}.union(*group) for group in train_tokens]
    reference_models = [
        ReferenceKneserNey(train_tokens[n], order, len(vocabularies[n])) for n in (0, 1)
    ]
    context = reference_models[1].grams(train_tokens[1][0])[5][:-1]
    total_prob = sum(
        reference_models[1].probability((*context, token)) for token in vocabularies[1]
    )
    assert total_prob == pytest.approx(1)
    assert sorted(row.key for row in scores) == [
        key for key, group, _ in eval_rows if group < 2
    ]
    for key, n_tokens, perplexity in scores:
        _, group, text = eval_rows[key]
        assert n_tokens == len(tokenize(text)) + 1
        assert perplexity == pytest.approx(
            reference_models[group].perplexity(tokenize(text)), rel=1e-4
        )


def test_vocabulary_includes_all_trusted_words_regardless_of_frequency(spark):
    texts = [random_text(n, 300) for n in range(60)]
    trusted_df = create_df(spark, "doc_id int", zip(range(50)))
    scored_df = with_quality(documents(spark, enumerate(texts)), trusted_df)
    scores = scored_df.selectExpr(
        "doc_id", "pmod(xxhash64(text), 2)", "perplexity"
    ).collect()

    doc_tokens = [
        [(word, prev == word) for prev, word in pairwise([None, *text.split()])]
        for text in texts
    ]
    assert len(scores) == len(texts)
    for fold in (0, 1):
        train_tokens = [
            doc_tokens[doc_id]
            for doc_id, doc_fold, _ in scores
            if doc_fold != fold and doc_id < 50
        ]
        vocabulary = set().union(*train_tokens)
        assert len(vocabulary) > 3000
        reference_model = ReferenceKneserNey(
            train_tokens, 3, len({*vocabulary, END, "unknown"})
        )
        for doc_id, _, perplexity in (row for row in scores if row[1] == fold):
            assert perplexity == pytest.approx(
                reference_model.perplexity(doc_tokens[doc_id]), rel=1e-4
            )


def test_multi_pass_scoring_matches_single_pass_with_bounded_storage_per_word(
    spark, monkeypatch
):
    docs_df = documents(spark, [(n, random_text(n, 5000)) for n in range(40)])
    trusted_df = create_df(spark, "doc_id int", zip(range(40)))
    single_pass_scores = sorted(
        with_quality(docs_df, trusted_df).drop("text").collect()
    )
    monkeypatch.setattr(parcels, "TEXT_BYTES_PER_PASS", 1 << 19)
    stored_bytes = track_stored_bytes(monkeypatch)
    assert (
        sorted(with_quality(docs_df, trusted_df).drop("text").collect())
        == single_pass_scores
    )
    assert max(stored_bytes) < 25 * 40 * 5000


def test_frequent_word_does_not_skew_ngram_shards(spark):
    texts = [(0, " ".join(f"the w{n}x{k}" for k in range(500))) for n in range(20)]
    with Scratch(spark) as scratch:
        (counts_df,), total = count_ngrams(
            create_df(spark, "group bigint, text string", texts), 3, scratch
        )
        shard_sizes = [
            Shard(part, 3).grams[2].seen.sum()
            for part in parcels.unwrapped(counts_df.toArrow())
        ]
    assert sum(shard_sizes) == total == 20 * 1001
    assert max(shard_sizes) < total / 10


def test_each_hash_is_assigned_to_same_pass_as_its_shard():
    boundaries = np.array(
        [((n << 32) // 21 + k << 32) - 2**63 for n in range(21) for k in (0, 1)]
    )
    hashes = np.concatenate([boundaries, boundaries - 1])
    passes = parcels.plan_passes(20, 3 * parcels.TEXT_BYTES_PER_PASS)
    expected = [parcels.hash_to_shard(hashes, 21) // 7 == n for n in range(3)]
    assert np.array_equal(
        [shard_pass.serves(hashes) for shard_pass in passes], expected
    )


def test_rejects_repetitive_text_of_in_vocabulary_words(spark):
    trusted_rows = [(n, random_text(n, 300, 500)) for n in range(60)]
    # Synthetic text with consecutively repeated words.
    repetitive_text = "".join(f"w{n} " * 20 for n in range(10))
    trusted_df = create_df(spark, "doc_id int", zip(range(60)))
    scored_df = with_quality(
        documents(spark, [*trusted_rows, (60, repetitive_text)]), trusted_df
    )
    row = scored_df.where("doc_id = 60").first()
    assert not row.keep and row.perplexity > 2 * row.cutoff


def test_scoring_tolerates_ngram_hash_collisions(spark):
    docs_df = create_df(
        spark,
        "key bigint, group bigint, text string",
        [(0, 0, generate_markov_text(0, 300))],
    )
    with Scratch(spark) as scratch:
        model = train(docs_df, 2, scratch)
        model_with_duplicates = replace(
            model, weights=model.weights.union(model.weights)
        )
        assert (
            compute_perplexities(docs_df, model_with_duplicates, 0).collect()
            == compute_perplexities(docs_df, model, 0).collect()
        )


def test_applies_per_language_cutoffs_and_classifies_edge_case_rows(spark):
    trusted_rows = [
        (n, generate_markov_text(n, 200), "en" if n % 2 else None) for n in range(100)
    ]
    # Synthetic low-quality texts.
    junk_rows = [(200, "BUY### NOW$$$ " * 40, "en"), (201, "Stutter " * 90, None)]
    docs_df = documents(spark, [*trusted_rows, *junk_rows, *EDGE_CASE_DOCUMENTS])
    trusted_df = create_df(spark, "doc_id int", zip([*range(100), 5, None, 777]))
    rule = QualityRule(quantile=0.9)
    columns = "doc_id", "lang", "perplexity", "cutoff", "keep"
    scores = collect_and_check_passthrough(
        with_quality(docs_df, trusted_df, rule), *columns
    )

    assert Counter(row[0] for row in scores) == Counter(
        row[0] for row in [*trusted_rows, *junk_rows, *EDGE_CASE_DOCUMENTS]
    )
    for doc_id, lang, perplexity, cutoff, keep in scores:
        if lang in ("en", None):
            held_out_scores = sorted(
                row[2] for row in scores if row[1] == lang and row[0] in range(100)
            )
            assert cutoff == pytest.approx(held_out_scores[44], rel=1e-3)
            assert keep == (perplexity <= cutoff) and not (
                keep and doc_id in (200, 201)
            )
        else:
            assert (perplexity, cutoff, keep) == (None, None, True)
    filtered_df = drop_low_quality(docs_df, trusted_df, rule)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        collect_and_check_passthrough(filtered_df, "doc_id", "lang"),
        [row[:2] for row in scores if row[4]],
    )


def test_filters_languages_with_few_trusted_documents(spark):
    languages = ["en"] * 60 + ["de"] * 10 + ["fr"]
    trusted_rows = [
        (n, generate_markov_text(n, 200), lang) for n, lang in enumerate(languages)
    ]
    unlabelled_rows = [(n, generate_markov_text(n, 200), "de") for n in range(100, 105)]
    # Synthetic low-quality texts.
    junk_rows = [
        (n, "BUY### NOW$$$ " * n, "de" if n < 204 else "fr") for n in range(200, 212)
    ]
    trusted_df = create_df(spark, "doc_id int", zip(range(len(trusted_rows))))
    scored_df = with_quality(
        documents(spark, [*trusted_rows, *unlabelled_rows, *junk_rows]), trusted_df
    )
    scores = collect_and_check_passthrough(
        scored_df.dropna(subset="perplexity"), "doc_id", "lang", "cutoff", "keep"
    )

    assert all(cutoff is not None for _, _, cutoff, _ in scores)
    german_keep_flags = {
        doc_id: keep for doc_id, lang, _, keep in scores if lang == "de"
    }
    assert german_keep_flags == {
        n: n < 200 for n in [*range(60, 70), *range(100, 105), *range(200, 204)]
    }
    assert {keep for _, lang, _, keep in scores if lang == "fr"} == {False}


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_keeps_all_rows_when_there_is_no_trusted_text(spark, rows):
    scored_df = with_quality(
        documents(spark, rows), create_df(spark, "doc_id bigint", [(9002,)])
    )
    assert collect_and_check_passthrough(scored_df, "perplexity", "keep") == [
        (None, True)
    ] * len(rows)


def test_train_raises_when_group_count_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "MAX_GROUPS", 1)
    with pytest.raises(ConfigurationError), Scratch(spark) as scratch:
        train(
            create_df(spark, "group bigint, text string", [(0, "a"), (1, "a")]),
            3,
            scratch,
        )


def test_predictions_agree_with_held_out_labels(spark, sources):
    docs_df, labels_df = (
        load_table(spark, sources["large"], name) for name in ("documents", "labels")
    )
    scored_df = with_quality(
        docs_df, load_trusted_ids(spark, sources["large"]).where("doc_id % 3 > 0")
    )
    held_out_df = scored_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).selectExpr("*", "int(keep) k")
    keep_rates = dict(held_out_df.groupBy("quality").avg("k").collect())
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2
