"""Round-trip tests for Simple-8b encoding and token files."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from screentally.errors import ConfigurationError
from screentally.llm import tokenizing
from screentally.llm.jobs import TOKENIZER, export_tokens
from screentally.llm.simple8b import BLOCK_SIZE, COUNTS, WIDTHS, decode, encode
from screentally.llm.token_files import read_token_files, write_token_files
from screentally.llm.tokenizing import encodes_by_word, load_tokenizer, token_ids
from tests.llm.texts import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import assert_rows


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_file())


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 1500)), max_size=8), st.data()
)
def test_ids_round_trip_in_full_and_by_range(runs, data):
    rng = np.random.default_rng(0)
    parts = [
        np.append(rng.integers(0, 1 << bits, count), (1 << bits) - 1)
        for bits, count in runs
    ]
    ids = np.concatenate([np.zeros(0, np.int64), *parts])
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert np.array_equal(decode(encode(ids)), ids)
    assert np.array_equal(decode(encode(ids), start, end), ids[start:end])


@pytest.mark.parametrize("selector", [0, *range(3, 16)])
def test_packs_maximum_number_of_ids_per_word(selector):
    count = int(COUNTS[selector])
    width = int(WIDTHS[selector])
    value = max((1 << min(width, 32)) - 2, 0)
    first_word = int.from_bytes(encode(np.full(BLOCK_SIZE, value))[32:40], "little")
    assert first_word == (selector << 60) + sum(
        value << slot * width for slot in range(count)
    )


def test_outlier_ids_are_escaped_without_increasing_bit_width():
    ids = np.full(BLOCK_SIZE, 2)
    baseline_size = len(encode(ids))
    ids[::64] = 2**31
    assert len(encode(ids)) == baseline_size + 4 * BLOCK_SIZE // 64


TEXT_FRAGMENTS = [
    *"aB9'sΣİ.,#é漢 \n\t\x01\x1c\x85\xa0\N{COMBINING ACUTE ACCENT}",
    "<|endoftext|>",
    "'re",
]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_encoding_word_by_word_equals_encoding_whole_texts(tokenizer, texts):
    cache = {}
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert (
            token_ids(pa.array(texts), tokenizer, cache).as_lists().to_pylist()
            == expected
        )


def test_word_cache_size_is_bounded(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 5)
    cache = {}
    for seed in range(2):
        token_ids(pa.array([random_text(seed, 50)]), tokenizer, cache)
    assert len(cache) == 5


@pytest.mark.parametrize(
    ("name", "by_words"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_files_round_trip_edge_case_rows_in_doc_id_order(
    spark, tmp_path, name, by_words
):
    tokenizer = load_tokenizer(tokenizer_file(name))
    output_dir = str(tmp_path / "with space")
    assert encodes_by_word(tokenizer) == by_words
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n * 37 % 200, random_text(n, n)) for n in range(200)),
    ]
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_file(name), 1, 4, 9000
    )
    Path(output_dir, "tokens-000001-of-a-lost-task.s8b").write_bytes(b"unfinished")

    actual = read_token_files(spark, output_dir).toArrow().sort_by("start").to_pydict()
    expected_ids = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        for row in rows
    ]
    assert_rows(
        zip(actual["doc_id"], actual["ids"]),
        zip((row[0] for row in rows), expected_ids),
    )
    assert actual["doc_id"] == sorted(actual["doc_id"][:-2]) + [None, None]
    assert actual["n_tokens"] == [len(row) for row in actual["ids"]]
    assert actual["start"] == [0, *accumulate(actual["n_tokens"])][:-1]

    token_range = range(5000, 21_000)
    range_df = read_token_files(spark, output_dir, token_range).select("start", "ids")
    assert_rows(
        range_df,
        [row for row in zip(actual["start"], actual["ids"]) if row[0] in token_range],
    )


def test_completed_export_is_not_overwritten_and_corruption_is_detected(
    spark, tmp_path, tokenizer
):
    docs_df = documents(spark, [(1, "Two words")])
    ids = [*tokenizer.encode("Two words").ids, 1]
    summary_df = export_tokens(docs_df, str(tmp_path))
    assert_rows(summary_df, [(1, 0, 3, zlib.crc32(np.array(ids, "<u4")))])
    with pytest.raises(ConfigurationError):
        export_tokens(docs_df, str(tmp_path))

    # Deliberately corrupt the last byte of the file.
    (file,) = tmp_path.glob("*.s8b")
    file.write_bytes(file.read_bytes()[:-1] + b"?")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
    assert export_tokens(documents(spark, [])).collect() == []
