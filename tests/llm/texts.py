"""Synthetic test documents, including edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that conflict with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "block",
    "count",
    "digest",
    "_hash",
    "_shard",
    "a.b",
    "found",
)


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate a reproducible text of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{n}" if n in positions else word for n, word in enumerate(text.split())
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "en", "a"),
    (9002, "", None, "a"),
    (9003, " \n\t ", "en", None),
    (None, random_text(9004, 60), "en", "b"),
    (None, None, None, None),
    (9005, random_text(9005, 60), "en", "b"),
    (9005, random_text(9005, 60), "en", "b"),
    (9005, random_text(9006, 60), "de", "a"),
    (
        -7,
        "İß Ünï-cödé, 漢字かな。 «quoted» 🙂 e\N{COMBINING ACUTE ACCENT}\x00end",
        "zh",
        "a",
    ),
    (2**62, random_text(9007, 120_000), "en", "b"),
    (9008, "z" * 3000, "en", "a"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns; lang and source are optional."""
    padded_rows = [(*row, "en", "a")[:4] for row in rows]
    extra_columns = [lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_df(spark, DOCUMENTS_SCHEMA, padded_rows)
        .coalesce(n_partitions)
        .select("*", *extra_columns)
    )


def collect_and_check_passthrough(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, asserting that the conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert set(CONFLICTING_COLUMNS) < set(df.columns)
    return [tuple(row[name] for name in columns) for row in rows]
