"""Lempel-Ziv fingerprints, which measure text similarity by the overlap of LZ78 phrase sets.

See Raff and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance",
2017. Fingerprinting and comparison are row-wise operations and require no shuffle.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StringType, StructField, StructType

from screentally.llm.arrays import hash_spans
from screentally.llm.rows import limit_arrow_batch_size, text_of, unpack_rows

SIGNATURE_SIZE = 256
_HASH = np.dtype(">u4")


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str] | None = None, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one per output-to-input entry in ``columns``.

    A fingerprint is the ``size`` smallest 32-bit hashes of the full text's phrases, in base64.
    Identical texts have identical fingerprints, and null or empty text yields an empty one. Texts
    are deduplicated across all input columns within a batch, so each is parsed only once.
    """
    columns = columns or {"fingerprint": "text"}
    output_cols = list(columns)

    @arrow_udf(StructType([StructField(name, StringType()) for name in output_cols]))
    def fingerprint_udf(*texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(texts).cast(pa.large_binary()).dictionary_encode()
        distinct = [fingerprint(text.as_py(), size) for text in encoded.dictionary]
        fingerprints = pa.array(distinct, pa.string()).take(encoded.indices)
        num_rows = len(texts[0])
        arrays = [
            fingerprints.slice(i * num_rows, num_rows) for i in range(len(output_cols))
        ]
        return pa.StructArray.from_arrays(arrays, output_cols)

    limit_arrow_batch_size(df.sparkSession)
    fingerprints_col = fingerprint_udf(*map(text_of, columns.values()))
    packed_df = df.select(struct("*").alias("row"), fingerprints_col.alias("found"))
    return unpack_rows(packed_df, **{name: col("found")[name] for name in output_cols})


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints of ``size``.

    The result is between 0 and 1. It is 1 for two empty texts and null if a fingerprint is null.
    """

    @arrow_udf("double")
    def similarity_udf(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        similarities = [
            None if None in pair else estimate_jaccard(*pair, size) for pair in pairs
        ]
        return pa.array(similarities, pa.float64())

    return similarity_udf(left, right)


def find_lz78_phrase_ends(data: bytes) -> list[int]:
    """Return the end offsets of the LZ78 phrases, each the shortest not yet in the dictionary.

    A phrase is identified by its end offset and keyed by its last byte and the phrase it extends.
    Any trailing bytes match an existing phrase, so they do not add a new one.
    """
    ends, phrase_id = [], 0
    transitions = [{} for _ in range(256)]
    for end, byte in enumerate(data, 1):
        phrase_id = transitions[byte].setdefault(phrase_id, end)
        if phrase_id == end:
            ends.append(end)
            phrase_id = 0
    return ends


def fingerprint(data: bytes, size: int = SIGNATURE_SIZE) -> str:
    """Return the fingerprint of one text."""
    bounds = np.array([0, *find_lz78_phrase_ends(data)])
    hashes = hash_spans(np.frombuffer(data, np.uint8), bounds[:-1], np.diff(bounds))
    sorted_hashes = np.sort((hashes >> 32).astype(np.int64))
    min_hashes = sorted_hashes[np.diff(sorted_hashes, prepend=-1) > 0][:size]
    return b64encode(min_hashes.astype(_HASH).tobytes()).decode()


def estimate_jaccard(left: str, right: str, size: int = SIGNATURE_SIZE) -> float:
    """Return the fraction of the union's ``size`` smallest hashes found in both fingerprints."""
    if left == right:
        return 1.0
    hashes = np.sort(
        np.frombuffer(b64decode(left) + b64decode(right), _HASH).astype(np.uint32)
    )
    duplicate_idx = np.flatnonzero(hashes[1:] == hashes[:-1])
    union_ranks = duplicate_idx - np.arange(len(duplicate_idx))
    return np.count_nonzero(union_ranks < size) / min(
        size, len(hashes) - len(duplicate_idx)
    )
