"""Helpers for processing documents in size-bounded Arrow batches and joining results back."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from screentally.llm.arrays import find_run_offsets
from screentally.operators.joins import fits_broadcast

SLICE_BYTES = 1 << 19
BATCH_BYTES = 8 << 20
# Replaces a null id in a key and sorts last.
NULL_ID_SENTINEL = 2**63 - 1
KEY_TYPE = "struct<id: bigint, digest: bigint>"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def text_of(column: str = "text") -> Column:
    """Read a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key(*extra_cols: str) -> Column:
    """Build a join key from a document's id and a digest of its text and any ``extra_cols``.

    The key is never null, distinguishes different documents that share an id, and is deterministic
    across task retries.
    """
    doc_id = col("doc_id").cast("bigint")
    digest = xxhash64(doc_id, coalesce("text", lit("")), *extra_cols)
    non_null_id = coalesce(doc_id, lit(NULL_ID_SENTINEL))
    return struct(non_null_id.alias("id"), digest.alias("digest")).alias("key")


def pack_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return documents.select(key.alias("key"), struct("*").alias("row"))


def unpack_rows(packed_rows: DataFrame, **results: Column | str) -> DataFrame:
    """Reverse :func:`pack_rows` and add ``results``, replacing columns with the same name."""
    passthrough_cols = [
        name
        for name in packed_rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    result_cols = {
        name: col(expr) if isinstance(expr, str) else expr
        for name, expr in results.items()
    }
    return packed_rows.withColumns(result_cols).select(
        *(col("row")[n].alias(n) for n in passthrough_cols), *result_cols
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if its measured size fits, to avoid shuffling text."""
    return broadcast(df) if fits_broadcast(df) else df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def map_slices(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: StructType | str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, split into slices of about ``size`` bytes of ``text``."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(_slices(batches, size))
        # Python workers are reused, so release unused Arrow memory for the next task.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _slices(batches: Iterable[pa.RecordBatch], size: int) -> Batches:
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        for start, end in pairwise(find_run_offsets(cumulative_bytes // size)):
            yield batch.slice(start, end - start)
