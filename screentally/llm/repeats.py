"""Remove repeated substrings from a corpus using suffix arrays.

A *window* is a fixed-length byte substring of a text. Windows are partitioned by their
:mod:`anchors <screentally.llm.anchors>`, so identical windows share a shard of bounded size.

1. Count anchors without shuffling any text. A suffix whose anchor occurs once cannot have a
   duplicate and needs no sorting.
2. Extract all other runs as text chunks. Identical chunks are deduplicated and counted first, so
   even a passage shared by a third of the corpus is sorted only once.
3. If too many distinct chunks share an anchor, split them again using a longer anchor.
4. In each shard, build the suffix array of its chunks, bucket by bucket, with a
   :mod:`difference cover <screentally.llm.difference_cover>`, and compare adjacent suffixes.

Hashes are used only for routing. Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from screentally.errors import ConfigurationError
from screentally.llm.anchors import find_anchor_runs
from screentally.llm.arrays import (
    RaggedArray,
    as_byte_arrays,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from screentally.llm.difference_cover import SuffixSorter
from screentally.llm.rows import (
    Batches,
    broadcast_if_small,
    map_slices,
    pack_rows,
    row_key,
    unpack_rows,
)
from screentally.operators.frames import union_by_name
from screentally.workspace import Scratch, materialize

WINDOW_BYTES = 200
SHARD_BYTES = 2 << 20

_DOCUMENT_KEYS = ["id", "digest"]
_WINDOW_SCHEMA = "id bigint, digest bigint, start bigint, end bigint"
_CHUNK_SCHEMA = (
    "id bigint, digest bigint, start bigint, copies bigint, anchor bigint, text binary"
)


def with_repeats_removed(
    documents: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Adds ``removed``, the maximal removed byte ranges [``start``, ``end``), and ``kept``, the
    remaining bytes of the UTF-8 text. Removal may split a character, so ``kept`` is binary.

    All occurrences are removed, including overlapping ones within a document and those in duplicate
    rows. Matches never span documents. Nothing is removed from null text or text shorter than
    ``length``.
    """
    if length < 1:
        raise ConfigurationError(f"a passage has at least one byte, not {length}")
    texts = documents.select(row_key(), _to_binary("text").alias("text")).select(
        "key.*", "text"
    )
    with Scratch(documents.sparkSession) as scratch:
        unique_anchor_runs = scratch.store(
            _merge_adjacent_runs(_find_unique_anchor_runs(texts, length))
        )
        chunks, total_bytes = _pieces(
            _extract_candidate_regions(texts, unique_anchor_runs, length),
            length,
            shard_bytes,
            scratch,
        )
        shard = pmod(
            xxhash64("anchor"), lit(max(math.ceil(total_bytes / shard_bytes), 1))
        )
        shards = chunks.withColumn("shard", shard).drop("anchor").groupBy("shard")
        unmatched_runs = shards.applyInArrow(
            lambda table: _find_unique_windows(length, table), _WINDOW_SCHEMA
        )
        unique_runs = materialize(
            _merge_adjacent_runs(union_by_name(unique_anchor_runs, unmatched_runs))
        )

    runs_by_key = _collect_unique_runs(unique_runs).select(
        struct(*_DOCUMENT_KEYS).alias("key"), "unique"
    )
    annotated = pack_rows(documents, row_key()).join(runs_by_key, "key", "left")
    data = _to_binary("row.text")
    size = F.length(data)
    repeated_runs = _repeated_windows(data, length)
    gaps = annotated.select(
        "row",
        _complement_spans(_windows_to_byte_spans(repeated_runs, length), size).alias(
            "gaps"
        ),
    )
    remaining_text = _concat_binary(_extract_spans(data, col("gaps")))
    return unpack_rows(
        gaps, removed=_complement_spans(col("gaps"), size), kept=remaining_text
    )


def _find_unique_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs only once in the corpus."""

    def extract_runs(slices: Batches) -> Batches:
        for batch in slices:
            runs = find_anchor_runs(
                as_byte_arrays(batch["text"]), length, _anchor_sizes(length)[0]
            )
            document_keys = {
                name: batch[name].take(runs.rows) for name in _DOCUMENT_KEYS
            }
            spans = {"start": runs.starts, "end": runs.starts + runs.counts}
            yield pa.record_batch(
                document_keys | spans | {"anchor": runs.anchors, "hits": runs.hits}
            )

    runs = map_slices(
        texts, extract_runs, f"{_WINDOW_SCHEMA}, anchor bigint, hits bigint"
    )
    location_aggs = [
        F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "start", "end")
    ]
    anchor_counts = runs.groupBy("anchor").agg(
        F.sum("hits").alias("hits"), *location_aggs
    )
    return anchor_counts.where("hits = 1").drop("anchor", "hits")


def _extract_candidate_regions(
    texts: DataFrame, unique_runs: DataFrame, length: int
) -> DataFrame:
    """Extract the text covered by windows that are not yet known to be unique."""
    spans = _windows_to_byte_spans(_repeated_windows(col("text"), length), length)
    regions = arrays_zip(
        spans["start"].alias("start"), _extract_spans(col("text"), spans).alias("text")
    )
    annotated = texts.join(_collect_unique_runs(unique_runs), _DOCUMENT_KEYS, "left")
    return annotated.select(
        *_DOCUMENT_KEYS, lit(1).cast("bigint").alias("copies"), inline(regions)
    )


def _pieces(
    regions: DataFrame, length: int, shard_bytes: int, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Split regions into distinct chunks, re-splitting when an anchor exceeds ``shard_bytes``.

    Also returns their total size in bytes. A chunk's location is valid only if ``copies`` is 1.
    """
    final_chunks, total_bytes = [], 0
    location_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "start")]
    size_agg = F.sum(F.length("text"))
    for anchor_bytes in _anchor_sizes(length):
        raw_chunks = map_slices(
            regions, partial(_split_into_chunks, length, anchor_bytes), _CHUNK_SCHEMA
        )
        distinct_chunks = raw_chunks.groupBy("anchor", "text").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
        chunks, chunk_metrics = scratch.store_observed(distinct_chunks, size=size_agg)
        bytes_per_anchor = chunks.groupBy("anchor").agg(size_agg.alias("size"))
        is_skewed = (col("size") > shard_bytes) & lit(anchor_bytes < length)
        skewed_anchors, skew_metrics = scratch.store_observed(
            bytes_per_anchor.where(is_skewed), size=F.sum("size")
        )
        total_bytes += (chunk_metrics["size"] or 0) - (skew_metrics["size"] or 0)
        if not skew_metrics["size"]:
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        final_chunks.append(chunks.join(skewed_anchors, "anchor", "left_anti"))
        regions = chunks.join(skewed_anchors, "anchor", "left_semi")
    return union_by_name(*final_chunks, chunks), total_bytes


def _anchor_sizes(length: int) -> list[int]:
    """Return anchor sizes from short (longer runs) to full-window (distinguishes all windows)."""
    return sorted({max(length // 4, 1), length - length // 8, length})


def _split_into_chunks(length: int, anchor_bytes: int, slices: Batches) -> Batches:
    for batch in slices:
        texts = as_byte_arrays(batch["text"])
        runs = find_anchor_runs(texts, length, anchor_bytes)
        data, starts = texts.values.tobytes(), texts.offsets[runs.rows] + runs.starts
        ends = starts + runs.counts + length - 1
        for low, high in pairwise(
            find_run_offsets(np.cumsum(ends - starts) // SHARD_BYTES)
        ):
            row_indices = runs.rows[low:high]
            bounds = zip(starts[low:high].tolist(), ends[low:high].tolist())
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_indices) for name in _DOCUMENT_KEYS},
                    "start": batch["start"].to_numpy()[row_indices]
                    + runs.starts[low:high],
                    "copies": batch["copies"].take(row_indices),
                    "anchor": runs.anchors[low:high],
                    "text": pa.array(
                        [data[start:end] for start, end in bounds], pa.binary()
                    ),
                }
            )


def _find_unique_windows(length: int, chunks: pa.Table) -> pa.Table:
    """Sort the suffixes of a shard and return the runs of windows that occur only once."""
    texts = as_byte_arrays(chunks["text"].combine_chunks())
    window_counts = texts.lengths - length + 1
    suffixes = RaggedArray(
        concat_ranges(texts.offsets[:-1], window_counts),
        lengths_to_offsets(window_counts),
    )
    in_duplicate_chunk = np.repeat(chunks["copies"].to_numpy() > 1, window_counts)
    is_repeated = SuffixSorter(texts.values, length).repeated(suffixes.values)
    unique_windows = suffixes.where(~(is_repeated | in_duplicate_chunk))
    chunk_indices = unique_windows.owners()
    run_offsets = find_run_offsets(
        chunk_indices, unique_windows.values - np.arange(len(chunk_indices))
    )
    row_indices = chunk_indices[run_offsets[:-1]]
    starts = (
        unique_windows.values[run_offsets[:-1]]
        - texts.offsets[row_indices]
        + chunks["start"].to_numpy()[row_indices]
    )
    spans = {"start": starts, "end": starts + np.diff(run_offsets)}
    return pa.table(
        {name: chunks[name].take(row_indices) for name in _DOCUMENT_KEYS} | spans
    )


def _merge_adjacent_runs(windows: DataFrame) -> DataFrame:
    """Merge adjacent runs of windows, which reduces most documents to a single run."""

    def merge_runs(batches: Batches) -> Batches:
        for batch in batches:
            ids, digests, starts, ends = (column.to_numpy() for column in batch.columns)
            run_offsets = find_run_offsets(
                ids, digests, starts - lengths_to_offsets(ends - starts)[:-1]
            )
            yield batch.take(run_offsets[:-1]).set_column(
                3, "end", pa.array(ends[run_offsets[1:] - 1])
            )

    partitioned = windows.select(*_DOCUMENT_KEYS, "start", "end").repartition(
        *_DOCUMENT_KEYS
    )
    return partitioned.sortWithinPartitions(*_DOCUMENT_KEYS, "start").mapInArrow(
        merge_runs, _WINDOW_SCHEMA
    )


def _collect_unique_runs(windows: DataFrame) -> DataFrame:
    """Collect each document's runs into a sorted ``unique`` array, bounded by its byte length."""
    runs = sort_array(collect_list(struct("start", "end")))
    return windows.groupBy(*_DOCUMENT_KEYS).agg(runs.alias("unique"))


def _to_binary(column: str) -> Column:
    return coalesce(column, lit("")).cast("binary")


def _extract_spans(data: Column, spans: Column) -> Column:
    """Extract spans from binary data, binding it once so Spark does not copy it for each span."""

    def extract_span(value: Column, span: Column) -> Column:
        return substring(
            value, (span.start + 1).cast("int"), (span.end - span.start).cast("int")
        )

    return transform(
        array(data), lambda value: transform(spans, partial(extract_span, value))
    )[0]


def _concat_binary(parts: Column) -> Column:
    """Concatenate binary values. ``concat_ws`` requires strings, but casting preserves bytes."""
    return concat_ws("", parts.cast("array<string>")).cast("binary")


def _complement_spans(spans: Column, size: Column) -> Column:
    """Return the ranges in [0, ``size``) not covered by the sorted, possibly overlapping spans."""
    ends, starts = (coalesce(spans[name], array()) for name in ("end", "start"))
    gaps = zip_with(
        concat(array(lit(0)), ends),
        concat(starts, array(size)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap.start < gap.end)


def _repeated_windows(data: Column, length: int) -> Column:
    """Return the runs of a text's windows that are not in the ``unique`` column."""
    return _complement_spans(col("unique"), F.length(data) - length + 1)


def _windows_to_byte_spans(windows: Column, length: int) -> Column:
    """Return the byte span covered by each run of windows."""
    return transform(windows, lambda run: run.withField("end", run.end + length - 1))
