"""Read and write a corpus as a single stream of token ids in compact binary files.

Each task writes one file of *segments*. A segment holds whole documents: the document count, then
the document ids, id validity flags and token end offsets (8 bytes each, little-endian), followed by
the tokens in :mod:`~screentally.llm.simple8b` encoding.

The Parquet table ``manifest`` lists each file's offset in the stream and its segments with their
checksums. It is written last, and readers open only the files it lists. A folder is therefore
complete once it has a manifest, and orphaned files from failed or retried tasks are ignored.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, inline, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from screentally.errors import ConfigurationError
from screentally.llm.arrays import RaggedArray
from screentally.llm.rows import Batches, map_slices, text_of
from screentally.llm.simple8b import decode, encode
from screentally.llm.storage import resolve_filesystem
from screentally.llm.tokenizing import encodes_by_word, load_tokenizer, token_ids
from screentally.sources.files import list_child_names, make_folder, qualify_path

MAGIC = b"TOKS8B01"
SEGMENT_TEXT_BYTES = 4 << 20

_MANIFEST = "manifest"
_SEGMENT_FIELDS = "offset", "size", "crc32", "first_token", "n_tokens"
_SEGMENTS_TYPE = pa.list_(pa.struct(dict.fromkeys(_SEGMENT_FIELDS, pa.int64())))
_FILES_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "file": pa.string(),
        "n_tokens": pa.int64(),
        "segments": _SEGMENTS_TYPE,
    }
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_files: int | None = None,
    segment_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write in ascending ``doc_id`` order.

    Writes up to ``max_files`` files, by default one per shuffle partition. A null or empty text
    produces only ``end_id``. Null ids sort last and ties are broken by text hash, so the stream is
    independent of input order and partitioning. A completed folder is never overwritten.
    """
    spark = documents.sparkSession
    if "_SUCCESS" in list_child_names(spark, f"{folder}/{_MANIFEST}"):
        raise ConfigurationError(f"{folder} already holds token files")
    make_folder(spark, folder)
    tokenizer = load_tokenizer(tokenizer_file)
    # Each Python worker keeps its copy of a broadcast, so the word cache is reused across tasks.
    broadcast_tokenizer = spark.sparkContext.broadcast(
        (tokenizer, {} if encodes_by_word(tokenizer) else None)
    )

    texts_df = documents.select(col("doc_id").cast("bigint"), text_of().alias("text"))
    sort_keys = [asc_nulls_last("doc_id"), col("tie")]
    sorted_df = (
        texts_df.withColumn("tie", xxhash64("text"))
        .repartitionByRange(*([max_files] if max_files else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_file, qualify_path(spark, folder), broadcast_tokenizer, end_id
    )
    manifest_df = map_slices(
        sorted_df, write_partition, from_arrow_schema(_FILES_SCHEMA), segment_bytes
    )
    # An unpartitioned window is fine here: there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("place")) - col("n_tokens")
    manifest_df.withColumn("start", start).write.parquet(
        f"{folder}/{_MANIFEST}", mode="append"
    )
    broadcast_tokenizer.unpersist()


def read_token_files(
    spark: SparkSession,
    folder: str,
    start_range: range | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    If ``start_range`` is given, only documents whose start offset is in that range are decoded.
    ``ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set. A segment
    checksum mismatch fails the job.
    """
    first, end = (
        (0, 2**62) if start_range is None else (start_range.start, start_range.stop)
    )
    segments_df = (
        spark.read.parquet(f"{folder}/{_MANIFEST}")
        .select("file", "start", inline("segments"))
        .withColumn("start", col("start") + col("first_token"))
        .where((col("start") < end) & (col("start") + col("n_tokens") > first))
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids_type = "binary" if as_bytes else "array<bigint>"
    return segments_df.repartition(num_partitions, "start").mapInArrow(
        partial(_read_segments, qualify_path(spark, folder), first, end, as_bytes),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _write_file(
    folder: str, tokenizer: Broadcast, end_id: int, slices: Batches
) -> Batches:
    """Write a partition to a new file, one segment per slice, and yield its manifest row."""
    first_batch = next(slices, None)
    if first_batch is None:
        return
    # Avoid CPU oversubscription: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.s8b"
    file_system, path = resolve_filesystem(folder)
    segments, total_tokens = [], 0
    with file_system.open_output_stream(f"{path}/{file_name}") as file:
        file.write(MAGIC)
        for batch in chain([first_batch], slices):
            tokens = token_ids(batch["text"], *tokenizer.value)
            ids = np.insert(tokens.values, tokens.offsets[1:], end_id)
            data = _encode_segment(batch["doc_id"], np.cumsum(tokens.lengths + 1), ids)
            segments.append(
                (file.tell(), len(data), zlib.crc32(data), total_tokens, len(ids))
            )
            file.write(data)
            total_tokens += len(ids)
    row = {
        "place": partition_id,
        "file": file_name,
        "n_tokens": total_tokens,
        "segments": segments,
    }
    yield pa.RecordBatch.from_pylist([row], _FILES_SCHEMA)


def _encode_segment(
    doc_ids: pa.Array, end_offsets: np.ndarray, ids: np.ndarray
) -> bytes:
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    header = np.concatenate(
        [[len(end_offsets)], doc_ids.fill_null(0).to_numpy(), has_id, end_offsets]
    )
    return header.astype("<i8").tobytes() + encode(ids)


def _read_segments(
    folder: str, first: int, end: int, as_bytes: bool, listed: Batches
) -> Batches:
    file_system, path = resolve_filesystem(folder)
    for segment in chain.from_iterable(batch.to_pylist() for batch in listed):
        with file_system.open_input_file(f"{path}/{segment['file']}") as file:
            data = file.read_at(segment["size"], segment["offset"])
        if zlib.crc32(data) != segment["crc32"]:
            raise OSError(
                f"{segment['file']} is damaged after byte {segment['offset']}"
            )
        num_docs = int.from_bytes(data[:8], "little")
        header = np.frombuffer(data, "<i8", 3 * num_docs, 8)
        doc_ids, has_id, end_offsets = header.reshape(3, num_docs)
        offsets = np.append(0, end_offsets)
        start_doc, end_doc = np.searchsorted(
            offsets[:-1] + segment["start"], [first, end]
        )
        offsets = offsets[start_doc : end_doc + 1]
        ids = decode(memoryview(data)[8 + header.nbytes :], offsets[0], offsets[-1])
        rows = RaggedArray(
            ids.astype("<u4" if as_bytes else np.int64, copy=False),
            offsets - offsets[0],
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    doc_ids[start_doc:end_doc], mask=has_id[start_doc:end_doc] == 0
                ),
                "start": offsets[:-1] + segment["start"],
                "n_tokens": rows.lengths,
                "ids": rows.as_binaries() if as_bytes else rows.as_lists(),
            }
        )
