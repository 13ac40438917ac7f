"""Shuffle integer columns as compressed payloads, in multiple passes.

N-grams take many times the space of their source text when stored as rows, and several times even
when compressed. To limit shuffle size, each pass over the text handles a subset of the target
shards, and its shuffle data is released before the next pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from screentally.llm.arrays import RaggedArray, lengths_to_offsets, find_run_offsets

PAYLOAD_SCHEMA = "task int, parcel binary"
# Each pass scans all the text, so capping the pass count keeps the work linear in the input size.
MAX_PASSES = 7
TEXT_BYTES_PER_PASS = 64 << 20
TEXT_BYTES_PER_TASK = 128 << 20

_BUFFER_BYTES = 16 << 20

Columns = Sequence[np.ndarray]


@dataclass(frozen=True)
class ShardPass:
    """A pass over ``width`` consecutive shards starting at ``first``, out of ``shards`` total."""

    first: int
    width: int
    shards: int

    def serves(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the ``hashes`` that :func:`hash_to_shard` maps to this pass's shards."""
        start, end = (
            (-(-(shard << 32) // self.shards) << 32) - (1 << 63)
            for shard in (self.first, self.first + self.width)
        )
        return (hashes >= start) & (hashes <= end - 1)


def plan_passes(shards: int, text_bytes: int) -> list[ShardPass]:
    """Plan passes for ``text_bytes`` of input, rounding ``shards`` up to split them evenly."""
    num_passes = min(max(math.ceil(text_bytes / TEXT_BYTES_PER_PASS), 1), MAX_PASSES)
    width = math.ceil(shards / num_passes)
    return [ShardPass(i * width, width, num_passes * width) for i in range(num_passes)]


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition signed 64-bit hashes into equal-width shards, preserving sort order."""
    return ((hashes >> 32) + (1 << 31)) * shards >> 32


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Argsort hashes by their high bits, packing indices into the low bits to use a plain sort."""
    index_mask = (1 << len(hashes).bit_length()) - 1
    return np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask


def get_shard_slices(shards: np.ndarray) -> dict[int, slice]:
    """Map each shard id to its slice of the sorted ``shards`` array."""
    return {
        int(shards[start]): slice(start, end)
        for start, end in pairwise(find_run_offsets(shards))
    }


def joined(chunks: Iterable[Columns]) -> list[np.ndarray]:
    """Concatenate chunks that have the same columns."""
    return [np.concatenate(column) for column in zip(*chunks)]


def coalesce_chunks(chunks: Iterable[Columns]) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks until they are large enough to split into many payloads."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += sum(column.nbytes for column in chunk)
        if buffered_bytes >= _BUFFER_BYTES:
            columns = joined(buffer)
            buffer = []
            buffered_bytes = 0
            yield columns
    if buffer:
        yield joined(buffer)


def to_payload_batch(parcels: dict[int, bytes]) -> pa.RecordBatch:
    """Build a record batch with one row per payload, keyed by its target task."""
    task_ids = pa.array(parcels.keys(), pa.int32())
    payloads = pa.array(parcels.values(), pa.binary())
    return pa.record_batch({"task": task_ids, "parcel": payloads})


def coalesce_partitions(df: DataFrame, target_partitions: float) -> DataFrame:
    """Coalesce partitions while keeping all cores busy, since larger payloads compress better."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(parallelism * max(math.ceil(target_partitions / parallelism), 1))


def group_by_task(parcels: DataFrame, num_tasks: int) -> GroupedData:
    """Group payloads by task, with one partition for each of ``num_tasks`` consecutive task ids."""
    # Hash partitioning so few keys would give some partitions several tasks and leave others empty.
    return parcels.repartitionById(num_tasks, "task").groupBy("task")


def compress_columns(*columns: np.ndarray | Sequence[int]) -> bytes:
    """Split integer columns into byte planes (byte shuffle) and compress them with Zstandard."""
    arrays = [
        np.ascontiguousarray(column, np.int64).view(np.uint64) for column in columns
    ]
    widths = [
        math.ceil(int(column.max(initial=0)).bit_length() / 8) for column in arrays
    ]
    lengths = [len(column) for column in arrays]
    header = np.array([len(arrays), *lengths, *widths]).tobytes()
    uncompressed_bytes = len(header) + int(np.dot(lengths, widths))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(uncompressed_bytes)
    parts = [compressor.compress(header)]
    for column, width in zip(arrays, widths):
        for plane in column.view(np.uint8).reshape(-1, 8).T[:width]:
            parts.append(compressor.compress(plane.copy()))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unwrapped(parcels: pa.Table | pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """Decompress each payload in the ``parcel`` column and yield its columns as int64 arrays."""
    for payload in parcels["parcel"]:
        data = zstandard.decompress(payload.as_buffer())
        (num_columns,) = np.frombuffer(data, np.int64, 1)
        lengths, widths = np.frombuffer(data, np.int64, 2 * num_columns, 8).reshape(
            2, -1
        )
        body = RaggedArray(
            np.frombuffer(data, np.uint8)[8 + 16 * num_columns :],
            lengths_to_offsets(lengths * widths),
        )
        yield [
            _widened(planes.reshape(shape))
            for planes, *shape in zip(body.rows(), widths, lengths)
        ]


def _widened(planes: np.ndarray) -> np.ndarray:
    column = np.zeros(planes.shape[1], np.int64)
    for byte_index, plane in enumerate(planes):
        column.view(np.uint8)[byte_index::8] = plane
    return column
