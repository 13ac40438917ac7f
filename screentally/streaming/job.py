"""Base class for streaming jobs: source ingestion, shutdown and checkpoint recovery.

Spark replays an interrupted micro-batch with the same batch ID and the same rows. Writes to a
job's tables are idempotent per batch ID, so a restart neither loses nor double-counts data.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from screentally.operators.frames import union_by_name
from screentally.session import is_local, settings
from screentally.sources.catalog import (
    create_table,
    read_table,
    replace_table,
    set_table_property,
    get_table_property,
)
from screentally.streaming.feed import FILE_COLUMNS, FileSource, was_rewritten
from screentally.streaming.state import JobTables
from screentally.workspace import Workspace

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000

# No watermark evicts state, so use RocksDB to keep it on executor disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_GENERATION_PROPERTY = "screentally.generation"


class Sink(NamedTuple):
    """A streaming DataFrame and its target: a table to append to or a ``foreachBatch`` function."""

    rows: DataFrame
    target: str | Callable[[DataFrame, int], None]


class StreamingJob(ABC):
    """A job that streams the source tables listed in ``reads`` and persists its result."""

    name: ClassVar[str]
    reads: ClassVar[tuple[str, ...]]

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.spark = workspace.spark
        self.tables = JobTables(workspace, self.name)
        self._files = workspace.table(f"{self.name}_source_files")
        create_table(self.spark, self._files, FILE_COLUMNS)

    @abstractmethod
    def sinks(self, *streams: DataFrame) -> list[Sink]:
        """Define the transformations and output targets for the input streams."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result."""

    def follow(
        self,
        source: str,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataFrame:
        """Ingest new source files and return the result.

        If ``every`` is set, poll at that trigger interval until the job is stopped. If previously
        ingested files have been rewritten, or the source has moved, the result is fully rebuilt.
        """
        file_sources = [
            FileSource.of(self.spark, source, table) for table in self.reads
        ]
        files_df = union_by_name(*(file_source.files() for file_source in file_sources))
        if was_rewritten(read_table(self.spark, self._files), files_df):
            logger.warning(
                "%s starts over, because its source was rewritten", self.name
            )
            set_table_property(
                self.spark, self._files, _GENERATION_PROPERTY, self._generation() + 1
            )
            self.tables.clear()
        replace_table(files_df, self._files)

        queries = self.start(
            *(file_source.stream(files_per_batch) for file_source in file_sources),
            every=every,
        )
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the queries at trigger interval ``every``, or else until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_root = self.workspace.path(
            "checkpoints", self.name, str(self._generation())
        )
        queries = []
        with settings(
            self.spark, _ROCKSDB_STATE_CONF | _get_local_shuffle_conf(self.spark)
        ):
            for sink_index, (stream_df, target) in enumerate(self.sinks(*streams)):
                writer = stream_df.writeStream.trigger(**trigger)
                writer = writer.option(
                    "checkpointLocation", f"{checkpoint_root}/{sink_index}"
                )
                if isinstance(target, str):
                    queries.append(writer.toTable(target, "parquet"))
                else:
                    queries.append(
                        writer.outputMode("update").foreachBatch(target).start()
                    )
        return queries

    def _generation(self) -> int:
        return get_table_property(self.spark, self._files, _GENERATION_PROPERTY) or 0


def _get_local_shuffle_conf(spark: SparkSession) -> dict[str, str]:
    """In local mode, default to one shuffle partition (and state store) per core instead of 200."""
    conf_key = "spark.sql.shuffle.partitions"
    if is_local(spark) and spark.conf.get(conf_key, None) is None:
        return {conf_key: str(spark.sparkContext.defaultParallelism)}
    return {}
