"""Resumable, chunked backfill of the engagement report."""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from screentally import defaults
from screentally.functions.days import DayRange
from screentally.plans.viewing.engagement import (
    ENGAGEMENT_NEEDS,
    FIGURES,
    REPORT_SCHEMA,
    cohort_engagement,
)
from screentally.session import map_concurrently
from screentally.sources.catalog import (
    append_rows,
    create_table,
    read_table,
    replace_days,
)
from screentally.sources.tables import load_from_catalog
from screentally.workspace import Workspace

logger = logging.getLogger(__name__)

# Run chunks concurrently to keep the executors busy while one chunk is being committed.
MAX_CONCURRENT_CHUNKS = 4

_LINEAGE_FIELDS = {"chunk_start": "string", "run_no": "int"}


class EngagementBackfill:
    """Backfills the engagement table in date range chunks.

    A chunk is recorded in the progress table only after its partitions are overwritten. The write
    is idempotent, so a chunk interrupted between the two steps is reprocessed without duplicates.
    """

    def __init__(
        self,
        workspace: Workspace,
        plays: DataFrame,
        sign_ins: DataFrame,
        cohort: DataFrame,
        name: str = "engagement_backfill",
    ) -> None:
        self.spark = workspace.spark
        self.inputs = (plays, sign_ins, cohort)
        self.table = workspace.table(name)
        self.progress_table = workspace.table(f"{name}_progress")
        self._one_append_at_a_time = threading.Lock()
        lineage_ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in _LINEAGE_FIELDS.items()
        )
        create_table(
            self.spark,
            self.table,
            f"{REPORT_SCHEMA}, {lineage_ddl}",
            partition_by=["dt"],
        )
        create_table(
            self.spark, self.progress_table, f"{lineage_ddl}, chunk_end string"
        )

    def run(
        self, days: DayRange, chunk_days: int = 10, max_chunks: int | None = None
    ) -> list[DayRange]:
        """Process up to ``max_chunks`` pending chunks of ``days`` and return those processed."""
        progress = self._progress()
        finished = {DayRange(row.chunk_start, row.chunk_end) for row in progress}
        run_no = max((row.run_no for row in progress), default=0) + 1
        pending = [chunk for chunk in days.chunks(chunk_days) if chunk not in finished][
            :max_chunks
        ]

        def process_chunk(chunk: DayRange) -> None:
            replace_days(self._rows(chunk, run_no), self.table, chunk.each())
            self._mark_finished(chunk, run_no)
            logger.info("run %d finished %s through %s", run_no, chunk.start, chunk.end)

        map_concurrently(
            self.spark, process_chunk, pending, at_once=MAX_CONCURRENT_CHUNKS
        )
        return pending

    def result(self, days: DayRange) -> DataFrame:
        """Return the stored rows for ``days`` with their chunk and run lineage columns."""
        return read_table(self.spark, self.table, days).select(
            "dt", *FIGURES, *_LINEAGE_FIELDS
        )

    def _rows(self, chunk: DayRange, run_no: int) -> DataFrame:
        lineage_columns = {"chunk_start": lit(chunk.start), "run_no": lit(run_no)}
        return cohort_engagement(*self.inputs, chunk).withColumns(lineage_columns)

    def _progress(self) -> list[Row]:
        """Collect the progress table, which has one row per finished chunk."""
        return read_table(self.spark, self.progress_table).collect()

    def _mark_finished(self, chunk: DayRange, run_no: int) -> None:
        entry = self.spark.sql(
            "SELECT :first AS chunk_start, :last AS chunk_end, :run_no AS run_no",
            {"first": chunk.start, "last": chunk.end, "run_no": run_no},
        )
        with self._one_append_at_a_time:
            append_rows(entry, self.progress_table)


def run_engagement_backfill(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange = defaults.ENGAGEMENT_DAYS,
    workspace: Workspace | None = None,
    table: str = "engagement_backfill",
) -> DataFrame:
    """Backfill engagement in ten-day chunks, skipping those finished by earlier runs.

    Returns the stored daily engagement rows, each with its ``chunk_start`` and ``run_no``.
    """
    inputs = load_from_catalog(spark, source, ENGAGEMENT_NEEDS)
    backfill = EngagementBackfill(workspace or Workspace.fresh(spark), *inputs, table)
    backfill.run(days)
    return backfill.result(days)


def run_engagement_backfill_restart(
    spark: SparkSession,
    source: str,
    *,
    days: DayRange = defaults.ENGAGEMENT_DAYS,
    first_run_chunks: int = 3,
    workspace: Workspace | None = None,
    table: str = "engagement_backfill",
) -> DataFrame:
    """Backfill engagement in ten-day chunks, with a partial first run and a second that resumes it.

    Returns the stored daily engagement rows, each with its ``chunk_start`` and ``run_no``.
    A third run simulates the next day's scheduled run and is a no-op.
    """
    workspace = workspace or Workspace.fresh(spark)
    inputs = load_from_catalog(spark, source, ENGAGEMENT_NEEDS)
    for max_chunks in (first_run_chunks, None, None):
        backfill = EngagementBackfill(workspace, *inputs, table)
        backfill.run(days, max_chunks=max_chunks)
    return backfill.result(days)
