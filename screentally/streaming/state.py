"""State management across micro-batches, at a cost that scales with the batch.

Per-ID state is kept in Spark's state store and looked up by key. Per-day state is kept in tables
partitioned by day, so a batch reads only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    nullif,
    struct,
    when,
    xxhash64,
)

from screentally.functions.days import format_day
from screentally.operators.frames import union_by_name
from screentally.sources.catalog import (
    append_partitions,
    create_table,
    read_table,
    replace_partitions,
    replace_table,
    set_table_property,
    get_table_property,
)
from screentally.workspace import Workspace

# A day partition value: a date string or a day number.
Day = str | int

# Maximum batch size, in rows, for broadcasting row hashes (8 bytes each).
SMALL_BATCH_ROWS = 1_000_000

_BATCH_ID_PROPERTY = "screentally.batch"
_NO_BATCH = -1


def with_batch_timestamp(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch_time``, for use by :func:`is_new_group`."""
    return stream_df.withColumn("batch_time", current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate of ``batch_time`` that is true if a group first appeared in this batch.

    All rows in a batch share one timestamp, so a group with a single timestamp is new. This
    deduplicates like ``dropDuplicates``, but partially aggregates duplicates before the shuffle.
    """
    return F.min("batch_time") == F.max("batch_time")


class JobTables:
    """Registry of a job's tables, all prefixed with the job name."""

    def __init__(self, workspace: Workspace, job: str) -> None:
        self.spark = workspace.spark
        self._prefix = workspace.table(job)
        self._names: list[str] = []

    def claim(self, suffix: str = "") -> str:
        """Register a table for the job and return its qualified name."""
        self._names.append(self._prefix + suffix)
        return self._names[-1]

    def clear(self) -> None:
        """Truncate the registered tables and reset their batch IDs for a full rebuild."""
        for name in filter(self.spark.catalog.tableExists, self._names):
            set_table_property(self.spark, name, _BATCH_ID_PROPERTY, _NO_BATCH)
            self.spark.sql(f"TRUNCATE TABLE {name}")


class StateTable:
    """A table upserted by ``keys``, with each batch applied exactly once.

    The new contents of the affected partitions are first written to a staging table, which records
    the batch ID. A replayed batch only republishes the staged rows.
    """

    def __init__(
        self,
        tables: JobTables,
        schema: str,
        keys: Sequence[str],
        partition: str | None = None,
    ) -> None:
        self.spark = tables.spark
        self.keys = list(keys)
        self.partition = partition
        self.name = tables.claim()
        self._pending = tables.claim("_pending")
        partition_columns = [partition] if partition else []
        create_table(
            self.spark, self.name, f"{schema}, removed boolean", partition_columns
        )
        create_table(self.spark, self._pending, f"{schema}, removed boolean")

    def read(self, partitions: Collection[Day] | None = None) -> DataFrame:
        """Return the non-deleted rows, optionally restricted to ``partitions``."""
        df = (
            read_table(self.spark, self.name)
            .where(col("removed").isNull())
            .drop("removed")
        )
        return (
            df
            if partitions is None
            else df.where(col(self.partition).isin(*partitions))
        )

    def upsert(
        self,
        changes_df: DataFrame,
        batch_id: int,
        partitions: Collection[Day] | None = None,
    ) -> None:
        """Upsert a batch's changed rows, which must all fall within ``partitions``.

        A row with ``removed`` set to true is a tombstone that deletes its key.
        """
        if (
            get_table_property(self.spark, self._pending, _BATCH_ID_PROPERTY)
            != batch_id
        ):
            columns = self.spark.table(self._pending).columns
            stored_df = self.read(partitions).withColumn(
                "removed", lit(None).cast("boolean")
            )
            values = struct(*(name for name in columns if name not in self.keys))
            merged_df = (
                union_by_name(stored_df, changes_df.withColumn("is_change", lit(True)))
                .groupBy(*self.keys)
                .agg(max_by(values, col("is_change").isNotNull()).alias("newest"))
                .select(*self.keys, "newest.*")
                .withColumn("removed", nullif("removed", lit(False)))
            )
            replace_table(merged_df, self._pending)
            set_table_property(self.spark, self._pending, _BATCH_ID_PROPERTY, batch_id)
        staged_df = read_table(self.spark, self._pending)
        if self.partition:
            replace_partitions(staged_df, self.name, [self.partition])
        else:
            replace_table(staged_df, self.name)


class ArrivalLog:
    """An append-only log of rows, partitioned by day and tagged with their batch ID.

    A replayed batch appends its rows again. This is harmless, as readers treat the log as a set.
    """

    def __init__(self, tables: JobTables, suffix: str, day_column: str) -> None:
        self.spark = tables.spark
        self.table = tables.claim(suffix)
        self.day_column = day_column

    def add(self, batch_df: DataFrame, batch_id: int) -> list[Day]:
        """Append a batch's distinct rows and return the affected day partitions."""
        tagged_df = batch_df.distinct().withColumn("batch", lit(batch_id))
        return [
            day
            for (day,) in append_partitions(tagged_df, self.table, [self.day_column])
        ]

    def of_batch(self, batch_id: int, days: Collection[Day]) -> DataFrame:
        """Return one batch's rows, given the ``days`` it wrote to."""
        return self._read(days, col("batch") == batch_id)

    def of_days(self, days: Collection[Day], before: int) -> DataFrame:
        """Return the rows for ``days`` whose batch ID is less than ``before``."""
        return self._read(days, col("batch") < before)

    def first_seen(self, batch_id: int, days: Collection[Day]) -> DataFrame:
        """Return a batch's rows, deduplicated against earlier batches for the same ``days``."""
        batch_df = self.of_batch(batch_id, days)
        history_df = self.of_days(days, before=batch_id)
        if batch_id and batch_df.count() <= SMALL_BATCH_ROWS:
            row_hash = xxhash64(*batch_df.columns)
            hashes_df = broadcast(batch_df.select(row_hash.alias("_hash")))
            history_df = history_df.join(
                hashes_df, row_hash == col("_hash"), "left_semi"
            )
        return (
            union_by_name(batch_df, history_df.withColumn("_earlier", lit(True)))
            .groupBy(*batch_df.columns)
            .agg(count("_earlier").alias("_earlier"))
            .where(col("_earlier") == 0)
            .drop("_earlier")
        )

    def _read(self, days: Collection[Day], predicate: Column) -> DataFrame:
        df = read_table(self.spark, self.table).where(col(self.day_column).isin(*days))
        return df.where(predicate).drop("batch")


class FirstSeenState:
    """Tracks each key's first-seen day, which late data can backdate.

    The state store holds a key's first day and its *origin*, the day it was initially counted
    under. Only the rare backdates are logged, partitioned by origin, so that a subsequent backdate
    can look up the day it replaces.
    """

    def __init__(self, tables: JobTables, key: str) -> None:
        self.key = key
        self.moves = ArrivalLog(tables, "_moves", "origin")

    @staticmethod
    def aggregates(day: str) -> tuple[Column, Column]:
        """Return the ``first_day`` and ``origin`` aggregates for rows with a ``batch_time``.

        ``first_day`` is null unless this batch set it, and ``origin`` is null for new keys.
        """
        earliest = F.min(struct(day, "batch_time"))
        first_day = when(earliest["batch_time"] == F.max("batch_time"), earliest[day])
        origin = when(~is_new_group(), F.min(struct("batch_time", day))[day])
        return format_day(first_day).alias("first_day"), format_day(origin).alias(
            "origin"
        )

    def changes(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's deltas to the daily counts of first-seen keys.

        The result has the key, ``dt`` and ``change``: 1 on a key's new first day, and -1 on the
        day it replaces.
        """
        changed_df = updates_df.select(self.key, "first_day", "origin")
        changed_df = changed_df.dropna(subset=[self.key, "first_day"])
        backdated_df = changed_df.dropna(subset="origin")
        history_df = self.moves.of_days(
            self.moves.add(backdated_df, batch_id), before=batch_id
        )
        previous_days_df = history_df.groupBy(self.key).agg(
            F.min("first_day").alias("was")
        )
        decrements_df = backdated_df.join(previous_days_df, self.key, "left").select(
            self.key, coalesce("was", "origin").alias("dt"), lit(-1).alias("change")
        )
        increments_df = changed_df.select(
            self.key, col("first_day").alias("dt"), lit(1).alias("change")
        )
        return union_by_name(increments_df, decrements_df)
