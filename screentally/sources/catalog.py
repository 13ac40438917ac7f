"""Read from and write to catalog tables.

Every writer creates a missing table as Parquet, matches columns to an existing table by name,
compresses with Snappy unless the table specifies its own codec, and returns the stored table in
the column order of the input DataFrame.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import collect_set, struct

from screentally.errors import SchemaError
from screentally.functions.days import DayRange
from screentally.session import settings

logger = logging.getLogger(__name__)

# Write overhead is per file, so keep small partitions spread across all cores.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
_DYNAMIC_OVERWRITE_CONF = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "hive.exec.dynamic.partition.mode": "nonstrict",
}
_SNAPPY_CONF = {
    f"spark.sql.{fmt}.compression.codec": "snappy" for fmt in ("parquet", "orc")
}


def read_table(
    spark: SparkSession,
    table: str,
    days: DayRange | None = None,
    day_column: str = "dt",
) -> DataFrame:
    """Read a table or view, optionally filtered to a date range.

    The file listing is refreshed, so an empty or missing partition directory yields no rows. A file
    deleted while the job runs still fails it, since skipping the file would give wrong totals.
    """
    spark.catalog.refreshTable(table)
    df = spark.table(table)
    return df if days is None else df.where(days.covers(day_column))


def create_table(
    spark: SparkSession, table: str, schema: str, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty Snappy-compressed Parquet table if it does not exist."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({schema}) "
        f"USING parquet OPTIONS (compression 'snappy') {partition_clause}"
    )


def append_rows(df: DataFrame, table: str) -> DataFrame:
    """Append rows to a table. Not idempotent: reruns add duplicates; see :func:`replace_days`."""
    _insert(_align_columns_to_table(df, table), table, overwrite=False)
    return _read_back(df, table)


def replace_table(
    df: DataFrame, table: str, day_column: str | None = None
) -> DataFrame:
    """Overwrite the entire table with ``df``, partitioned by ``day_column`` if given."""
    if day_column is not None:
        return replace_days(
            df, table, _list_day_partitions(df, table, day_column), day_column
        )
    aligned_df = _align_columns_to_table(df, table)
    _require_partitioning(df.sparkSession, table, [])
    _insert(aligned_df, table, overwrite=True)
    return _read_back(df, table)


def replace_days(
    df: DataFrame, table: str, days: Iterable[str] = (), day_column: str = "dt"
) -> DataFrame:
    """Overwrite the daily partitions present in ``df``.

    Partitions in ``days`` that have no rows in ``df`` are dropped; all others are unchanged. The
    old partitions remain readable until the new ones are fully computed.
    """
    spark = df.sparkSession
    existing_days = _list_day_partitions(df, table, day_column)
    written_days = {str(day) for (day,) in replace_partitions(df, table, [day_column])}
    for day in sorted(existing_days.intersection(days) - written_days):
        spark.sql(
            f"ALTER TABLE {table} DROP PARTITION ({day_column} = :day)", {"day": day}
        )
        logger.info("%s no longer has rows for %s", table, day)
    return _read_back(df, table)


def replace_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str]
) -> list[Row]:
    """Overwrite the partitions present in ``df`` and return their partition values.

    Rows are rebalanced first, so a small partition becomes one file and a large one is split.
    """
    return _write_partitions(df, table, partition_by, overwrite=True)


def append_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str]
) -> list[Row]:
    """Like :func:`replace_partitions`, but append to the partitions instead of overwriting."""
    return _write_partitions(df, table, partition_by, overwrite=False)


def describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return the catalog metadata for a table or view."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0])


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the names of a table's partition columns."""
    return describe_table(spark, table).get("partition_columns", [])


def get_table_property(spark: SparkSession, table: str, key: str) -> int | None:
    """Return an integer property written by :func:`set_table_property`, or ``None`` if unset."""
    value = describe_table(spark, table).get("table_properties", {}).get(key)
    return None if value is None else int(value)


def set_table_property(spark: SparkSession, table: str, key: str, value: int) -> None:
    """Set an integer table property in a single catalog operation."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{key}' = '{value:d}')")


def partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """List a partitioned table's partitions from the catalog as column-to-value mappings."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [
        dict(map(unquote, part.split("=")) for part in row[0].split("/"))
        for row in rows
    ]


def _write_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str], overwrite: bool
) -> list[Row]:
    aligned_df = _align_columns_to_table(df, table, partition_by).hint(
        "rebalance", *partition_by
    )
    _require_partitioning(df.sparkSession, table, partition_by)
    metrics = Observation()
    observed_df = aligned_df.observe(
        metrics, collect_set(struct(*partition_by)).alias("all")
    )
    with settings(df.sparkSession, PARALLEL_WRITE_CONF):
        _insert(observed_df, table, overwrite)
    return list(metrics.get["all"])


def _align_columns_to_table(
    df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Reorder columns to match the table, because Spark inserts by position."""
    spark = df.sparkSession
    create_table(spark, table, df.schema.toNullable().toDDL(), partition_by)
    target_cols = spark.table(table).columns
    if sorted(target_cols) != sorted(df.columns):
        raise SchemaError(
            f"{table} has the columns {target_cols}, but the rows have {df.columns}"
        )
    return df.select(*target_cols)


def _require_partitioning(
    spark: SparkSession, table: str, expected: Sequence[str]
) -> None:
    actual = partition_columns(spark, table)
    if actual != list(expected):
        raise SchemaError(
            f"{table} is partitioned by {actual}, but the job needs {list(expected)}"
        )


def _insert(df: DataFrame, table: str, overwrite: bool) -> None:
    with settings(df.sparkSession, _SNAPPY_CONF | _DYNAMIC_OVERWRITE_CONF):
        df.write.insertInto(table, overwrite)
    logger.info("%s %s", "replaced rows of" if overwrite else "appended to", table)


def _list_day_partitions(df: DataFrame, table: str, day_column: str) -> set[str]:
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        return set()
    _require_partitioning(spark, table, [day_column])
    return {spec[day_column] for spec in partitions(spark, table)}


def _read_back(df: DataFrame, table: str) -> DataFrame:
    return df.sparkSession.table(table).select(*df.columns)
