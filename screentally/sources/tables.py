"""Resolve and load source tables.

A *source* is either a directory with one ``<table>.parquet`` per table, or ``catalog:<database>``
for a catalog database containing tables or views with those names.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from screentally.sources.catalog import partition_columns, read_table
from screentally.sources.files import qualify_path
from screentally.sources.schemas import conform_to_schema, ddl
from screentally.workspace import Workspace

CATALOG_PREFIX = "catalog:"

# Maps each of a job's input tables to its required columns.
RequiredColumns = Mapping[str, Sequence[str]]

_registration_lock = threading.Lock()


def read_raw_table(
    spark: SparkSession, source: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read a source table without enforcing its schema.

    An empty directory yields an empty DataFrame with ``schema``, defaulting to the declared schema.
    """
    if source.startswith(CATALOG_PREFIX):
        return read_table(spark, f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    try:
        return spark.read.parquet(table_path(source, table))
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema or ddl(table)).parquet(
            table_path(source, table)
        )


def load(
    spark: SparkSession, source: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a source table with its declared types, validating that the requested columns exist."""
    return conform_to_schema(read_raw_table(spark, source, table), table, columns)


def load_from_catalog(
    spark: SparkSession, source: str, inputs: RequiredColumns
) -> list[DataFrame]:
    """Read each table's required columns through the catalog, in the order of ``inputs``."""
    source = register_in_catalog(spark, source, inputs)
    return [load(spark, source, table, columns) for table, columns in inputs.items()]


def register_in_catalog(spark: SparkSession, source: str, tables: Iterable[str]) -> str:
    """Return a catalog source for ``tables``, registering a directory's files as external tables.

    A directory always maps to the same database, so reruns add no new catalog entries.
    """
    if source.startswith(CATALOG_PREFIX):
        return source
    database = (
        "screentally_"
        + hashlib.sha256(qualify_path(spark, source).encode()).hexdigest()[:16]
    )
    with _registration_lock:
        if not spark.catalog.databaseExists(database):
            Workspace.fresh(spark, database)
        for table in tables:
            full_name, schema = (
                f"{database}.{table}",
                read_raw_table(spark, source, table).schema,
            )
            if (
                spark.catalog.tableExists(full_name)
                and spark.table(full_name).schema != schema
            ):
                spark.sql(f"DROP TABLE {full_name}")
            if not spark.catalog.tableExists(full_name):
                location = qualify_path(spark, table_path(source, table))
                spark.catalog.createTable(full_name, location, "parquet", schema)
            if partition_columns(spark, full_name):
                spark.catalog.recoverPartitions(full_name)
    return CATALOG_PREFIX + database


def table_path(source_dir: str, table: str) -> str:
    """Return the path of a table within a source directory."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"
