"""Storage for job tables, files and intermediate results."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from screentally.errors import ConfigurationError
from screentally.session import settings
from screentally.sources.files import ManagedFolder, list_child_names

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are safe to clean up once the table they feed has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder all executors can access: the checkpoint directory, or else the warehouse."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a temporary folder on shared storage, deleted on application exit at the latest."""
    folder = ManagedFolder(spark, f"{get_shared_folder(spark)}/screentally_scratch")
    folder.remove_at_exit()
    return folder


class Scratch:
    """Context manager for intermediate tables on shared storage, which are deleted on exit.

    Writing a DataFrame and reading it back truncates its lineage in a way that survives executor
    loss, and gives the query planner accurate size statistics.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        folder = create_scratch_folder(self.spark)
        path = f"{folder.path}/rows"
        with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression="zstd")
        stored_df = self.spark.read.schema(df.schema).parquet(path)
        self._folders[stored_df] = folder
        return stored_df

    def store_observed(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :meth:`store`, but also return aggregate metrics observed during the write."""
        observation = Observation()
        aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
        return self.store(df.observe(observation, *aliased_metrics)), observation.get

    def store_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`store`, but also return the row count."""
        stored_df, metrics = self.store_observed(df, size=count(lit(1)))
        return stored_df, metrics["size"]

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files backing DataFrames stored here. They must not be read afterwards."""
        for df in dfs:
            self._folders.pop(df).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a returned plan depends on, until the application exits."""
    return Scratch(df.sparkSession).store(df)


@dataclass(frozen=True)
class Workspace:
    """A catalog database for a job's tables, with a subfolder for non-table files."""

    spark: SparkSession
    database: str
    root: str

    @classmethod
    def open(cls, spark: SparkSession, database: str) -> Workspace:
        """Open or create a persistent database, so that later runs resume from stored state.

        This also requires a persistent catalog. Orphaned files whose database is missing from the
        catalog are rejected, because a job would treat its input as processed and return nothing.
        """
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
        if not spark.catalog.databaseExists(database) and list_child_names(
            spark, folder
        ):
            raise ConfigurationError(
                f"{folder} has files, but the catalog has no {database}"
            )
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
        return cls(spark, database, spark.catalog.getDatabase(database).locationUri)

    @classmethod
    def fresh(cls, spark: SparkSession, database: str | None = None) -> Workspace:
        """Create an empty database for a single run; its files are deleted on application exit."""
        database = database or f"screentally_{uuid.uuid4().hex[:16]}"
        spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
            {"name": database, "folder": create_scratch_folder(spark).path},
        )
        return cls(spark, database, spark.catalog.getDatabase(database).locationUri)

    def table(self, name: str) -> str:
        """Return the qualified name of one of the workspace's tables."""
        return f"{self.database}.{name}"

    def path(self, *parts: str) -> str:
        """Return a folder path for non-table files such as models, checkpoints and archives."""
        return "/".join([self.root, "files", *parts])
