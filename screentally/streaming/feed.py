"""Read source tables as streaming file sources."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, xxhash64

from screentally.errors import ConfigurationError
from screentally.sources.catalog import describe_table
from screentally.sources.files import is_file, qualify_path
from screentally.sources.schemas import conform_to_schema, ddl
from screentally.sources.tables import CATALOG_PREFIX, table_path

FILE_COLUMNS = "root string, folder string, path string, stamp bigint"
# By default, Spark ignores files more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileSource:
    """The location, file format and schema of a source table."""

    spark: SparkSession
    table: str
    location: str
    file_format: str
    schema: str

    @classmethod
    def of(cls, spark: SparkSession, source: str, table: str) -> FileSource:
        """Resolve a table in a source directory or catalog database."""
        if not source.startswith(CATALOG_PREFIX):
            location = qualify_path(spark, table_path(source, table))
            return cls(spark, table, location, "parquet", ddl(table))
        name = f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
        details = describe_table(spark, name)
        stored_as = f"{details.get('provider')} {details.get('serde_library')}".lower()
        file_format = next(
            (fmt for fmt in ("parquet", "orc") if fmt in stored_as), None
        )
        if file_format is None or "location" not in details:
            raise ConfigurationError(
                f"{name} must be a Parquet or ORC table to be followed"
            )
        return cls(
            spark,
            table,
            details["location"],
            file_format,
            spark.table(name).schema.toDDL(),
        )

    def stream(self, max_files_per_trigger: int) -> DataFrame:
        """Stream each file once, oldest first, conformed to the table's declared schema."""
        path = self.location
        if is_file(self.spark, path):
            # Spark can only stream a single file through a glob pattern.
            parent, _, file_name = path.rpartition("/")
            path = f"{parent}/{{{file_name}}}"
        options = {
            "maxFilesPerTrigger": max_files_per_trigger,
            "maxFileAge": _UNLIMITED_FILE_AGE,
        }
        df = self.spark.readStream.load(path, self.file_format, self.schema, **options)
        return conform_to_schema(df, self.table)

    def files(self) -> DataFrame:
        """List the table's files without opening them; ``stamp`` is a hash of size and mtime."""
        files_df = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            lit(self.location).alias("root"),
            regexp_replace("path", "/[^/]*$", "").alias("folder"),
            "path",
            xxhash64("length", "modificationTime").alias("stamp"),
        )


def was_rewritten(previous_files: DataFrame, current_files: DataFrame) -> bool:
    """Compare two file listings and return whether previously read data may have been rewritten.

    Appended files and fully dropped partitions (retention cleanup) do not count as rewrites.
    """
    stale = previous_files.join(current_files, ["path", "stamp"], "left_anti")
    replaced = stale.join(
        current_files.select("folder").distinct(), "folder", "left_semi"
    )
    moved = previous_files.join(
        current_files.select("root").distinct(), "root", "left_anti"
    )
    return not replaced.unionByName(moved).isEmpty()
