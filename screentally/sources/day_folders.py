"""Date-partitioned ORC archives for data stored outside the catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from screentally.functions.days import DayRange
from screentally.session import settings
from screentally.sources.catalog import PARALLEL_WRITE_CONF
from screentally.sources.files import list_child_names, make_folder


@dataclass(frozen=True)
class DayFolders:
    """Partition directories at ``<root>/<day_column>=<day>``, read with an explicit ``schema``."""

    spark: SparkSession
    root: str
    schema: str
    day_column: str

    def add(self, df: DataFrame, days: DayRange) -> None:
        """Write ``df`` to the archive, overwriting the daily partitions it contains.

        Missing partitions in ``days`` are created as empty directories, which tells readers that
        the day was processed but has no data yet.
        """
        writer = df.hint("rebalance", self.day_column).write.partitionBy(
            self.day_column
        )
        with settings(self.spark, PARALLEL_WRITE_CONF):
            dynamic_writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            dynamic_writer.orc(self.root, compression="snappy")
        for dir_name in self._names(days) - list_child_names(self.spark, self.root):
            make_folder(self.spark, f"{self.root}/{dir_name}")

    def read(self, days: DayRange) -> DataFrame:
        """Read ``days`` without listing other partitions; empty or missing ones yield no rows."""
        existing_dirs = sorted(
            self._names(days) & list_child_names(self.spark, self.root)
        )
        if not existing_dirs:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.orc([f"{self.root}/{dir_name}" for dir_name in existing_dirs])

    def _names(self, days: DayRange) -> set[str]:
        return {f"{self.day_column}={day}" for day in days.each()}
