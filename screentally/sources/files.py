"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from screentally.errors import DeliveryError


class ManagedFolder:
    """A new, uniquely named directory. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._made = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.cancelDeleteOnExit(self._made)
        self._file_system.delete(self._made, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._made)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no relative segments."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written directory to its final path, so its files become visible together."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_filesystem_and_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise DeliveryError(f"{source} could not be moved to {target}")


def list_child_names(spark: SparkSession, path: str) -> set[str]:
    """Return the names of a directory's direct children, or an empty set if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
