"""Helpers for creating a Spark session and sharing it between the steps of a job."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass
class _ConfOverride:
    """The original value of an overridden config key and the override's reference count."""

    earlier: str | None
    users: int = 0


# Keyed by the JVM session, since multiple Python objects can wrap the same one.
_overrides: dict[tuple[JavaObject, str], _ConfOverride] = {}
_lock = threading.Lock()


def build_session(app_name: str, *, hive: bool = False) -> SparkSession:
    """Get or create a session; master, memory and shuffle partitions come from the deployment."""
    builder = SparkSession.builder.appName(app_name)
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark SQL config within a ``with`` block and restore the original values on exit.

    Config is session-wide. Blocks in different threads may overlap as long as they set the same
    values; a key is restored when the last block that uses it exits.
    """
    with ExitStack() as stack:
        for key, value in values.items():
            stack.enter_context(_override_conf(spark, key, value))
        yield


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item concurrently in the caller's job group and return the results.

    Calls must be independent. Once a failure is detected, calls that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    override_key = (spark._jsparkSession, key)
    with _lock:
        override = _overrides.get(override_key) or _ConfOverride(
            spark.conf.get(key, None)
        )
        spark.conf.set(key, value)
        override.users += 1
        _overrides[override_key] = override
    try:
        yield
    finally:
        with _lock:
            override.users -= 1
            if not override.users:
                del _overrides[override_key]
                if override.earlier is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, override.earlier)
