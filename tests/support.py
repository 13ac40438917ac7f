"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screentally.sources.schemas import SCHEMAS, ddl

# The tests run thousands of tiny queries, so startup and per-query overhead dominate the runtime.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)
_FAST_QUERY_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


class SimulatedCrash(Exception):
    """Raised by a test to simulate a process crash at that point."""


def start_session(
    scratch_dir: Path, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local SparkSession that writes only under ``scratch_dir``.

    The session time zone observes daylight saving time to expose time zone dependencies in
    timestamp logic. Failed tasks are retried, as on a cluster.
    """
    spark = (
        SparkSession.builder.master("local[*,2]")
        .config(map={**_FAST_QUERY_CONF, **(extra_conf or {})})
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(scratch_dir / "shared"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={scratch_dir} {_FAST_JVM_OPTIONS}",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_cases_in_parallel(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` for each selected test in the module that uses the calling fixture.

    A single case is too small to keep the cores busy, so several run concurrently. The yielded
    function takes a case's parameters and returns its result or re-raises its exception.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [
        item.callspec.params for item in test_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=7)
    futures = {frozenset(case.items()): pool.submit(run_case, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from tuples; ``schema`` is a DDL string or a source table name."""
    schema = ddl(schema) if schema in SCHEMAS else schema
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def write_source_tables(
    source_dir: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all source tables as Parquet; those missing from ``tables`` are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            arrow_table(ddl(table), tables.get(table, ())),
            source_dir / f"{table}.parquet",
        )
    return str(source_dir)


def at(text: str) -> datetime:
    """Read a clock time such as ``2020-01-01 20:15``."""
    return datetime.fromisoformat(text)


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan, including full scan details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def list_input_files(df: DataFrame) -> list[Path]:
    """List the local files that a DataFrame reads."""
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the session's current intermediate tables."""
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("screentally_scratch/*/rows")
    )


def run_duckdb_query(source_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the source tables in ``source_dir``."""
    with duckdb.connect() as connection:
        # Spark applies Unicode's full case mapping, in which one letter can become two.
        connection.execute(
            "CREATE MACRO upper(value) AS ucase(replace(value, 'ß', 'ss'))"
        )
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual_rows = _sort_rows(
        actual.collect() if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:5],
        expected_rows[len(actual_rows) :][:5],
    )


def assert_matches_sql(
    actual: DataFrame | pa.Table, source_dir: Path | str, sql: str
) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_duckdb_query(source_dir, sql)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows(to_tuples(actual_table), to_tuples(expected_table))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-7, abs=1e-10) if isinstance(value, float) else value
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
