"""JDBC access to the reporting database.

Spark commits a JDBC write per task, so a failed or retried task can leave missing or duplicate
rows. Every write here therefore goes to a staging table first, has its row count validated, and is
then published in a single transaction.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from screentally.errors import ConfigurationError, DeliveryError
from screentally.functions.days import DayRange, parse_day
from screentally.session import is_local
from screentally.workspace import Scratch

logger = logging.getLogger(__name__)

SETTING_PREFIX = "spark.screentally.jdbc."
MAX_CONNECTIONS = 8
MAX_STAGING_ATTEMPTS = 3
KEY_TYPE = "VARCHAR(255)"


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as ``user`` and ``password``."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database configured by the session's ``spark.screentally.jdbc.*`` settings.

        If no URL is set, a local session falls back to a new embedded database. A cluster session
        raises an error instead, because its executors could not access that database.
        """
        options = {
            key.removeprefix(SETTING_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTING_PREFIX)
        }
        if "url" in options:
            return cls(spark, options.pop("url"), options)
        if not is_local(spark):
            raise ConfigurationError(
                f"set {SETTING_PREFIX}url to the reporting database"
            )
        return cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return an empty, process-local in-memory database for testing jobs."""
        return cls(
            spark, f"jdbc:derby:memory:screentally_{uuid.uuid4().hex};create=true"
        )

    def read(self, table: str, **options: str) -> DataFrame:
        """Read a table, passing ``options`` to Spark, e.g. to partition a large read."""
        return self.spark.read.jdbc(
            self.url, table, properties={**self.properties, **options}
        )

    def query(self, sql: str, **options: str) -> DataFrame:
        """Push a ``SELECT`` down to the database and return its result."""
        return self.read(f"({sql}) AS selected", **options)

    def read_matching(self, table: str, filters: Mapping[str, object]) -> DataFrame:
        """Read the rows whose columns equal the values in ``filters``.

        String filters are pushed down as ``LIKE``, which also works on long-text columns, then
        rechecked byte for byte in Spark, since databases may ignore case or trailing spaces.
        """
        df = self.read(table)
        dtypes = dict(df.dtypes)
        for name, value in filters.items():
            column = col(name)
            if dtypes[name] == "string":
                is_exact_match = column.cast("binary") == lit(value).cast("binary")
                df = df.where(column.startswith(value) & is_exact_match)
            else:
                df = df.where(column == value)
        return df

    def read_day(self, table: str, day_column: str, day: str) -> DataFrame:
        """Read one ``yyyy-MM-dd`` day, using a subquery to push the filter down to the database."""
        (column,) = self._quoted([day_column])
        return self.query(f"SELECT * FROM {table} WHERE {column} = '{parse_day(day)}'")

    def seed(self, df: DataFrame, table: str, keys: Sequence[str] = ()) -> None:
        """Load ``df`` into a table only if the table is missing or empty."""
        self._prepare(df, table, keys)
        with closing(self._connect()) as connection:
            is_empty = _query_scalar(connection, f"SELECT 1 FROM {table}") is None
        if is_empty:
            self.append(df, table, keys)

    def append(self, df: DataFrame, table: str, keys: Sequence[str] = ()) -> None:
        """Append ``df`` to a table, matching columns by name and creating the table if needed.

        ``keys`` lists the non-null columns that a later :meth:`upsert` will match on.
        """
        with self._staged(df, keys) as staging:
            self._prepare(df, table, keys)
            staging.publish(table)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Overwrite a table with ``df``, recreating the table if its column names differ."""
        with self._staged(df, ()) as staging:
            self._prepare(df, table, ())
            if set(self.read(table).columns) != set(df.columns):
                self._save(df.limit(0), table, "overwrite", ())
            staging.publish(table, f"DELETE FROM {table}")

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Upsert ``df`` into a table, replacing rows that match on ``keys`` and inserting the rest."""
        key_condition = " AND ".join(
            f"s.{key} = {table}.{key}" for key in self._quoted(keys)
        )
        with self._staged(df, keys) as staging:
            self._prepare(df, table, keys)
            exists_in_staging = (
                f"EXISTS (SELECT 1 FROM {staging.name} s WHERE {key_condition})"
            )
            staging.publish(table, f"DELETE FROM {table} WHERE {exists_in_staging}")

    def replace_days(
        self, df: DataFrame, table: str, day_column: str, days: DayRange
    ) -> None:
        """Delete all rows in the ``days`` range, even days absent from ``df``, then insert ``df``."""
        (column,) = self._quoted([day_column])
        with self._staged(df, [day_column]) as staging:
            self._prepare(df, table, [day_column])
            delete_sql = f"DELETE FROM {table} WHERE {column} BETWEEN '{days.start}' AND '{days.end}'"
            staging.publish(table, delete_sql)

    def _save(self, df: DataFrame, table: str, mode: str, keys: Sequence[str]) -> None:
        options = {"numPartitions": str(MAX_CONNECTIONS), **self.properties}
        string_keys = [
            name for name, dtype in df.dtypes if name in keys and dtype == "string"
        ]
        if string_keys:
            options["createTableColumnTypes"] = ", ".join(
                f"{key} {KEY_TYPE}" for key in string_keys
            )
        df.write.jdbc(self.url, table, mode, options)

    def _prepare(self, df: DataFrame, table: str, keys: Sequence[str]) -> None:
        """Create ``table`` with the schema of ``df`` if it does not exist."""
        self._save(df.limit(0), table, "ignore", keys)

    @contextmanager
    def _staged(self, df: DataFrame, keys: Sequence[str]) -> Iterator[_StagingTable]:
        """Yield a new staging table containing each row exactly once, and drop it on exit.

        ``df`` is materialized first, so that no connection sits idle during a long job.
        """
        name = f"staging_{uuid.uuid4().hex[:16]}"
        with Scratch(self.spark) as scratch:
            materialized_df, row_count = scratch.store_counted(df)
            self._prepare(materialized_df, name, keys)
            with closing(self._connect()) as connection:
                staging = _StagingTable(
                    connection, name, ", ".join(self._quoted(df.columns))
                )
                try:
                    self._fill(staging, materialized_df, row_count, keys)
                    yield staging
                finally:
                    staging.execute(f"DROP TABLE {name}")

    def _fill(
        self, staging: _StagingTable, df: DataFrame, size: int, keys: Sequence[str]
    ) -> None:
        for _ in range(MAX_STAGING_ATTEMPTS):
            self._save(df, staging.name, "append", keys)
            if staging.count() == size:
                return
            logger.warning(
                "%s does not hold the %d rows that were sent", staging.name, size
            )
            staging.execute(f"DELETE FROM {staging.name}")
        raise DeliveryError("the database kept holding other rows than were sent")

    def _quoted(self, columns: Sequence[str]) -> list[str]:
        """Quote column names using Spark's JDBC dialect for this database."""
        dialect = getattr(
            self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(self.url)
        return [dialect.quoteIdentifier(name) for name in columns]

    def _connect(self) -> JavaObject:
        """Open a raw JDBC connection for statements that Spark's writer cannot execute.

        Spark always connects before this is called, so the JDBC driver is already registered.
        """
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return java.sql.DriverManager.getConnection(self.url, properties)


@dataclass(frozen=True)
class _StagingTable:
    """A staging table, its quoted ``columns``, and the connection used to publish it."""

    connection: JavaObject
    name: str
    columns: str

    def count(self) -> int:
        """Return the number of staged rows."""
        return _query_scalar(self.connection, f"SELECT COUNT(*) FROM {self.name}")

    def publish(self, table: str, *before: str) -> None:
        """Run the ``before`` statements and insert staged rows into ``table`` in one transaction."""
        insert_sql = f"INSERT INTO {table} ({self.columns}) SELECT {self.columns} FROM {self.name}"
        self.execute(*before, insert_sql)
        logger.info("delivered rows to %s", table)

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        self.connection.setAutoCommit(False)
        try:
            with closing(self.connection.createStatement()) as jdbc_statement:
                for sql in statements:
                    jdbc_statement.executeUpdate(sql)
            self.connection.commit()
        except BaseException:
            self.connection.rollback()
            raise
        self.connection.setAutoCommit(True)


def _query_scalar(connection: JavaObject, sql: str) -> int | None:
    with closing(connection.createStatement()) as jdbc_statement:
        jdbc_statement.setMaxRows(1)
        result_set = jdbc_statement.executeQuery(sql)
        return result_set.getLong(1) if result_set.next() else None
