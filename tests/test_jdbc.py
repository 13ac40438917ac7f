"""Tests for JDBC access to the reporting database, run against an embedded database."""

from __future__ import annotations

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import lit

from screentally.errors import ConfigurationError, DeliveryError
from screentally.session import settings
from screentally.sources import jdbc
from screentally.sources.jdbc import Database
from tests.support import assert_rows, create_df, get_physical_plan

SCHEMA = "dt string, title string, amount decimal(28,2)"
ROWS = [("2020-01-01", '跳棋 🎮 "Café"', Decimal("0.10")), ("2020-01-02", None, None)]


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark)


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS)


def list_table_names(database: Database) -> list[str]:
    tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    return [name.lower() for (name,) in tables_df.collect()]


def simulate_duplicate_commits(monkeypatch, times: int) -> None:
    """Make the next ``times`` appends commit twice, simulating a task retried after its commit."""
    original_save = Database._save
    remaining = iter(range(times))

    def save_with_duplicates(self, rows, table, mode, keys):
        original_save(self, rows, table, mode, keys)
        if mode == "append" and next(remaining, None) is not None:
            original_save(self, rows, table, mode, keys)

    monkeypatch.setattr(Database, "_save", save_with_duplicates)


def test_append_matches_columns_by_name_and_preserves_values(database, rows):
    database.append(rows, "report")
    database.append(rows.select(*reversed(rows.columns)), "report")
    assert_rows(database.read("report"), ROWS * 2)
    assert list_table_names(database) == ["report"]


def test_overwrite_replaces_rows_and_updates_schema_if_needed(database, rows):
    database.overwrite(rows, "report")
    database.overwrite(rows.limit(1), "report")
    assert_rows(database.read("report"), ROWS[:1])
    database.overwrite(rows.select("dt"), "report")
    assert_rows(database.read("report"), [row[:1] for row in ROWS])


def test_upsert_updates_and_inserts_idempotently(spark, database, rows):
    changes = [("2020-01-02", "restated", Decimal("2.00")), ("2020-01-03", "", None)]
    database.upsert(rows, "report", ["dt"])
    for _ in range(2):
        database.upsert(create_df(spark, SCHEMA, changes), "report", ["dt"])
    assert_rows(database.read("report"), ROWS[:1] + changes)


def test_seed_populates_table_only_when_empty(database, rows):
    for seed_df in (rows.limit(0), rows, rows.limit(1)):
        database.seed(seed_df, "report")
    assert_rows(database.read("report"), ROWS)


def test_task_retry_does_not_duplicate_rows(database, rows, monkeypatch):
    simulate_duplicate_commits(monkeypatch, times=1)
    database.append(rows, "report")
    assert_rows(database.read("report"), ROWS)


def test_failed_write_leaves_table_unchanged(database, rows, monkeypatch):
    database.upsert(rows, "report", ["dt"])
    with pytest.raises(Py4JJavaError, match="unknown"):
        database.upsert(rows.withColumn("unknown", lit(1)), "report", ["dt"])
    simulate_duplicate_commits(monkeypatch, times=jdbc.MAX_STAGING_ATTEMPTS)
    with pytest.raises(DeliveryError):
        database.overwrite(rows.limit(1), "report")
    assert_rows(database.read("report"), ROWS)
    assert list_table_names(database) == ["report"]


def test_write_uses_one_driver_connection_and_closes_it(database, rows, monkeypatch):
    original_connect = Database._connect
    connections = []

    def connect_and_record(self):
        connections.append(original_connect(self))
        return connections[-1]

    monkeypatch.setattr(Database, "_connect", connect_and_record)
    database.upsert(rows, "report", ["dt"])
    assert_rows(database.read_day("report", "dt", "2020-01-01"), ROWS[:1])
    assert [connection.isClosed() for connection in connections] == [True]


def test_read_matching_pushes_down_filter_and_returns_exact_matches(spark, database):
    titles = ["a_%", "a_% ", "A_%", "ab%", None]
    database.append(create_df(spark, "title string", zip(titles)), "titles")
    matching_df = database.read_matching("titles", {"title": "a_%"})
    assert_rows(matching_df, [("a_%",)])
    assert "*StringStartsWith(title" in get_physical_plan(matching_df)


def test_connection_settings_come_from_spark_conf_and_are_omitted_from_repr(spark):
    # The URL and password are dummy values for this test.
    options = {"url": "jdbc:example://reports.invalid/tv", "password": "made-up"}
    with settings(
        spark, {jdbc.SETTING_PREFIX + key: value for key, value in options.items()}
    ):
        database = Database.configured(spark)
    assert {"url": database.url, **database.properties} == options
    assert not any(value in repr(database) for value in options.values())


def test_jdbc_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "is_local", lambda _: False)
    with pytest.raises(ConfigurationError, match="jdbc.url"):
        Database.configured(spark)
