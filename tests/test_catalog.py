"""Tests for reading sources and writing catalog tables and daily partition directories."""

from __future__ import annotations

from pathlib import Path

import pyarrow.orc as orc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error

from screentally.errors import SchemaError
from screentally.functions.days import DayRange
from screentally.sources.catalog import (
    append_rows,
    read_table,
    replace_days,
    replace_table,
)
from screentally.sources.day_folders import DayFolders
from screentally.sources.schemas import conform_to_schema, ddl, require_schema
from screentally.sources.tables import load
from tests.rows import play
from tests.support import assert_rows, at, list_input_files, create_df

SCHEMA = "dt string, n bigint"
DAYS = DayRange("2020-01-01", "2020-01-03")
INITIAL_LOAD = [(day, 1) for day in DAYS.each()]


def test_append_follows_table_column_order_and_uses_snappy(spark, workspace):
    table = workspace.table("existing")
    spark.sql(f"CREATE TABLE {table} (open_id string, dt string) USING orc")
    df = create_df(spark, "dt string, open_id string", [("2020-01-01", "A")])
    append_rows(df, table)
    append_rows(df, table)
    assert_rows(spark.table(table), [("A", "2020-01-01")] * 2)
    assert {
        orc.ORCFile(file).compression for file in list_input_files(spark.table(table))
    } == {"SNAPPY"}


def test_new_table_uses_snappy_regardless_of_session_codec(spark, workspace):
    spark.conf.set("spark.sql.parquet.compression.codec", "gzip")
    try:
        stored_df = append_rows(
            create_df(spark, SCHEMA, INITIAL_LOAD), workspace.table("new")
        )
        assert spark.conf.get("spark.sql.parquet.compression.codec") == "gzip"
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    for file in list_input_files(stored_df):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_schema_or_partitioning_mismatch_leaves_table_unchanged(spark, workspace):
    table = workspace.table("flat")
    df = create_df(spark, SCHEMA, INITIAL_LOAD)
    append_rows(df, table)
    with pytest.raises(SchemaError, match="columns"):
        append_rows(df.withColumnRenamed("n", "other"), table)
    with pytest.raises(SchemaError, match="partitioned"):
        replace_days(df.limit(1), table)
    assert_rows(spark.table(table), INITIAL_LOAD)


def test_replace_days_clears_target_partitions_without_rows_and_preserves_others(
    spark, workspace
):
    table = workspace.table("daily")
    replace_days(create_df(spark, SCHEMA, INITIAL_LOAD), table)
    untouched_files = [
        file
        for file in list_input_files(spark.table(table))
        if "dt=2020-01-01" in file.parts
    ]
    rerun_df = create_df(spark, SCHEMA, [("2020-01-03", 2)])
    stored_df = replace_days(
        rerun_df, table, ["2020-01-02", "2020-01-03", "2020-01-04"]
    )
    assert_rows(stored_df, [("2020-01-01", 1), ("2020-01-03", 2)])
    assert untouched_files and set(untouched_files) < set(list_input_files(stored_df))
    assert_rows(replace_table(rerun_df, table, day_column="dt"), [("2020-01-03", 2)])


def test_failed_overwrite_leaves_existing_partitions_readable(spark, workspace):
    table = workspace.table("daily")
    df = create_df(spark, SCHEMA, INITIAL_LOAD)
    replace_days(df, table)
    failing_df = df.repartition(2).withColumn("n", raise_error(col("dt")).cast("long"))
    with pytest.raises(SparkRuntimeException):
        replace_days(failing_df, table, DAYS.each())
    assert_rows(read_table(spark, table).select("dt", "n"), INITIAL_LOAD)


def test_casts_string_columns_and_reports_schema_mismatches(spark):
    raw_df = create_df(
        spark, "pay_time string, flag string", [("2020-01-01 20:15:00", "0"), ("", "x")]
    )
    conformed_df = conform_to_schema(raw_df, "movie_orders", ["pay_time", "flag"])
    assert conformed_df.columns == raw_df.columns
    assert_rows(conformed_df, [(at("2020-01-01 20:15"), 0), (None, None)])
    with pytest.raises(SchemaError, match="appcode"):
        conform_to_schema(raw_df, "movie_orders")
    with pytest.raises(SchemaError, match="dur is string"):
        require_schema(
            create_df(spark, "plays", []).withColumn("dur", lit("60")), "plays"
        )


def test_day_folders_archive_idempotently_and_prune_partitions(spark, tmp_path):
    archive = DayFolders(spark, str(tmp_path / "plays"), ddl("plays"), "partition_day")
    expected = [
        play(None, None, start_time=at("2019-03-10 02:30:00.000001")),
        *[play("TV")] * 2,
    ]
    plays_df = create_df(spark, "plays", [*expected, play("TV", day="2019-12-31")])
    for _ in range(2):
        archive.add(plays_df, DayRange("2019-12-31", "2020-01-02"))

    actual_df = archive.read(DAYS).select(*plays_df.columns)
    assert_rows(actual_df, expected)
    assert {file.parent.name for file in list_input_files(actual_df)} == {
        "partition_day=2020-01-01"
    }
    assert {orc.ORCFile(file).compression for file in list_input_files(actual_df)} == {
        "SNAPPY"
    }
    assert not any(Path(archive.root, "partition_day=2020-01-02").iterdir())
    for day in ("2020-01-02", "2020-01-03"):
        assert archive.read(DayRange.single(day)).isEmpty()

    archive.add(create_df(spark, "plays", [play("late", day="2020-01-02")]), DAYS)
    assert_rows(archive.read(DayRange.single("2020-01-02")).select("mac"), [("late",)])
