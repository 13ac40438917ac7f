"""Tests for the shared folder, workspaces and temporary session settings."""

from __future__ import annotations

from copy import copy
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from screentally.errors import ConfigurationError
from screentally.session import settings
from screentally.workspace import (
    SHARED_FOLDER_SETTING,
    Scratch,
    Workspace,
    get_shared_folder,
)
from tests.support import (
    SimulatedCrash,
    assert_rows,
    list_input_files,
    get_physical_plan,
)


def test_rows_are_materialized_in_shared_folder_despite_task_failures(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the task is lost after producing its rows")

    df = spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    materialized_df, row_count = Scratch(spark).store_counted(df)
    assert row_count == 100
    assert_rows(materialized_df, zip(range(100)))
    assert "MapInArrow" not in get_physical_plan(materialized_df)
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        file.is_relative_to(shared_folder) for file in list_input_files(materialized_df)
    )


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    with pytest.raises(SimulatedCrash), Scratch(spark) as scratch:
        first_df, second_df = (scratch.store(spark.range(3)) for _ in range(2))
        first_file = list_input_files(first_df)[0]
        second_file = list_input_files(second_df)[0]
        scratch.release(first_df)
        assert not first_file.parent.parent.exists() and second_file.exists()
        raise SimulatedCrash
    assert not second_file.exists()


def test_shared_folder_falls_back_to_warehouse_without_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/w/"}, sparkContext=context
    )
    assert get_shared_folder(session) == "hdfs:/w"


def test_reopening_workspace_requires_catalog_entry(spark):
    assert Workspace.open(spark, "kept") == Workspace.open(spark, "kept")
    warehouse = Path(urlparse(spark.conf.get("spark.sql.warehouse.dir")).path)
    (warehouse / "forgotten.db" / "files").mkdir(parents=True)
    with pytest.raises(ConfigurationError, match="forgotten"):
        Workspace.open(spark, "forgotten")


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    key = "spark.screentally.example"
    first_ctx, second_ctx = (
        settings(session, {key: "on"}) for session in (spark, copy(spark))
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "on"
    assert spark.conf.get(key, None) is None
