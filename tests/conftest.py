"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from screentally.workspace import Workspace
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import start_session, write_source_tables


class Sources(dict):
    """Source folders keyed by dataset kind. Sample dataset paths are resolved lazily."""

    def __missing__(self, kind: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder of sf0.01 and sf0.1", pytrace=False
            )
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"sample": "sf0.01", "large": "sf0.1"}[kind],
            )
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_source(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=1).all()
    )


@pytest.fixture(scope="session")
def sources(odd_source: str, tmp_path_factory: pytest.TempPathFactory) -> Sources:
    """Return the folders of the ``sample``, ``large``, ``odd`` (edge-case) and ``empty`` data."""
    return Sources(
        odd=odd_source, empty=write_source_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    return Workspace.fresh(spark)
