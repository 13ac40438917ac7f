"""Tests for the CLI and the five daily reports it runs."""

from __future__ import annotations

import pytest

from screentally import cli
from screentally.jobs import discover_jobs
from tests.rows import DAY, movie_order, vip_order, member
from tests.support import to_tuples, write_source_tables

DATE_RANGE_ARGS = ["--start", DAY, "--end", "2020-01-02"]


@pytest.fixture
def source(spark, tmp_path) -> str:
    tables = {
        "cohort_days": [member(DAY, "a")],
        "movie_orders": [movie_order("A", DAY)],
        "vip_orders": [vip_order("A", DAY, "V1")],
    }
    return write_source_tables(tmp_path / "source", tables)


def test_lists_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(discover_jobs())
    assert all(description.endswith(".") for description in listed_jobs.values())


@pytest.mark.parametrize(
    "words",
    [
        ["reports", "no_such_report", *DATE_RANGE_ARGS],
        ["reports", "--start", "2020-02-30", "--end", "2020-03-01"],
        ["reports"],
        ["run", "no_such_job"],
        ["run", "dedup_plays", "--replace"],
    ],
)
def test_rejects_invalid_commands_before_starting_spark(words, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit) as exc_info:
        raise SystemExit(cli.main([*words, "--source", "unread"]))
    assert exc_info.value.code in (1, 2)
