"""Compare every job that has a reference SQL query with that query's result in DuckDB."""

from __future__ import annotations

import pytest

from screentally.jobs import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql, run_cases_in_parallel

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def results(request, spark, sources):
    yield from run_cases_in_parallel(
        request, lambda name, kind: JOBS[name](spark, sources[kind]).toArrow()
    )


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, sources, name, kind):
    assert_matches_sql(
        results(name=name, kind=kind), sources[kind], get_reference_sql(JOBS[name])
    )
