"""Job discovery and lookup of each job's reference SQL."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("screentally.plans", "screentally.streaming", "screentally.models")
_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Job]:
    """Return all ``run_...`` functions, keyed by name without the prefix."""
    jobs = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if name.startswith(_JOB_PREFIX):
                    jobs[name.removeprefix(_JOB_PREFIX)] = job
    return dict(sorted(jobs.items()))


def get_job_description(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def describe(job: Job) -> str:
    """Return a job's docstring followed by its arguments and their defaults."""
    defaults = [
        f"  {name} = {value!r}" for name, value in (job.__kwdefaults__ or {}).items()
    ]
    return "\n".join([inspect.getdoc(job), "", "Arguments:", "  source", *defaults])


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job run with default arguments, if one exists."""
    package = job.__module__.rpartition(".")[0]
    sql_file = (
        resources.files(package) / f"{job.__name__.removeprefix(_JOB_PREFIX)}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
