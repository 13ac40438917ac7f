"""Command-line interface to list or describe jobs, run the daily reports, or run a single job."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from screentally.errors import ConfigurationError, ScreentallyError
from screentally.functions.days import DayRange, parse_day
from screentally.jobs import Job, discover_jobs, describe, get_job_description
from screentally.plans.reports import REPORTS, run_all_reports
from screentally.session import build_session
from screentally.sources.catalog import replace_table
from screentally.sources.jdbc import Database
from screentally.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    jobs = discover_jobs()
    args = build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{get_job_description(job)}")
        return 0
    if args.command == "describe":
        print(describe(jobs[args.job]))
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("screentally").setLevel(logging.INFO)
    try:
        _run_job(run_all_reports if args.command == "reports" else jobs[args.job], args)
    except ScreentallyError as error:
        print(f"screentally: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="screentally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it is for")
    describe_parser = subparsers.add_parser(
        "describe", help="say what a job returns and what it takes"
    )
    describe_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name from the list command"
    )

    reports_parser = subparsers.add_parser(
        "reports", help="run daily reports for a range of days"
    )
    reports_parser.add_argument(
        "names",
        nargs="*",
        type=_report,
        metavar="REPORT",
        help=f"default: {' '.join(REPORTS)}",
    )
    _add_job_options(reports_parser, needs_days=True)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name from the list command"
    )
    _add_job_options(run_parser, needs_days=False)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, needs_days: bool) -> None:
    add_input = parser.add_argument_group("what to read").add_argument
    add_input(
        "--source",
        required=True,
        help="a folder of <table>.parquet, or catalog:<database>",
    )
    add_input(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    add_input("--start", type=_day, required=needs_days, help="first day, yyyy-MM-dd")
    add_input("--end", type=_day, required=needs_days, help="last day, included")
    add_input("--day", type=_day, help="the day of a one-day job, or a model's cutoff")
    add_input("--snapshot", type=_day, help="snapshot of the subscription orders")
    add_input(
        "--earlier-snapshot",
        type=_day,
        help="snapshot to compare with or to load first",
    )
    add_input("--film-snapshot", type=_day, help="snapshot of the film orders")
    add_input(
        "--paid",
        type=_day,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="days of film payments",
    )
    add_input(
        "--refresh",
        type=_day,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="days to summarise anew",
    )
    add_input(
        "--load-no",
        type=int,
        help="number of a load, so that repeating it changes nothing",
    )
    add_input(
        "--every",
        metavar="INTERVAL",
        help="keep a stream running, such as with '1 hour'",
    )
    add_input("--seed", type=int, help="seed of a random draw")
    add_input(
        "--ignore-case", action="store_true", help="match ids regardless of their case"
    )

    add_output = parser.add_argument_group("where to write").add_argument
    add_output(
        "--workspace",
        help="catalog database for stored results; default: a new scratch one",
    )
    add_output("--table", help="name of the job's stored table")
    add_output("--jdbc-url", help="address of the reporting database")
    add_output(
        "--jdbc-options",
        type=Path,
        help="file of key=value lines, such as user and password",
    )
    add_output(
        "--replace",
        action="store_true",
        help="replace stored days instead of appending",
    )
    add_output(
        "--save",
        metavar="TABLE",
        help="also store the job's result in this catalog table",
    )
    add_output(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )


def _run_job(job: Job, args: argparse.Namespace) -> None:
    """Validate the options before starting Spark, then run the job and show its result."""
    job_kwargs = _job_arguments(job, args)
    spark = build_session(f"screentally {job.__name__}", hive=args.hive)
    if "workspace" in job_kwargs:
        job_kwargs["workspace"] = Workspace.open(spark, args.workspace)
    if "database" in job_kwargs:
        job_kwargs["database"] = _build_database(
            spark, args.jdbc_url, args.jdbc_options
        )
    result_df: DataFrame = job(spark, args.source, **job_kwargs)
    if args.save:
        result_df = replace_table(result_df, args.save)
    if args.show:
        result_df.show(args.show, truncate=60)


def _job_arguments(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Convert the supplied CLI options into the job's keyword arguments."""
    if bool(args.start) != bool(args.end):
        raise ConfigurationError("--start and --end go together")
    if args.jdbc_options and not args.jdbc_url:
        raise ConfigurationError("--jdbc-options needs --jdbc-url")
    rule_overrides = {
        "snapshot": args.film_snapshot,
        "paid": args.paid and DayRange(*args.paid),
    }
    job_kwargs = _drop_unset_options(
        {
            "names": getattr(args, "names", None),
            "days": args.start and DayRange(args.start, args.end),
            "refresh": args.refresh and DayRange(*args.refresh),
            "day": args.day,
            "snapshot": args.snapshot,
            "earlier_snapshot": args.earlier_snapshot,
            "rule": _drop_unset_options(rule_overrides),
            "load_no": args.load_no,
            "every": args.every,
            "seed": args.seed,
            "ignore_case": args.ignore_case,
            "workspace": args.workspace,
            "table": args.table,
            "database": args.jdbc_url,
            "replace": args.replace,
        }
    )
    parameters = inspect.signature(job).parameters
    unsupported = [name for name in job_kwargs if name not in parameters]
    if unsupported:
        raise ConfigurationError(f"this job has no use for: {', '.join(unsupported)}")
    if "rule" in job_kwargs:
        job_kwargs["rule"] = dataclasses.replace(
            parameters["rule"].default, **job_kwargs["rule"]
        )
    return job_kwargs


def _drop_unset_options(options: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: value for name, value in options.items() if value or type(value) is int
    }


def _build_database(
    spark: SparkSession, url: str, options_file: Path | None
) -> Database:
    """Read JDBC credentials from a file to keep them out of process lists and the Spark config."""
    lines = (
        options_file.read_text(encoding="utf-8").splitlines() if options_file else []
    )
    pairs = (
        line.partition("=")
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return Database(spark, url, {key.strip(): value.strip() for key, _, value in pairs})


def _day(text: str) -> str:
    try:
        return parse_day(text).isoformat()
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a valid yyyy-MM-dd day"
        ) from error


def _report(name: str) -> str:
    if name not in REPORTS:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not one of: {', '.join(REPORTS)}"
        )
    return name
