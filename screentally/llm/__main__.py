"""Run one corpus job on a source and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from screentally.jobs import get_job_description
from screentally.llm import jobs
from screentally.session import build_session

JOBS = {
    name[len("run_") :]: job
    for name, job in vars(jobs).items()
    if name.startswith("run_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m screentally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        add_arg = subparsers.add_parser(
            name, help=get_job_description(job), description=job.__doc__
        ).add_argument
        add_arg("source", help="a folder of <table>.parquet, or catalog:<database>")
        add_arg("result", help="a new folder for the result")
        add_arg(
            "--hive", action="store_true", help="use the Hive metastore as the catalog"
        )
        parameters = inspect.signature(job).parameters
        if "folder" in parameters:
            add_arg(
                "--folder",
                required=True,
                help="a new folder on shared storage for the files",
            )
        if "shards" in parameters:
            add_arg(
                "--shards", type=int, default=jobs.SHARDS, help="default: %(default)s"
            )

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("result")
    spark = build_session(f"screentally {name}", hive=options.pop("hive"))
    JOBS[name](spark, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
