"""Command-line interface. Each job is a subcommand whose options are derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from fenscope.plans import (
    ecology,
    ingest,
    modelling,
    repairs,
    report,
    sheet,
    spatial,
    steps,
    streams,
    surveys,
)
from fenscope.runtime import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    ingest, sheet, repairs, surveys, report, ecology, spatial, modelling, streams, steps
)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fenscope", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, source_param, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(source_param.name, help="the folder to read")
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                type={"int": int, "float": float}.get(
                    option.annotation.split()[0], str
                ),
                nargs="+" if option.annotation.startswith("Sequence") else None,
            )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the named job, then save its result as Parquet or print its first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("job")]
    output_dir = args.pop("save")
    result = job(build_session(), **args)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show()
