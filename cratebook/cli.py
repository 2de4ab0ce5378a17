"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cratebook import files
from cratebook.jobs import JOBS, Job
from cratebook.marts.batch import BatchFailedError
from cratebook.marts.upkeep import declare_marts
from cratebook.sinks.folders import replace_folder
from cratebook.workspace import cleanup_scratch_tables

LOCATION_PARAMETERS = ("spark", "raw_dir", "out_dir")


def writes_own_output(job: Job) -> bool:
    return "out_dir" in inspect.signature(job).parameters


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cratebook", description="Run a supply-chain job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        if job is not declare_marts:
            command.add_argument(
                "--raw",
                required=True,
                help="folder of the raw tables, or a pattern holding {table}",
            )
        command.add_argument(
            "--out",
            required=writes_own_output(job),
            help="folder under which results are stored",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in LOCATION_PARAMETERS:
                _add_option(command, parameter)
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    option_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if option_type is bool
        else {"type": option_type}
    )
    flag = "--" + parameter.name.replace("_", "-")
    command.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **option_kwargs
    )


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the selected job, print a preview of its result and return the exit code.

    If the job does not write its own output and ``--out`` is set, the result is written to ``<out>/<job>``.
    """
    options = dict(vars(args))
    name = options.pop("job")
    raw_dir = options.pop("raw", None)
    out_dir = options.pop("out")
    job = JOBS[name]
    try:
        if job is declare_marts:
            result = job(spark, out_dir, **options)
        elif writes_own_output(job):
            result = job(spark, raw_dir, out_dir, **options)
        elif out_dir:
            result = replace_folder(
                job(spark, raw_dir, **options), files.join(out_dir, name)
            )
        else:
            result = job(spark, raw_dir, **options)
    except BatchFailedError as error:
        print(error, file=sys.stderr)
        return 1
    result.show()
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Master, catalog and object store settings come from the Spark configuration."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cratebook").setLevel(logging.INFO)
    with SparkSession.builder.appName(f"cratebook {args.job}").getOrCreate() as spark:
        try:
            return run(spark, args)
        finally:
            cleanup_scratch_tables(spark)
