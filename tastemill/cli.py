"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Sequence
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from tastemill.jobs import JOBS, Job
from tastemill.session import build_session
from tastemill.sources.inputs import MODEL, InputError, get_table_locations
from tastemill.sources.outputs import Outputs, VersionedFolder
from tastemill.sources.schemas import SCHEMAS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    if args.command == "superseded":
        for path in VersionedFolder(spark or build_session(), args.path).superseded():
            print(path)
        return
    job = JOBS[args.command]
    try:
        job_kwargs = {
            param.name: _get_parameter_value(args, param)
            for param in _get_job_parameters(job)
        }
    except ValueError as error:
        parser.error(str(error))
    try:
        _run_job(spark or build_session(), job, args, job_kwargs)
    except (InputError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands, help and options from the job functions."""
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Ratings analytics and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data", metavar="FOLDER", help="holds tables as <name>.parquet"
        )
        subparser.add_argument(
            "--input",
            action="append",
            default=[],
            type=_parse_table_location,
            metavar="TABLE=LOCATION",
            help="where one table lies: Parquet, CSV, or the output of another job",
        )
        subparser.add_argument("--output", metavar="FOLDER", help="where to publish")
        subparser.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        for param in _get_job_parameters(job):
            _add_options(subparser, param.name, param.annotation, param.default)
    superseded_parser = subparsers.add_parser(
        "superseded", help="List the old versions of one output."
    )
    superseded_parser.add_argument("path")
    return parser


def _run_job(
    spark: SparkSession, job: Job, args: argparse.Namespace, job_kwargs: dict
) -> None:
    locations = {
        **(get_table_locations(args.data) if args.data else {}),
        **dict(args.input),
    }
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, locations, args.output, **job_kwargs)
    else:
        result_df = job(spark, locations, **job_kwargs)
        if args.output:
            result_df = (
                Outputs(spark, args.output).table(args.command).replace(result_df)
            )
    if args.show:
        result_df.show(args.show, truncate=60)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.kind is param.KEYWORD_ONLY]


def _add_options(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add one option for a plain parameter, or one per field for a dataclass parameter."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_options(parser, field.name, field.type, getattr(default, field.name))
        return
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=(get_args(annotation) or [annotation])[0],
        nargs="+" if get_origin(annotation) is Sequence else None,
        default=default,
        help="default: %(default)s",
    )


def _get_parameter_value(args: argparse.Namespace, param: inspect.Parameter) -> Any:
    default = param.default
    if not dataclasses.is_dataclass(default):
        return getattr(args, param.name)
    overrides = {
        field.name: getattr(args, field.name) for field in dataclasses.fields(default)
    }
    return dataclasses.replace(default, **overrides)


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    valid_names = [*SCHEMAS, MODEL]
    if name not in valid_names or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=LOCATION for one of {', '.join(valid_names)}"
        )
    return name, location
