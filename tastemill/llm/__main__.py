"""Command-line interface that runs a corpus job on a directory of tables and writes its result."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from tastemill.llm import jobs
from tastemill.session import build_session

JOBS = (
    jobs.url_report,
    jobs.archived_pages,
    jobs.page_texts,
    jobs.quality_report,
    jobs.near_duplicate_report,
    jobs.document_fingerprints,
    jobs.secret_report,
    jobs.mixed_documents,
    jobs.tokenized_documents,
    jobs.sharded_documents,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, writing its rows to ``<output>/result`` and any files to ``<output>/files``."""
    parser = argparse.ArgumentParser(prog="tastemill.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="holds tables as <name>.parquet"
        )
        subparser.add_argument("--output", required=True, help="a new folder")
        for name, default in (job.__kwdefaults__ or {}).items():
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                type=_get_option_parser(job.__annotations__[name]),
                default=default,
                help="default: %(default)s",
            )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    job_kwargs = {name: getattr(args, name) for name in args.job.__kwdefaults__ or {}}
    if "folder" in inspect.signature(args.job).parameters:
        job_kwargs["folder"] = f"{args.output}/files"
    result_df = args.job(spark or build_session(), args.data, **job_kwargs)
    result_df.write.parquet(f"{args.output}/result")


def _get_option_parser(annotation: object) -> Callable[[str], object]:
    """Return the argparse converter: ``json.loads`` for mappings, otherwise the annotated type."""
    option_type = (get_args(annotation) or [annotation])[0]
    return json.loads if get_origin(option_type) is Mapping else option_type


if __name__ == "__main__":
    main()
