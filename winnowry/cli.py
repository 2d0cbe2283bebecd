"""Run a job from the command line. A job's keyword parameters are its options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from winnowry import catalog
from winnowry.sources.sinks import resolve_output_path, write_table


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    value_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    return {
        "type": {datetime: _instant, date: date.fromisoformat}.get(
            value_type, value_type
        ),
        "nargs": "+" if typing.get_origin(parameter.annotation) is Sequence else None,
        "default": parameter.default,
        "help": (
            "default: %(default)s"
            if parameter.default and value_type is not date
            else None
        ),
    }


def build_parser(
    jobs: Mapping[str, catalog.Job] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="winnowry", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or catalog.discover_jobs()).items():
        subparser = subparsers.add_parser(
            name, help=catalog.get_job_summary(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source",
            help="a folder of tables, or the one table or text input of the job",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
        subparser.add_argument(
            "--result",
            help="replace this path with the result as Parquet, and do not print it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, catalog.Job] | None = None
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job, source, result_path, n_rows = (
        options.pop(name) for name in ("job", "source", "result", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"winnowry {job.__name__}").getOrCreate()
    if result_path:
        result_path = resolve_output_path(spark, source, result_path)
        write_table(job(spark, source, **options), result_path)
    else:
        job(spark, source, **options).show(n_rows, truncate=60)
