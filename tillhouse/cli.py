"""Command-line interface with one subcommand per job and arguments derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from tillhouse.jobs import JOBS
from tillhouse.session import build_session
from tillhouse.sources.csv_files import write_csv

Job = Callable[..., DataFrame]

DESCRIPTION = "A retail sales warehouse on Apache Spark."

DEFAULT_SHOW_ROWS = 20

EXIT_CHECK_FAILED = 3
"""Exit code for a job that completed with a failed check, so schedulers can distinguish it from a crash."""

_FAILED_CHECK_FILTERS = {"status": "status = 'FAIL'", "passed": "NOT passed"}


def _get_argparse_options(type_hint: Any) -> dict[str, Any]:
    """Return the ``add_argument`` options for a parameter's type hint."""
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(type_hint) is Sequence:
        return {"nargs": "+"}
    value_type = (get_args(type_hint) or [type_hint])[0]
    return {"type": date.fromisoformat if value_type is date else value_type}


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        options = _get_argparse_options(type_hints[name])
        if parameter.default is parameter.empty:
            parser.add_argument(name, **options)
        else:
            help_text = (
                None if parameter.default in (None, ()) else "default: %(default)s"
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                help=help_text,
                **options,
            )
    group = parser.add_argument_group("result")
    group.add_argument(
        "--show",
        type=int,
        default=DEFAULT_SHOW_ROWS,
        metavar="ROWS",
        help="rows to print; default: 20",
    )
    group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write all rows to a new folder instead of printing some",
    )
    group.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="the format to save in",
    )


def build_parser(
    jobs: Sequence[Job] = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__,
            help=job_doc.splitlines()[0].replace("%", "%%"),
            description=job_doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = JOBS,
    description: str = DESCRIPTION,
) -> int:
    args = vars(build_parser(jobs, description).parse_args(argv))
    job, show_rows, output_dir, file_format = (
        args.pop(name) for name in ("job", "show", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    result_df = job(build_session(f"tillhouse {job.__name__}"), **args)
    failure_filters = [
        condition
        for column, condition in _FAILED_CHECK_FILTERS.items()
        if column in result_df.columns
    ]
    if failure_filters:
        result_df = result_df.cache()
    if output_dir is None:
        result_df.show(show_rows, truncate=False)
    elif file_format == "csv":
        write_csv(result_df, output_dir, mode="errorifexists")
    else:
        result_df.write.format(file_format).save(output_dir)
    return (
        EXIT_CHECK_FAILED
        if any(
            not result_df.filter(condition).isEmpty() for condition in failure_filters
        )
        else 0
    )
