"""Run a job from the command line: ``python -m lodgemart <job> <source> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from lodgemart import jobs
from lodgemart.session import build_session
from lodgemart.sources.store import Store
from lodgemart.sources.tables import Source, load_tables

FORMATS = ("parquet", "orc", "json", "csv", "store")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lodgemart").setLevel(logging.INFO)
    spark = build_session()
    job = getattr(jobs, args.job)
    job_kwargs = {name: getattr(args, name) for name in _get_job_defaults(job)}
    result = job(spark, _load_source(spark, args), **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return int(args.expect_empty and not result.isEmpty())


def _load_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.format == "store":
        return Store(spark, args.source).snapshot().tables()
    if args.format == "parquet" and not args.admin_table:
        return args.source
    return load_tables(spark, args.source, args.format, args.admin_table)


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return a job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="lodgemart", description="Run a marketplace job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    parser.add_argument("source", help="the folder that holds the tables")
    parser.set_defaults(format="parquet", admin_table=False)
    if hints["source"] == Source:
        parser.add_argument(
            "--format", choices=FORMATS, help="the format of the source"
        )
        parser.add_argument(
            "--admin-table", action="store_true", help="admins come as a table"
        )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--expect-empty", action="store_true", help="fail if there are any rows"
    )
    for name, default in _get_job_defaults(job).items():
        arg_type = next(iter(get_args(hints[name])), hints[name])
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_parse_date if arg_type is date else arg_type,
            nargs="*" if get_origin(hints[name]) is Sequence else None,
            default=default,
            help="default: %(default)s",
        )


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)
