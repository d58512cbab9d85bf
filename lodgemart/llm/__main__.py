"""Run a corpus job and save its result: ``python -m lodgemart.llm <job> <source> <out>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lodgemart.llm import jobs
from lodgemart.session import build_session

JOBS = {name: getattr(jobs, name) for name in jobs.__all__}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lodgemart.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("source", help="the folder that holds the tables")
        subparser.add_argument("out", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.source).write.parquet(args.out)


if __name__ == "__main__":
    main()
