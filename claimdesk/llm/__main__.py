"""Command-line entry point: ``python -m claimdesk.llm JOB INPUT_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from claimdesk.llm import jobs
from claimdesk.session import build_session
from claimdesk.sinks.scratch import tidying_up


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="claimdesk.llm", description="Prepares text corpora for training."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if "input_dir" in inspect.signature(job).parameters:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.add_argument("input_dir", help="folder of the input tables")
            subparser.add_argument(
                "output", help="new folder for the result, as Parquet"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with tidying_up(spark):
        args.job(spark, args.input_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
