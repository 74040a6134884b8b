"""Command-line interface: ``python -m claimdesk JOB INPUT_DIR OUTPUT_DIR [--parameter VALUE ...]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from claimdesk.jobs.run import Run
from claimdesk.jobs.workbook import import_workbook
from claimdesk.layout import SCHEMAS
from claimdesk.parameters import keyword_parameters, parse_keyword_arguments
from claimdesk.registry import all_jobs
from claimdesk.session import build_session
from claimdesk.sinks.scratch import tidying_up
from claimdesk.sources.exports import import_sheets
from claimdesk.sources.tables import read_table

# Parameters that select the reporting period. Scheduled runs must not fall back to their defaults.
_DATE_PARAMS = (
    "start",
    "cutoff",
    "cutoffs",
    "year",
    "month",
    "first_month",
    "last_month",
    "book",
    "split_day",
)
# For these jobs the period is an optional filter.
_JOBS_WITHOUT_REQUIRED_DATES = ("intake_reserve_pivots",)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="claimdesk", description="Checks and reconciles claim sheets."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    def add_command(
        name: str, function: Callable, action: Callable, **positional: str
    ) -> None:
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(action=action)
        for argument, help_text in positional.items():
            command.add_argument(argument, help=help_text)
        for parameter in keyword_parameters(function):
            option = f"--{parameter.name.replace('_', '-')}"
            required = (
                parameter.name in _DATE_PARAMS
                and name not in _JOBS_WITHOUT_REQUIRED_DATES
            )
            example = (
                ",".join(parameter.default)
                if isinstance(parameter.default, tuple)
                else parameter.default
            )
            help_text = (
                f"such as {example or '31/12/2024'}"
                if required
                else f"default: {example}"
            )
            command.add_argument(
                option, required=required, default=argparse.SUPPRESS, help=help_text
            )

    input_help = "folder of the input tables"
    output_help = "folder for the report and the saved tables"
    add_command(
        "import",
        import_sheets,
        run_import,
        table="table to make",
        path="CSV folder",
        input_dir=input_help,
    )
    add_command(
        "import_workbook",
        import_workbook,
        run_workbook_import,
        path="CSV folders",
        output_dir=output_help,
    )
    for name, job in all_jobs().items():
        add_command(
            name,
            job,
            partial(run_job, job=job),
            input_dir=input_help,
            output_dir=output_help,
        )
    return parser


def run_import(
    spark: SparkSession, table: str, path: str, input_dir: str, **options: str
) -> DataFrame:
    """Import a table into the input directory. The table must not already exist."""
    if table not in SCHEMAS:
        raise ValueError(f"the table must be one of {', '.join(SCHEMAS)}")
    import_sheets(spark, path, table, **options).write.parquet(
        f"{input_dir}/{table}.parquet"
    )
    return read_table(spark, input_dir, table).agg(count("*").alias("imported_rows"))


def run_workbook_import(
    spark: SparkSession, path: str, output_dir: str, **texts: str
) -> DataFrame:
    return (
        import_workbook(
            spark, path, output_dir, **parse_keyword_arguments(import_workbook, texts)
        )
        .groupBy("sheet")
        .count()
    )


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    input_dir: str,
    output_dir: str,
    **texts: str,
) -> DataFrame:
    """Run a job with string parameters. If it writes no output itself, save its result under the job name."""
    job_kwargs = parse_keyword_arguments(job, texts)
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **job_kwargs)
    return Run(spark, input_dir, output_dir).save(
        job.__name__, job(spark, input_dir, **job_kwargs)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("claimdesk").setLevel(logging.INFO)
    spark = build_session()
    try:
        with tidying_up(spark):
            options.pop("action")(spark, **options).show(truncate=40)
    except ValueError as exc:
        parser.exit(2, f"claimdesk: {exc}\n")
