"""Builds the intake working copy and retrieves month-end snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from claimdesk.functions.dates import Period
from claimdesk.jobs.run import Run
from claimdesk.jobs.working_copy import (
    list_copy_rows,
    save_working_copy,
    build_working_copy,
)

# Default reporting period.
START, CUTOFF = "01/01/2024", "30/12/2024"

SHEETS = ("CASOS NUEVOS", "OGDS")


def get_intake_snapshot(archive: DataFrame, month: dt.date) -> DataFrame:
    """Returns the register's archived month-end snapshot for the given date's month."""
    return archive.filter(col("book") == f"intake_{month:%Y_%m}")


def intake_copy(intake: DataFrame, period: Period, *, whole: bool = False) -> DataFrame:
    return build_working_copy(
        intake,
        [col("sheet") == name for name in SHEETS],
        "assigned_date",
        period,
        whole=whole,
    )


def save_intake_copy(run: Run, intake: DataFrame, period: Period) -> DataFrame:
    return save_working_copy(
        run, "intake_copy", intake_copy(intake, period, whole=True)
    )


def intake_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Unions the intake sheets, filters to claims assigned in the period and saves the working copy."""
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir)
    working_copy = save_intake_copy(run, run.read("claim_intake"), period)
    return list_copy_rows(
        working_copy,
        "claim_no",
        "case_no",
        to_date("assigned_date").alias("assigned_on"),
        "reserve",
    )
