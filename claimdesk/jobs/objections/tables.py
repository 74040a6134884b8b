"""The objections working copy and the pivot table of monthly objection counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, month, to_date

from claimdesk.functions.dates import Period, day
from claimdesk.jobs.run import Run
from claimdesk.jobs.summaries import gate, save_pivots
from claimdesk.jobs.working_copy import (
    list_copy_rows,
    save_working_copy,
    build_working_copy,
)
from claimdesk.operators.pivots import aggregate_by_month

# Default reporting period.
START, CUTOFF = "01/01/2024", "31/10/2024"

RECORD_COUNT_COLUMN = "TOTAL_REGISTROS"


def objections_copy(objections: DataFrame, period: Period) -> DataFrame:
    return build_working_copy(objections, [lit(True)], "movement_date", period)


def save_objections_copy(run: Run, objections: DataFrame, period: Period) -> DataFrame:
    return save_working_copy(
        run, "objections_copy", objections_copy(objections, period)
    )


def _cells(objections: DataFrame) -> DataFrame:
    return aggregate_by_month(
        objections, month(day("movement_date")), {RECORD_COUNT_COLUMN: count("reserve")}
    )


def save_count_pivot(run: Run, objections: DataFrame) -> DataFrame:
    return save_pivots(
        run, "objections_pivot", _cells(objections), [RECORD_COUNT_COLUMN]
    ).drop("report")


def gate_count_pivot(
    run: Run, objections: DataFrame, archive: DataFrame, period: Period
) -> DataFrame:
    """Save the pivot table of all objections if the counts for closed months match the archived snapshot."""
    is_closed = period.already_closed(day("movement_date"))
    previous_snapshot = archive.filter(
        col("book") == f"objections_{period.previous_cutoff:%Y_%m}"
    )
    totals = gate(
        run,
        "objections_count_gate",
        current=_cells(objections.filter(is_closed)),
        previous=_cells(previous_snapshot.filter(is_closed)),
        sections={RECORD_COUNT_COLUMN: "DiferenciaConteoObjeciones"},
        publish=lambda: save_count_pivot(run, objections),
    )
    return totals.select(
        "month_name",
        col("current").alias("count_current"),
        col("previous").alias("count_previous"),
        col("equal").alias("counts_equal"),
        "published",
    )


def objections_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Filter the multi-year objections sheet to the reporting period and save the working copy."""
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir)
    working_copy = save_objections_copy(run, run.read("claim_objections"), period)
    return list_copy_rows(
        working_copy,
        "claim_no",
        "concept",
        to_date("movement_date").alias("movement_on"),
        "reserve",
    )


def objections_count_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Reconcile closed months with the previous month-end snapshot and publish the pivot only if counts match."""
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir)
    return gate_count_pivot(
        run, *run.read_all("claim_objections", "claim_archive"), period
    )


def objections_count_pivot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save objection counts by line of business and month. Use when there is no prior snapshot to reconcile with."""
    run = Run(spark, input_dir, output_dir)
    return save_count_pivot(run, run.read("claim_objections"))
