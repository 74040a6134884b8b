"""Pivot tables of intake reserves and record counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from claimdesk.functions.dates import Period, day, month_number
from claimdesk.functions.numbers import money, total
from claimdesk.functions.text import remove_whitespace
from claimdesk.jobs.intake.snapshot import CUTOFF, START, get_intake_snapshot
from claimdesk.jobs.run import Run
from claimdesk.jobs.summaries import gate, save_pivots
from claimdesk.operators.pivots import aggregate_by_month

RESERVES = "VALOR_RESERVA"
RECORDS = "TOTAL_REGISTROS"


def _cells(intake: DataFrame) -> DataFrame:
    measures = {
        RESERVES: total(money("reserve")).cast("bigint"),
        RECORDS: count("reserve"),
    }
    return aggregate_by_month(
        intake, month_number(remove_whitespace("assigned_month")), measures
    )


def save_reserve_pivots(run: Run, intake: DataFrame) -> DataFrame:
    return save_pivots(run, "intake_pivots", _cells(intake), [RESERVES, RECORDS])


def gate_reserve_pivots(
    run: Run, intake: DataFrame, archive: DataFrame, period: Period
) -> DataFrame:
    """Saves the pivot tables for the full register if closed-month reserves are unchanged."""
    is_closed = period.already_closed(day("assigned_date"))
    totals = gate(
        run,
        "intake_totals_gate",
        current=_cells(intake.filter(is_closed)),
        previous=_cells(
            get_intake_snapshot(archive, period.previous_cutoff).filter(is_closed)
        ),
        sections={
            RESERVES: "DiferenciaSumaReservas",
            RECORDS: "DiferenciaConteoReservas",
        },
        publish=lambda: save_reserve_pivots(run, intake),
    )

    def get_report_value(report: str, column: str) -> Column:
        return F.max(when(col("report") == report, col(column)))

    return totals.groupBy("month_name").agg(
        get_report_value(RESERVES, "current").alias("sum_current"),
        get_report_value(RESERVES, "previous").alias("sum_previous"),
        get_report_value(RECORDS, "current").alias("count_current"),
        get_report_value(RECORDS, "previous").alias("count_previous"),
        get_report_value(RESERVES, "equal").alias("sums_equal"),
        get_report_value(RECORDS, "equal").alias("counts_equal"),
        F.max("published").alias("published"),
    )


def intake_reserve_pivots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str | None = None,
    cutoff: str | None = None,
) -> DataFrame:
    """Saves reserves and record counts by line of business and assignment month, with total rows.

    If a period is given, only claims assigned after ``start`` and on or before ``cutoff`` are counted.
    """
    run = Run(spark, input_dir, output_dir)
    intake = run.read("claim_intake")
    if start or cutoff:
        intake = intake.filter(
            Period.parse(start, cutoff).includes_after_start(day("assigned_date"))
        )
    return save_reserve_pivots(run, intake)


def intake_totals_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Compares closed months with the previous month-end snapshot and publishes the pivots only if reserves match."""
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir)
    return gate_reserve_pivots(
        run, *run.read_all("claim_intake", "claim_archive"), period
    )
