"""Reconciles the intake register against its previous month-end snapshot and the banks' claim lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from claimdesk.functions.cells import to_column_letters
from claimdesk.functions.dates import Period, day
from claimdesk.functions.text import is_true, build_composite_key
from claimdesk.jobs.intake.snapshot import CUTOFF, START, get_intake_snapshot
from claimdesk.jobs.run import Run
from claimdesk.layout import BASE_COLUMNS, BASE_COLUMN_COUNT, RECORD_KEY
from claimdesk.operators import conditions as cell
from claimdesk.operators.combine import count_by_source, union_by_name
from claimdesk.operators.differences import find_changed_cells, find_unmatched_rows
from claimdesk.operators.findings import as_findings, attach_source, with_source
from claimdesk.operators.joins import is_small, lookup
from claimdesk.sinks.scratch import checkpoint_to_scratch
from claimdesk.sources.tables import read_tables

DIFF_COLUMNS = (*RECORD_KEY, "reserve")
BANK_SHEETS = ("RECLAMOS", "DEUDORES", "EMPLEADOS", "TARJETAS")
BANK_CUTOFF = "30/06/2024"


def reconcile_snapshots(
    intake: DataFrame, archive: DataFrame, period: Period
) -> DataFrame:
    """Finds closed-month rows that exist only in the register or only in its previous snapshot."""

    def select_closed_rows(df: DataFrame, side: str) -> DataFrame:
        closed = df.filter(period.already_closed(day("assigned_date")))
        return with_source(
            closed,
            lit(side).alias("side"),
            build_composite_key(DIFF_COLUMNS).alias("diff_key"),
        )

    snapshots = {
        "ARCHIVO ACTUAL": intake,
        "ARCHIVO ANTERIOR": get_intake_snapshot(archive, period.previous_cutoff),
    }
    changed = find_unmatched_rows(
        *(select_closed_rows(df, side) for side, df in snapshots.items()), "diff_key"
    )
    if not all(map(is_small, snapshots.values())):
        pruned = checkpoint_to_scratch(changed.drop("source"))
        changed = union_by_name(
            *(
                attach_source(pruned.filter(col("side") == side), df)
                for side, df in snapshots.items()
            )
        )
    return as_findings(changed, "CambiosMesesCerrados", *DIFF_COLUMNS)


def reconcile_bank_claims(
    bank_claims: DataFrame, intake: DataFrame, period: Period
) -> DataFrame:
    """Finds bank claims in the period that are missing from the register, with one report section per bank.

    Non-numeric claim numbers are comments entered by the bank and are ignored.
    """
    in_scope = col("sheet").isin(*BANK_SHEETS) & period.includes("assigned_on")
    listed = bank_claims.filter(in_scope & cell.digits("claim_no"))
    counts = count_by_source(["claim_no"], listed=listed, registered=intake)
    unmatched_keys = counts.filter(col("registered") == 0).select("claim_no")
    missing = lookup(listed, unmatched_keys, "claim_no", "semi")
    return as_findings(missing, concat(lit("Cruce "), "bank"), "claim_no")


def intake_snapshot_diff(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Reports closed-month rows that were added, were deleted or had a reserve change since last month end."""
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir)
    findings = reconcile_snapshots(
        *run.read_all("claim_intake", "claim_archive"), period
    )
    return run.append("intake_snapshot_diff", findings).select(
        "side", "row_no", "diff_key", "cells"
    )


def bank_claims_reconcile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = BANK_CUTOFF,
) -> DataFrame:
    """Reports claims that a lending bank lists for the period but that were never registered."""
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir)
    findings = reconcile_bank_claims(
        *run.read_all("bank_claims", "claim_intake"), period
    )
    saved = run.append("bank_claims_reconcile", findings)
    return saved.select(
        "row_no", "bank", "sheet", "claim_no", "assigned_on", col("cells").alias("cell")
    )


def snapshot_cell_changes(
    spark: SparkSession, input_dir: str, *, book: str = "intake_2024_11"
) -> DataFrame:
    """Lists each cell of the register that changed since the archived snapshot ``book``.

    Format-only changes to the assignment date are ignored.
    """
    intake, archive = read_tables(spark, input_dir, "claim_intake", "claim_archive")
    changes = find_changed_cells(
        intake, archive.filter(col("book") == book), RECORD_KEY, BASE_COLUMNS
    )
    column_letters = lit(
        [to_column_letters(position) for position in range(BASE_COLUMN_COUNT)]
    )[col("position")]
    cell_changes = changes.select(
        "row_no",
        "old_row_no",
        lit(list(BASE_COLUMNS))[col("position")].alias("column_name"),
        "old_text",
        "new_text",
        concat(column_letters, col("row_no").cast("string")).alias("cell"),
    )
    return cell_changes.filter(
        ~is_true(
            (col("column_name") == "assigned_date")
            & (day("old_text") == day("new_text"))
        )
    )
