"""Collects unexpected closing notes from all departments into one report section."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimdesk.functions.cells import cell_addresses
from claimdesk.jobs.run import Run
from claimdesk.operators.combine import union_by_name
from claimdesk.session import literal_rows
from claimdesk.sinks.report import drop_null_columns

log = logging.getLogger(__name__)

SECTION = "NotasDeCierre"

# Columns reported with each department's notes. Departments are appended in this order.
DESK_COLUMNS = {
    "claim_intake": ("row_no", "claim_no", "kyc_case_no", "phone"),
    "claim_payments": ("amount", "row_no", "claim_no"),
    "claim_objections": ("row_no", "concept"),
}


def report_append_aligned(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Appends each department's rows with a closing note to one section, and returns it as a single table.

    The schemas differ by department, so columns are aligned by name. Also saves the row count
    of each append and a view of the section without its all-null columns.
    """
    run = Run(spark, input_dir, output_dir)
    appended, counts = [], []
    for run_no, (table_name, df) in enumerate(
        zip(DESK_COLUMNS, run.read_all(*DESK_COLUMNS)), start=1
    ):
        findings = df.filter(col("closing_note").isNotNull()).select(
            lit(SECTION).alias("rule"),
            lit(run_no).alias("run_no"),
            *DESK_COLUMNS[table_name],
            cell_addresses("closing_note").alias("cell"),
        )
        appended.append(run.append(f"closing_notes-{table_name}", findings))
        counts.append((run_no, table_name, appended[-1].count()))
        log.info("append %d, from %s, added %d rows", *counts[-1])

    # A department without findings writes nothing, so union an empty DataFrame to keep its columns.
    section = union_by_name(
        run.report.section(SECTION), union_by_name(*appended).filter(lit(False))
    )
    columns = dict.fromkeys(name for names in DESK_COLUMNS.values() for name in names)
    aligned = section.select("run_no", *columns, "cell")
    view = drop_null_columns(aligned, keep=["run_no", "row_no", "cell"])
    append_counts = literal_rows(
        spark, counts, "run_no int, desk string, appended_rows bigint"
    )
    run.save_all(closing_notes_view=view, closing_notes_appends=append_counts)
    return aligned
