"""Validates each day's proposals against all payments made before that day.

Each day depends on earlier days only through running counts, so all pending days are validated
in a single pass and then published sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, col, lit

from claimdesk.jobs.network.bills import YEAR, validate_year
from claimdesk.jobs.network.cumulative import (
    OPENING_LABEL,
    adopt_days,
    get_pending_bills,
)
from claimdesk.jobs.network.invoices import invoice_lines
from claimdesk.jobs.network.values import (
    join_bills_to_invoices,
    get_paid_identifiers,
    count_proposed_identifiers,
    build_validation_rows,
)
from claimdesk.jobs.run import Run
from claimdesk.layout import SCHEMAS
from claimdesk.operators.combine import union_by_name
from claimdesk.sinks.saved import SavedTable

VALIDATION_TABLE = "network_daily_validation"
VALIDATION_SCHEMA = (
    "version_date date, row_no bigint, run_year int, case_no string, amount bigint, pay_key string, settled bigint,"
    " approved bigint, difference bigint, values_equal boolean, case_count bigint, key_count bigint,"
    " case_ok boolean, amount_ok boolean, file_date string"
)

_HISTORY_SCHEMA = SCHEMAS["network_history"]


def validate_by_day(
    pending_df: DataFrame, invoices: DataFrame, history: DataFrame, year: int
) -> DataFrame:
    """Build validation rows per ``version_date``, as if each day were appended to the history in order."""
    bill_lines = join_bills_to_invoices(pending_df, invoices, "version_date", "bill")
    new_payments = bill_lines.withColumns(
        {"paid_year": lit(year), "paid": col("copies")}
    )
    occurrences = union_by_name(
        count_proposed_identifiers(bill_lines, "version_date"),
        get_paid_identifiers(history, year, lit(1).alias("paid")),
        get_paid_identifiers(new_payments, year, "version_date", "paid"),
    )
    daily_counts = occurrences.groupBy("identifier", "checked", "version_date").agg(
        F.sum("copies").alias("in_batch"), F.sum("paid").alias("paid")
    )
    # Each window partition has one row per day. The stored history has a null date and sorts first.
    date_window = Window.partitionBy("identifier", "checked").orderBy(
        asc_nulls_first("version_date")
    )
    in_history = coalesce(
        F.sum("paid").over(date_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    duplicates = daily_counts.withColumn("in_history", in_history).filter(
        col("in_batch") + col("in_history") > 1
    )
    return build_validation_rows(
        bill_lines, duplicates, year, per=["version_date"], keep=["bill"]
    )


def network_daily_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
) -> DataFrame:
    """Validate each day's proposals against all prior payments and return the cumulative validation table.

    Each day is published as an immutable version before it is appended to the stored history.
    """
    year = validate_year(year)
    run = Run(spark, input_dir, output_dir)
    proposals, exports, initial_history = run.read_all(
        "network_proposals", "invoice_report", "network_history"
    )
    versions = run.table(VALIDATION_TABLE)
    history = run.table("network_daily_history")
    history.write(initial_history.select(_HISTORY_SCHEMA.names), OPENING_LABEL)
    # An interrupted run may have published versions without appending them to the history.
    _add_to_history(versions, history)
    pending_df = get_pending_bills(run, VALIDATION_TABLE, proposals)
    adopt_days(
        versions,
        validate_by_day(
            pending_df,
            invoice_lines(exports),
            history.read(schema=_HISTORY_SCHEMA),
            year,
        ),
    )
    _add_to_history(versions, history)
    return versions.read(schema=VALIDATION_SCHEMA)


def _add_to_history(versions: SavedTable, history: SavedTable) -> None:
    existing_labels = {batch.label for batch in history.batches()}
    if pending_batches := [
        batch for batch in versions.batches() if batch.label not in existing_labels
    ]:
        df = versions.read(pending_batches, VALIDATION_SCHEMA).withColumnRenamed(
            "run_year", "paid_year"
        )
        payments = df.select(
            "version_date",
            "paid_year",
            "case_no",
            col("amount").cast("string"),
            "pay_key",
        )
        adopt_days(history, payments)
