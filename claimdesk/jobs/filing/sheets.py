"""Cleans, fills, validates and splits the filing sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from claimdesk.functions.cells import resolve_column
from claimdesk.functions.text import (
    clean_code,
    is_true,
    keep_digits,
    normalize_whitespace,
)
from claimdesk.jobs.run import Run
from claimdesk.operators.combine import fingerprint, union_with_labels
from claimdesk.operators.fill import fill_from_first_line

REPRESENTATIVE_ROLE = "9"


def filing_clean_columns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    digit_columns: Sequence[str] = ("tax_id", "phone"),
) -> DataFrame:
    """Strips non-digits from IDs and phone numbers, normalizes names and role codes, and saves the sheets."""
    run = Run(spark, input_dir, output_dir)
    filing_rows = run.read("filing_rows")
    resolved_columns = [
        resolve_column(filing_rows.columns, column) for column in digit_columns
    ]
    cleaned_columns = {
        "role_code": clean_code("role_code"),
        "person_name": normalize_whitespace("person_name"),
        **{name: keep_digits(name) for name in resolved_columns},
    }
    saved = run.save("filing_cleaned", filing_rows.withColumns(cleaned_columns))
    return saved.select(
        "file_name", "line_no", "tax_id", "phone", "role_code", "person_name"
    )


def filing_fill_down(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = ("office", "batch_code"),
) -> DataFrame:
    """Fills the given columns down from the first row of each sheet, and saves the sheets."""
    run = Run(spark, input_dir, output_dir)
    filing_rows = run.read("filing_rows")
    names = [resolve_column(filing_rows.columns, column) for column in columns]
    return run.save("filing_filled", fill_from_first_line(filing_rows, names)).select(
        "file_name", "line_no", *names
    )


def filing_sheet_assertions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Checks that each sheet has a legal representative, no duplicate tax IDs and the client's own tax ID.

    The saved table also has an OK or ERROR message for each of the three checks.
    """

    def clean_or_empty(name: str) -> Column:
        return coalesce(clean_code(name), lit(""))

    def build_message(condition: Column, ok_text: str, error_text: str) -> Column:
        return when(condition, f"OK: {ok_text}").otherwise(f"ERROR: {error_text}")

    run = Run(spark, input_dir, output_dir)
    persons = (
        run.read("filing_rows")
        .groupBy("file_name", clean_or_empty("tax_id").alias("person"))
        .agg(
            count("*").alias("lines"),
            bool_or(clean_or_empty("role_code") == REPRESENTATIVE_ROLE).alias(
                "represents"
            ),
            bool_or(clean_or_empty("tax_id") == clean_or_empty("client_tax_id")).alias(
                "is_client"
            ),
        )
    )
    sheets = persons.groupBy("file_name").agg(
        bool_or("represents").alias("has_representative"),
        bool_or((col("person") != "") & (col("lines") > 1)).alias("has_repeated_id"),
        bool_or("is_client").alias("client_present"),
    )
    has_representative = col("has_representative")
    has_unique_ids = ~col("has_repeated_id")
    has_client = col("client_present")
    messages = {
        "representative_message": build_message(
            has_representative,
            "a legal representative is listed",
            "no legal representative",
        ),
        "repeated_id_message": build_message(
            has_unique_ids, "no tax id is repeated", "a tax id is on more than one line"
        ),
        "client_message": build_message(
            has_client,
            "the client's tax id is listed",
            "the client's tax id is missing",
        ),
    }
    validated = sheets.withColumns(
        {"passed": has_representative & has_unique_ids & has_client, **messages}
    )
    return run.save("filing_assertions", validated).drop(*messages)


def filing_split_processed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    status_column: str = "status",
) -> DataFrame:
    """Backs up the sheets, then writes processed rows to their own table and the rest to the working table.

    Both outputs are derived from the backup and labelled with its content fingerprint, so a rerun
    writes only the missing outputs.
    """
    run = Run(spark, input_dir, output_dir)
    filing_rows = run.read("filing_rows")
    status = resolve_column(filing_rows.columns, status_column)
    batch_id = "sheets-" + fingerprint(filing_rows)
    backup = run.table("filing_backup").write(filing_rows, batch_id)
    is_processed = is_true(col(status).rlike("(?i)procesado"))
    processed = run.table("filing_processed").write(
        backup.filter(is_processed), batch_id
    )
    remaining = run.table("filing_working").write(
        backup.filter(~is_processed), batch_id
    )
    combined = union_with_labels(
        "destination", processed=processed, remaining=remaining
    )
    return combined.select("file_name", "line_no", "destination", "tax_id", status)
