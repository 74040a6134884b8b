"""Payment base jobs: working copy consolidation, typed load and delimited export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, to_date, when, year

from claimdesk.functions.dates import Period, day
from claimdesk.functions.numbers import formatted, money, ratio
from claimdesk.jobs.run import Run
from claimdesk.jobs.working_copy import (
    list_copy_rows,
    save_working_copy,
    build_working_copy,
)
from claimdesk.layout import BASE_COLUMNS
from claimdesk.operators.combine import union_with_labels
from claimdesk.operators.findings import with_source
from claimdesk.session import run_concurrently
from claimdesk.sinks.delimited import read_delimited, write_delimited

# Default reporting period.
START, CUTOFF = "01/01/2024", "29/11/2024"

# Sheets in union order, each mapped to the column whose null values mark blank rows.
SHEETS = {"DESEMPLEO": "filed_date", "OTROS RAMOS": "claim_no", "OGDS": "claim_no"}

EXPORT_COLUMNS = BASE_COLUMNS[: BASE_COLUMNS.index("remarks") + 1]
EXPORT_DECIMALS = MappingProxyType({"amount": 2, "reserve": 0})


def save_payment_base(run: Run, payments: DataFrame, period: Period) -> DataFrame:
    sheet_filters = [
        (F.col("sheet") == name) & F.col(key_col).isNotNull()
        for name, key_col in SHEETS.items()
    ]
    return save_working_copy(
        run,
        "payment_base",
        build_working_copy(payments, sheet_filters, "finance_date", period, whole=True),
    )


def payments_consolidate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Union the three payment sheets, filter to finance dates within the period and save the payment base."""
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir)
    payment_base = save_payment_base(run, run.read("claim_payments"), period)
    finance_on = to_date("finance_date").alias("finance_on")
    return list_copy_rows(
        payment_base, "sheet", "claim_no", "payment_no", finance_on, "amount"
    )


def _cast_required_columns() -> dict[str, Column]:
    """Map each required payment column to an expression that casts it to its target type."""
    return {
        "claim_no": F.col("claim_no"),
        "amount": money("amount"),
        "own_share": ratio("own_share"),
        "finance_date": day("finance_date"),
    }


def payments_typed_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payments into a typed table partitioned by finance year, and quarantine invalid rows.

    Identifiers remain strings to preserve leading zeros. Quarantined rows retain their raw values
    and list the required columns that were missing or failed to parse.
    """
    run = Run(spark, input_dir, output_dir)
    payments = run.read("claim_payments")
    typed_cols = _cast_required_columns()
    rename_map = {"own_share": "own_ratio", "finance_date": "finance_on"}
    invalid_cols = concat_ws(
        ",", *(when(col.isNull(), name) for name, col in typed_cols.items())
    )

    valid_df = (
        payments.filter(invalid_cols == "")
        .withColumns(typed_cols)
        .withColumnsRenamed(rename_map)
    )
    output_df = valid_df.withColumn("finance_year", year("finance_on"))
    aliased_cols = [
        col.alias(rename_map.get(name, name)) for name, col in typed_cols.items()
    ]
    invalid_df = with_source(
        payments.filter(invalid_cols != ""),
        *aliased_cols,
        invalid_cols.alias("problems"),
    )
    loaded_df, quarantine_df = run_concurrently(
        spark,
        [
            lambda: run.save(
                "payments_typed", output_df, partition_by=["finance_year"]
            ),
            lambda: run.save("payments_quarantine", invalid_df),
        ],
    )
    result_cols = ["claim_no", "amount", "own_ratio", "finance_on"]
    result_df = union_with_labels(
        "destination",
        loaded=loaded_df.select("row_no", *result_cols),
        quarantine=quarantine_df.drop("source"),
    )
    return result_df.select("row_no", "destination", *result_cols, "problems")


def payments_delimited_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    columns: Sequence[str] = EXPORT_COLUMNS,
    decimals: Mapping[str, int] = EXPORT_DECIMALS,
    decimal_mark: str = ",",
    thousands_mark: str = ".",
    delimiter: str = "|",
) -> DataFrame:
    """Export payments as delimited text with localized number formats for a downstream system.

    ``decimals`` maps each monetary column to its decimal places; 0 writes an integer with no thousands
    separator. Returns the claim number, monetary columns and remarks as read back from the exported files.
    """
    if (
        len(decimal_mark) != 1
        or len(thousands_mark) > 1
        or decimal_mark == thousands_mark
    ):
        raise ValueError(
            "the decimal mark must be one character, and the thousands mark another or none"
        )
    run = Run(spark, input_dir, output_dir)
    formatted_cols = {
        name: formatted(name, scale, decimal_mark, thousands_mark if scale else "")
        for name, scale in decimals.items()
    }
    df = (
        run.read("claim_payments")
        .withColumns(formatted_cols)
        .select("row_no", *columns)
    )
    export = run.table("payments_export").commit(
        run.run_id, lambda path: write_delimited(df, path, delimiter)
    )
    result_cols = [
        name for name in ("claim_no", *decimals, "remarks") if name in columns
    ]
    return read_delimited(spark, export.path, df.schema, delimiter).select(
        "row_no", *result_cols
    )
