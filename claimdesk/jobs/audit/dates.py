"""Report unparseable date cells and suggest corrections for nonstandard formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from claimdesk.functions.cells import cell_addresses
from claimdesk.functions.dates import day
from claimdesk.functions.free_dates import (
    normalize_date_text,
    parse_lenient_date,
    looks_like_date,
)
from claimdesk.functions.text import trim_whitespace
from claimdesk.jobs.network.bills import is_bill
from claimdesk.jobs.run import Run
from claimdesk.operators.combine import union_with_labels
from claimdesk.sources.tables import read_tables

DATE_COLUMNS = (
    "loss_date",
    "notice_date",
    "filed_date",
    "assigned_date",
    "movement_date",
    "finance_date",
)

# Required date columns for each table. The others are validated only when populated.
REQUIRED_DATES = {
    "claim_payments": DATE_COLUMNS,
    "claim_objections": DATE_COLUMNS[:-1],
    "network_proposals": ("loss_date", "movement_date"),
}


def find_nonstandard_dates(**sheets: DataFrame) -> DataFrame:
    """Return date cells that fail strict parsing, with the leniently parsed date, if any, in ``read_as``.

    The expensive lenient parser runs only on this small subset.
    """

    def unpivot_dates(base: str, sheet: DataFrame) -> DataFrame:
        cell_structs = (
            struct(
                lit(name).alias("column_name"),
                cell_addresses(name).alias("cell"),
                col(name).alias("cell_text"),
            )
            for name in DATE_COLUMNS
        )
        is_required = col("column_name").isin(*REQUIRED_DATES[base])
        if base == "network_proposals":
            is_required &= is_bill()
        unpivoted_df = sheet.select(
            "row_no", "claim_no", "case_no", inline(array(*cell_structs))
        )
        return unpivoted_df.filter(is_required | (trim_whitespace("cell_text") != ""))

    cells_df = union_with_labels(
        "base", **{base: unpivot_dates(base, sheet) for base, sheet in sheets.items()}
    )
    # Exploding prevents the optimizer from inlining the large normalization expression at every downstream use.
    normalized_text = explode(array(normalize_date_text("cell_text")))
    nonstandard_df = cells_df.filter(day("cell_text").isNull()).withColumn(
        "parts", normalized_text
    )
    return nonstandard_df.withColumn("read_as", parse_lenient_date("parts"))


def _load_nonstandard_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    return find_nonstandard_dates(
        **dict(zip(REQUIRED_DATES, read_tables(spark, input_dir, *REQUIRED_DATES)))
    )


def free_form_date_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report date cells that cannot be parsed in any common format, with the reason for each.

    Short forms, month names, times of day and spreadsheet serial numbers are all supported. The
    ``reason`` is ``missing``, ``impossible_day`` (such as 30 February) or ``not_a_date``.
    """
    run = Run(spark, input_dir, output_dir)
    reason = (
        when(coalesce("parts", lit("")) == "", "missing")
        .when(looks_like_date("parts"), "impossible_day")
        .otherwise("not_a_date")
    )
    unparseable_df = _load_nonstandard_dates(spark, input_dir).filter(
        col("read_as").isNull()
    )
    findings = unparseable_df.withColumns(
        {"reason": reason, "rule": lit("FechaIlegible")}
    ).drop("parts", "read_as")
    saved_df = run.append("free_form_date_check", findings)
    return saved_df.select(
        "base", "row_no", "column_name", "cell", "cell_text", "reason"
    )


def date_repair_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest a date for each cell that fails strict validation but can be parsed leniently."""
    parsed_df = _load_nonstandard_dates(spark, input_dir).filter(
        col("read_as").isNotNull()
    )
    return parsed_df.select(
        "base",
        "row_no",
        "column_name",
        "cell",
        "cell_text",
        col("read_as").alias("suggestion"),
    )
