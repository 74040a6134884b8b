"""Provider invoice audit reports, used to validate proposals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, lit, nullif, size, when

from claimdesk.functions.numbers import leading_year, whole_pesos
from claimdesk.functions.text import ColumnOrName, trim_whitespace
from claimdesk.jobs.network.bills import normalize_legacy_id
from claimdesk.jobs.run import Run
from claimdesk.operators import conditions as cell
from claimdesk.operators.combine import union_by_name
from claimdesk.sources.sheets import header_positions, promote_header
from claimdesk.sources.tables import read_table, read_tables

# Audit export layout: header line number, raw data columns and required headers.
HEADER_LINE = 5
RAW_COLUMNS = [f"col_{letter}" for letter in "bcdefgh"]
HEADERS = {
    "account_id": "id cuenta",
    "invoice_prefix": "prefijo factura",
    "invoice_no": "factura",
    "approved_text": "valor aprobado",
    "settled_text": "Valor Liquidado",
}


def invoice_lines(exports: DataFrame) -> DataFrame:
    """Return the invoice lines of all audit exports with standardized column names and string values."""
    return promote_header(exports, HEADER_LINE, RAW_COLUMNS, HEADERS)


def find_incomplete_files(exports: DataFrame) -> DataFrame:
    """Return the export files that lack required headers, listing those in ``missing_headers``."""
    headers = header_positions(exports, HEADER_LINE, RAW_COLUMNS, HEADERS)
    files = exports.select("file_name").distinct().join(headers, "file_name", "left")
    missing = array_compact(
        array(*(when(F.col(name).isNull(), header) for name, header in HEADERS.items()))
    )
    return files.select("file_name", missing.alias("missing_headers")).filter(
        size("missing_headers") > 0
    )


def save_invoices(run: Run, exports: DataFrame) -> DataFrame:
    return run.save_all(
        invoices=invoice_lines(exports),
        invoice_files_incomplete=find_incomplete_files(exports),
    )[0]


def get_earliest_case_years(proposals: DataFrame) -> DataFrame:
    year = leading_year("case_no")
    return proposals.groupBy("file_name").agg(
        F.min(year).alias("earliest_year"),
        (count("case_no") - count(year)).alias("unreadable"),
    )


def invoice_report_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw audit exports into a single invoice table and report files with missing headers."""
    run = Run(spark, input_dir, output_dir)
    return save_invoices(run, run.read("invoice_report"))


def unproposed_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return outstanding provider accounts: audited, but neither proposed nor paid.

    Account IDs are trimmed before matching. ``reason`` is ``unreadable_account`` if the ID is missing
    or contains non-digits, and ``unproposed`` otherwise.
    """

    def clean_account_id(col: ColumnOrName) -> Column:
        return nullif(trim_whitespace(col), lit("")).alias("account_id")

    exports, proposals, history = read_tables(
        spark, input_dir, "invoice_report", "network_proposals", "network_history"
    )
    invoices = invoice_lines(exports).filter(
        clean_account_id("account_id").isNotNull() | F.col("invoice_no").isNotNull()
    )
    occurrences = union_by_name(
        invoices.select(
            clean_account_id("account_id"),
            whole_pesos("approved_text").cast("decimal(38,0)").alias("approved"),
        ),
        proposals.select(clean_account_id("case_no")).dropna(),
        history.select(clean_account_id(normalize_legacy_id("case_no"))).dropna(),
    )
    accounts = occurrences.groupBy("account_id").agg(
        count("approved").alias("invoice_lines"),
        F.sum("approved").alias("approved"),
        count("*").alias("mentions"),
    )
    unmatched_df = accounts.filter(F.col("mentions") == F.col("invoice_lines")).drop(
        "mentions"
    )
    return unmatched_df.withColumn(
        "reason",
        when(cell.digits("account_id"), "unproposed").otherwise("unreadable_account"),
    )


def network_earliest_case_year(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each proposal file's earliest case year, which is the start year for the audit report request."""
    return get_earliest_case_years(read_table(spark, input_dir, "network_proposals"))
