"""Read-only reports on the ledger and pending payment numbers. These do not update checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, greatest, lag, lit, row_number, when

from claimdesk.functions.dates import Period, day
from claimdesk.jobs.sequence.checkpoint import MONTH
from claimdesk.jobs.sequence.numbers import get_listed_payment_numbers, series
from claimdesk.operators.combine import count_by_source
from claimdesk.operators.numbering import repeat_rows
from claimdesk.sources.tables import read_tables


def pending_number_settlement(
    spark: SparkSession, input_dir: str, *, month: str = MONTH
) -> DataFrame:
    """Classify pending numbers as ``settled`` or ``open`` for the month, and other paid numbers as ``new``."""
    payments, lists = read_tables(spark, input_dir, "claim_payments", "rule_lists")
    paid = payments.filter(
        Period.of_months(month).includes(day("finance_date"))
        & col("payment_no").isNotNull()
    )
    counts = count_by_source(
        ["payment_no"],
        listed=get_listed_payment_numbers(lists, "seq_pending"),
        payment_rows=paid,
    )
    status = (
        when(col("listed") == 0, "new")
        .when(col("payment_rows") > 0, "settled")
        .otherwise("open")
    )
    classified = counts.withColumns(
        {"status": status, "times": greatest("listed", lit(1))}
    )
    return repeat_rows(classified, "times").select(
        "payment_no", "status", "payment_rows"
    )


def ledger_gap_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the gaps in the ledger's number sequence, with a count of the paid numbers in each gap.

    Issued and paid numbers are ranked together, so the rank difference between adjacent ledger numbers
    gives that count without a range join. Each window partition holds at most a million numbers.
    """
    ledger, payments = read_tables(spark, input_dir, "payment_ledger", "claim_payments")
    counts = (
        count_by_source(["payment_no"], issued=ledger, paid=payments)
        .dropna()
        .select("*", series())
    )
    series_window = Window.partitionBy("series").orderBy("payment_no")
    issued = counts.withColumn("place", row_number().over(series_window)).filter(
        col("issued") > 0
    )
    gaps = issued.select(
        "series",
        "payment_no",
        (col("payment_no") - lag("payment_no").over(series_window) - 1).alias(
            "gap_size"
        ),
        (col("place") - lag("place").over(series_window) - 1)
        .cast("bigint")
        .alias("paid_numbers"),
    )
    return gaps.filter(col("gap_size") > 0).select(
        "series",
        (col("payment_no") - col("gap_size")).alias("gap_start"),
        (col("payment_no") - 1).alias("gap_end"),
        "gap_size",
        "paid_numbers",
    )
