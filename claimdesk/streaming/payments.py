"""Streaming validation, monthly totals and ledger reconciliation for payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, datediff, lit, when

from claimdesk.functions.dates import day, year_month
from claimdesk.functions.numbers import money, total
from claimdesk.jobs.payments.checks import case_number_rule, concept_rule, overdue_rule
from claimdesk.jobs.payments.totals import TOTALS
from claimdesk.jobs.run import Run
from claimdesk.jobs.sequence.numbers import for_provider
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.findings import format_row_findings
from claimdesk.operators.rules import check
from claimdesk.sources.tables import stream_table
from claimdesk.streaming.follow import FILES_PER_BATCH, run_stream, upsert_stream

LATE_AFTER_DAYS = 30


def stream_payment_findings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Validate the case number, concept and age of incoming payments and return all findings so far."""
    run = Run(
        spark, input_dir, output_dir, run_id="payment-stream", base="claim_payments"
    )
    lists = run.read("rule_lists")
    rules = [case_number_rule(), concept_rule(), overdue_rule()]

    def append_findings(payments: DataFrame, batch_id: int) -> None:
        run.append(str(batch_id), check(payments, rules, lists))

    run_stream(
        run,
        "payment_findings",
        stream_table(spark, input_dir, "claim_payments", files_per_batch),
        append_findings,
        interval,
    )
    stream_batches = [
        batch
        for batch in run.report.table.batches()
        if batch.label.startswith(run.run_id)
    ]
    return format_row_findings(
        run.report.table.read(
            stream_batches, "rule string, row_no bigint, cells string"
        )
    )


def stream_month_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain payment totals by line of business and month. Late rows update the month they belong to."""
    key_cols = ["line_name", "finance_month"]
    totals = (
        stream_table(spark, input_dir, "claim_payments", files_per_batch)
        .withColumn("finance_month", year_month(day("finance_date")))
        .dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("row_count"),
            *(total(money(column)).alias(name) for column, name in TOTALS.items()),
        )
    )
    is_balanced = col("total_amount") == col("total_own") + col("total_coinsurer")
    changes = totals.withColumns({"balanced": is_balanced, "removed": lit(False)})
    return upsert_stream(
        Run(spark, input_dir, output_dir), "month_totals", changes, key_cols, interval
    )


def stream_ledger_matching(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of payment numbers that are ``unlisted``, ``unpaid`` or paid ``late``.

    Uses a union and aggregation instead of a stream-stream join, so the state is a few counters per
    payment number, regardless of arrival order or duplicates.
    """
    ledger = stream_table(spark, input_dir, "payment_ledger", files_per_batch).select(
        "payment_no", "issued_on", for_provider().alias("for_provider")
    )
    payments = stream_table(spark, input_dir, "claim_payments", files_per_batch).select(
        "payment_no", day("finance_date").alias("paid_on")
    )
    payment_stats = (
        union_by_name(ledger, payments)
        .filter(col("payment_no").isNotNull())
        .groupBy("payment_no")
        .agg(
            F.min("issued_on").alias("issued_on"),
            F.min("paid_on").alias("paid_on"),
            count("for_provider").alias("ledger_rows"),
            count_if(col("for_provider").isNull()).alias("payment_rows"),
            bool_and("for_provider").alias("for_provider"),
        )
    )
    status = (
        when(col("ledger_rows") == 0, "unlisted")
        .when((col("payment_rows") == 0) & ~col("for_provider"), "unpaid")
        .when(datediff("paid_on", "issued_on") > LATE_AFTER_DAYS, "late")
    )
    changes = payment_stats.select(
        "payment_no",
        status.alias("status"),
        "issued_on",
        "paid_on",
        "ledger_rows",
        "payment_rows",
        status.isNull().alias("removed"),
    )
    return upsert_stream(
        Run(spark, input_dir, output_dir),
        "unmatched_numbers",
        changes,
        ["payment_no"],
        interval,
    )
