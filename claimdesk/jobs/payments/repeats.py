"""Detects payments that conflict with or duplicate earlier payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    row_number,
    shiftright,
    struct,
    unix_date,
)

from claimdesk.functions.dates import day
from claimdesk.functions.numbers import money
from claimdesk.functions.text import is_true
from claimdesk.jobs.run import Run
from claimdesk.operators.duplicates import find_conflicting_groups
from claimdesk.operators.findings import (
    as_findings,
    with_source_after_join,
    defer_source_lookup,
)
from claimdesk.sources.lists import get_list_entries
from claimdesk.sources.tables import read_table

DUPLICATE_KEY = ["insured_doc", "cover", "amount"]

# Row numbers are unique, so a block of consecutive row numbers has at most 2**BLOCK_BITS rows.
BLOCK_BITS = 20


def policy_first_seen_conflicts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report payments whose policyholder document differs from the first one recorded for the policy."""
    run = Run(spark, input_dir, output_dir)
    payments, rule_lists = run.read_all("claim_payments", "rule_lists")
    conflicts = find_conflicting_groups(
        payments, "policy_no", "holder_doc", get_list_entries(rule_lists, "x_holder")
    )
    mismatches = with_source_after_join(
        conflicts.filter("differs"), payments, "policy_no", "holder_doc"
    )
    renamed_df = mismatches.drop("differs").withColumnRenamed(
        "first_value", "first_doc"
    )
    findings = as_findings(
        renamed_df, "PolizaVariosDocumentos", "policy_no", "holder_doc"
    )
    saved = run.append(
        "policy_first_seen_conflicts", defer_source_lookup(findings, payments)
    )
    return saved.select(
        "row_no", "policy_no", "holder_doc", "first_doc", "first_row_no", "cells"
    )


def find_duplicate_payments(
    payments: DataFrame, days: int, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Return payments that follow another with the same insured, cover and amount by at most ``days`` days.

    To handle skew, rows are ranked only within their day and row number block, and the time window runs
    over one aggregated row per block. A hot key, such as a placeholder document on a third of all
    payments, is therefore never sorted in a single task.
    """
    block_keys = [*DUPLICATE_KEY, "day", "block"]
    typed_df = payments.select(
        "row_no",
        "insured_doc",
        "cover",
        money("amount").alias("amount"),
        unix_date(day("finance_date")).alias("day"),
        shiftright("row_no", block_bits).alias("block"),
        "payment_no",
    )
    valid_df = typed_df.filter(col("amount") > 0).dropna(subset=block_keys)
    payment = struct("row_no", "day", "payment_no")

    day_window, block_window = (
        Window.partitionBy(*DUPLICATE_KEY).orderBy(*cols)
        for cols in (["day"], ["day", "block"])
    )
    expired_count = coalesce(
        F.sum("rows").over(
            day_window.rangeBetween(Window.unboundedPreceding, -days - 1)
        ),
        lit(0),
    )
    block_offsets = (
        valid_df.groupBy(*block_keys)
        .agg(count("*").alias("rows"), F.max(payment).alias("last"))
        .withColumn(
            "rows_before",
            F.sum("rows").over(block_window) - col("rows") - expired_count,
        )
        .withColumn("last_before", lag("last").over(block_window))
        .filter(col("rows") + col("rows_before") > 1)
    )
    row_window = Window.partitionBy(*block_keys).orderBy("row_no")
    ranked_df = valid_df.join(block_offsets.hint("merge"), block_keys).withColumns(
        {
            "previous": coalesce(lag(payment).over(row_window), "last_before"),
            "earlier_rows": col("rows_before") + row_number().over(row_window) - 1,
        }
    )
    return ranked_df.filter(col("earlier_rows") > 0).select(
        "row_no",
        col("previous.row_no").alias("previous_row_no"),
        (col("day") - col("previous.day")).alias("days_since"),
        "earlier_rows",
        is_true(col("payment_no") == col("previous.payment_no")).alias("same_voucher"),
    )


def repeated_payments_within_days(
    spark: SparkSession, input_dir: str, *, days: int = 30
) -> DataFrame:
    """Return potential duplicate payments: the same insured, cover and amount paid again within ``days`` days."""
    return find_duplicate_payments(read_table(spark, input_dir, "claim_payments"), days)
