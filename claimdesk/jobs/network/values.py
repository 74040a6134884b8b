"""Reconciles proposed amounts with audited amounts and detects duplicate payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    when,
)

from claimdesk.functions.cells import cell_addresses
from claimdesk.functions.numbers import leading_year, whole_pesos
from claimdesk.functions.text import is_true
from claimdesk.jobs.network.bills import (
    YEAR,
    filter_bills,
    validate_year,
    normalize_legacy_id,
    file_date,
    pay_key,
)
from claimdesk.jobs.network.invoices import invoice_lines
from claimdesk.jobs.run import Run
from claimdesk.operators import conditions as cell
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.findings import (
    with_source_after_join,
    defer_source_lookup,
    with_source,
)
from claimdesk.operators.joins import (
    lookup,
    materialise_if_large,
    skew_safe_left_join,
    expand_copies,
)
from claimdesk.operators.numbering import repeat_rows
from claimdesk.operators.rules import Rule, any_of, check, listed
from claimdesk.sources.lists import get_list_entries

# Maps each identifier that must be unique to its report section and exception list.
DUPLICATE_CHECKS = {
    "case_no": ("ValidacionRadicadosDuplicados", "x_repeat_case"),
    "pay_key": ("ValidacionKeyDuplicados", "x_repeat_key"),
}


def _join_invoice_amounts(
    bills: DataFrame, invoices: DataFrame, *amount_cols: str
) -> DataFrame:
    """Left join bills to their invoice lines' ``approved`` or ``settled`` peso amounts; 0 if unmatched."""
    invoice_amounts = invoices.select(
        col("account_id").alias("case_no"),
        *(whole_pesos(f"{name}_text").alias(name) for name in amount_cols),
    )
    return skew_safe_left_join(bills, invoice_amounts, "case_no").fillna(
        dict.fromkeys(amount_cols, 0)
    )


def _explode_identifiers(case_no: Column, key: Column) -> Column:
    """Explode a bill's case number and payment key into ``(identifier, checked)`` rows."""
    return explode(
        map_from_arrays(lit(list(DUPLICATE_CHECKS)), array(case_no, key))
    ).alias("identifier", "checked")


def count_proposed_identifiers(bill_lines: DataFrame, *keep: str) -> DataFrame:
    """Return ``(identifier, checked, copies)`` for the case number and payment key of each row."""
    return bill_lines.select(
        _explode_identifiers(col("case_no"), col("pay_key")), "copies", *keep
    ).dropna()


def get_paid_identifiers(
    history: DataFrame, year: int, *keep: str | Column
) -> DataFrame:
    """Return ``(identifier, checked, paid_year)`` for paid case numbers and keys that count toward duplicates.

    Payments count from the case number's year prefix through the run year; cases from the run year
    are excluded. A payment key starts with its case number, so each history row can be filtered
    independently, and a single aggregation replaces a range join on year.
    """
    case_year = leading_year("checked")
    return (
        history.filter(col("paid_year") <= year)
        .select(
            "paid_year",
            _explode_identifiers(
                normalize_legacy_id("case_no"), normalize_legacy_id("pay_key")
            ),
            *keep,
        )
        .filter((case_year < year) & (case_year <= col("paid_year")))
    )


def find_duplicate_identifiers(
    bill_lines: DataFrame, history: DataFrame, year: int
) -> DataFrame:
    """Return ``(identifier, checked, in_batch, in_history)`` for proposed identifiers that occur more than once."""
    counts = (
        union_by_name(
            count_proposed_identifiers(bill_lines), get_paid_identifiers(history, year)
        )
        .groupBy("identifier", "checked")
        .agg(F.sum("copies").alias("in_batch"), count("paid_year").alias("in_history"))
    )
    return counts.filter(col("in_batch") + col("in_history") > 1)


def join_bills_to_invoices(
    proposals: DataFrame, invoices: DataFrame, *keep: str
) -> DataFrame:
    """Left join bills to their invoice lines to produce the input for the validation table."""
    bills = filter_bills(proposals).select(
        "row_no", "file_name", "case_no", "amount", pay_key().alias("pay_key"), *keep
    )
    return materialise_if_large(
        _join_invoice_amounts(bills, invoices, "approved", "settled")
    )


def reconcile_values(
    proposals: DataFrame, invoices: DataFrame, history: DataFrame, year: int
) -> DataFrame:
    """Build the validation table, with one row per bill and invoice line matched on case number."""
    bill_lines = join_bills_to_invoices(proposals, invoices)
    return build_validation_rows(
        bill_lines, find_duplicate_identifiers(bill_lines, history, year), year
    )


def build_validation_rows(
    bill_lines: DataFrame,
    duplicates: DataFrame,
    year: int,
    per: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the validation columns to the output of `join_bills_to_invoices`.

    Counts from ``duplicates`` are joined on each identifier plus the grouping columns in ``per``.
    """
    joined_df = bill_lines
    duplicates = materialise_if_large(duplicates)
    for identifier, count_col in (("case_no", "case_count"), ("pay_key", "key_count")):
        counts = duplicates.filter(col("identifier") == identifier).select(
            *per,
            col("checked").alias(identifier),
            (col("in_batch") + col("in_history")).alias(count_col),
        )
        joined_df = lookup(
            joined_df, counts, [identifier, *per], measure=False, skewed_like=bill_lines
        )
    amount = whole_pesos("amount")
    return expand_copies(joined_df).select(
        *per,
        *keep,
        "row_no",
        lit(year).alias("run_year"),
        "case_no",
        amount.alias("amount"),
        "pay_key",
        "settled",
        "approved",
        (col("approved") - col("settled")).alias("difference"),
        (amount == col("approved")).alias("values_equal"),
        coalesce("case_count", lit(1)).alias("case_count"),
        when(col("pay_key").isNotNull(), coalesce("key_count", lit(1))).alias(
            "key_count"
        ),
        is_true(cell.digits("case_no", ignoring=",.")).alias("case_ok"),
        is_true(cell.digits("amount", ignoring=",.")).alias("amount_ok"),
        file_date().alias("file_date"),
    )


def check_bill_values(
    proposals: DataFrame, invoices: DataFrame, rule_lists: DataFrame
) -> DataFrame:
    """Validate amounts and case numbers, returning one finding per bill, invoice line and failed rule."""
    bills = with_source(
        filter_bills(proposals), "case_no", "amount", pay_key().alias("pay_key")
    )
    bill_lines = _join_invoice_amounts(bills, invoices, "approved")

    def make_rule(
        name: str,
        col_name: str,
        is_valid: Column,
        exception_col: str,
        exception_list: str,
    ) -> Rule:
        return Rule(
            name,
            [col_name],
            any_of(is_valid, listed(exception_col, exception_list)),
            {"amount": whole_pesos("amount")},
        )

    rules = [
        make_rule(
            "ValidacionValores",
            "amount",
            whole_pesos("amount") == col("approved"),
            "pay_key",
            "x_value",
        ),
        make_rule(
            "ValidacionRadicadoFormato",
            "case_no",
            cell.digits("case_no", ignoring=",."),
            "pay_key",
            "x_case_format",
        ),
        make_rule(
            "ValidacionValor100Formato",
            "amount",
            cell.digits("amount", ignoring=",."),
            "amount",
            "x_amount_format",
        ),
    ]
    return expand_copies(
        check(bill_lines, rules, rule_lists, keep=["pay_key", "approved", "copies"])
    )


def check_duplicate_payments(
    proposals: DataFrame,
    invoices: DataFrame,
    history: DataFrame,
    rule_lists: DataFrame,
    year: int,
) -> DataFrame:
    """Return one finding per bill, invoice line and identifier duplicated in the batch or the history."""
    line_counts = invoices.groupBy(col("account_id").alias("case_no")).agg(
        count("*").alias("copies")
    )
    bills = filter_bills(proposals).select(
        "row_no", "case_no", pay_key().alias("pay_key")
    )
    bill_lines = materialise_if_large(
        lookup(bills, line_counts, "case_no").fillna({"copies": 1})
    )
    exceptions = union_by_name(
        *(
            get_list_entries(rule_lists, exception_list, column="checked").withColumn(
                "identifier", lit(identifier)
            )
            for identifier, (_, exception_list) in DUPLICATE_CHECKS.items()
        )
    )
    duplicates = find_duplicate_identifiers(bill_lines, history, year).join(
        exceptions, ["identifier", "checked"], "anti"
    )
    bill_identifiers = bill_lines.select(
        "row_no", "copies", _explode_identifiers(col("case_no"), col("pay_key"))
    )
    matches = lookup(bill_identifiers, duplicates, ["identifier", "checked"], "inner")
    findings = with_source_after_join(
        lookup(proposals, matches, "row_no", "inner"), proposals
    )
    is_case_no = col("identifier") == "case_no"
    finding_cols = {
        "rule": when(is_case_no, DUPLICATE_CHECKS["case_no"][0]).otherwise(
            DUPLICATE_CHECKS["pay_key"][0]
        ),
        "cells": when(is_case_no, cell_addresses("case_no")).otherwise(
            cell_addresses("case_no", "amount")
        ),
    }
    return repeat_rows(findings.withColumns(finding_cols), "copies")


def network_value_reconcile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
) -> DataFrame:
    """Save the validation table: proposed vs. audited amounts, duplicate counts, format flags and file date."""
    run = Run(spark, input_dir, output_dir)
    proposals, exports, history = run.read_all(
        "network_proposals", "invoice_report", "network_history"
    )
    validation_df = reconcile_values(
        proposals, invoice_lines(exports), history, validate_year(year)
    )
    return run.save("network_validation", validation_df)


def network_value_findings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report proposals that differ from the audited amount or have a malformed amount or case number."""
    run = Run(spark, input_dir, output_dir)
    proposals, exports, rule_lists = run.read_all(
        "network_proposals", "invoice_report", "rule_lists"
    )
    findings = check_bill_values(proposals, invoice_lines(exports), rule_lists)
    saved = run.append(
        "network_value_findings", defer_source_lookup(findings, proposals)
    )
    return saved.select("rule", "row_no", "pay_key", "amount", "approved")


def network_duplicate_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
) -> DataFrame:
    """Report proposals whose case number or payment key is duplicated in the batch or was already paid."""
    run = Run(spark, input_dir, output_dir)
    proposals, exports, history, rule_lists = run.read_all(
        "network_proposals", "invoice_report", "network_history", "rule_lists"
    )
    findings = check_duplicate_payments(
        proposals, invoice_lines(exports), history, rule_lists, validate_year(year)
    )
    saved = run.append(
        "network_duplicate_payments", defer_source_lookup(findings, proposals)
    )
    return saved.select("rule", "row_no", "checked", "in_batch", "in_history")
