"""Run a catalog of row-level rules or comparisons against multiple claim tables."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cache, partial
from importlib import resources

from pyspark.errors import (
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    SparkRuntimeException,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, substring_index, when

from claimdesk.jobs.run import Run
from claimdesk.operators.catalog import RuleError, compile_rule
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.comparisons import run_comparisons, compile_comparison
from claimdesk.operators.findings import attach_source
from claimdesk.operators.rules import Rule, check
from claimdesk.session import literal_rows, run_concurrently
from claimdesk.sinks.scratch import checkpoint_to_scratch

log = logging.getLogger(__name__)

CLAIM_TABLES = ("claim_intake", "claim_payments", "claim_objections")

# Errors that a rule's SQL can raise on a row. Anything else is treated as a cluster failure and fails the job.
_ROW_ERRORS = (
    ArithmeticException,
    ArrayIndexOutOfBoundsException,
    DateTimeException,
    IllegalArgumentException,
    SparkRuntimeException,
)


def load_catalog(
    spark: SparkSession, path: str | None, default: str
) -> dict[int, object]:
    """Load a JSON catalog keyed by rule number, using the packaged ``default`` if no path is given.

    An entry's number is its ``rule_no``, defaulting to its one-based position. If the number is invalid
    or a duplicate, the entry is replaced by a `RuleError` keyed by its negated position.
    """
    if path is None:
        text = (
            resources.files(__package__).joinpath(default).read_text(encoding="utf-8")
        )
    else:
        text = spark.read.text(path, wholetext=True).first().value
    entries = json.loads(text)
    if not isinstance(entries, list):
        raise ValueError("a catalog must be a JSON array of rules")
    catalog: dict[int, object] = {}
    for position, entry in enumerate(entries, start=1):
        rule_no = str(
            entry.get("rule_no", position) if isinstance(entry, Mapping) else position
        )
        if not re.fullmatch("[0-9]{1,9}", rule_no):
            catalog[-position] = RuleError(
                f"entry {position} has the rule number {rule_no!r}, which is no whole number"
            )
        elif int(rule_no) in catalog:
            catalog[-position] = RuleError(
                f"entry {position} repeats the rule number {rule_no}"
            )
        elif isinstance(entry, Mapping):
            catalog[int(rule_no)] = entry
        else:
            catalog[-position] = entry
    return catalog


def _apply_catalog(
    run: Run, base: str, sheet: DataFrame, lists: DataFrame | None, catalog: Mapping
) -> DataFrame:
    """Return a table's findings, plus one row per rule with its rejection ``message``, if any."""
    rules: dict[int, Rule] = {}
    rejections: dict[int, str] = {}
    for rule_no, entry in catalog.items():
        try:
            rules[rule_no] = replace(
                compile_rule(entry, sheet),
                details={"base": lit(base), "rule_no": lit(rule_no)},
            )
        except RuleError as exc:
            rejections[rule_no] = str(exc)

    def run_rules(rule_nos: list[int]) -> list[DataFrame]:
        """Run the rules in one pass. On a row-level error, bisect the list to isolate the failing rule."""
        try:
            findings = check(sheet, [rules[rule_no] for rule_no in rule_nos], lists)
            return [
                run.append(f"catalog-{base}-{rule_nos[0]}", findings).select(
                    "base", "rule_no", "row_no", "cells"
                )
            ]
        except _ROW_ERRORS as exc:
            if len(rule_nos) > 1:
                return run_rules(rule_nos[: len(rule_nos) // 2]) + run_rules(
                    rule_nos[len(rule_nos) // 2 :]
                )
            rejections[rule_nos[0]] = str(exc).strip().splitlines()[0]
            return []

    findings = run_rules(list(rules)) if rules else []
    statuses = [(base, rule_no, rejections.get(rule_no)) for rule_no in catalog]
    schema = "base string, rule_no int, message string, row_no bigint, cells string"
    return union_by_name(
        literal_rows(run.spark, [(*status, None, None) for status in statuses], schema),
        *findings,
    )


def rule_catalog_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    catalog: str | None = None,
    bases: Sequence[str] = CLAIM_TABLES,
) -> DataFrame:
    """Apply a JSON rule catalog to each table in a single scan and return every rule's status.

    ``SUCCESS`` means that findings were reported and ``INFO`` that there were none. ``ERROR`` means
    that the rule was rejected; the saved status table has the reason, and the other rules still ran.
    """
    run = Run(spark, input_dir, output_dir)
    entries = load_catalog(spark, catalog, "base_rules.json")
    sheets = run.read_all(*bases)
    needs_lists = any(
        isinstance(entry, Mapping) and entry.keys() & {"lists", "or_listed"}
        for entry in entries.values()
    )
    lists = run.read("rule_lists") if needs_lists else None
    results = run_concurrently(
        spark,
        (
            partial(_apply_catalog, run, *args, lists, entries)
            for args in zip(bases, sheets)
        ),
    )

    is_rejected = count("message") > 0
    finding_count = count("row_no")
    status_df = (
        union_by_name(*results)
        .groupBy("base", "rule_no")
        .agg(
            when(is_rejected, "ERROR")
            .when(finding_count > 0, "SUCCESS")
            .otherwise("INFO")
            .alias("status"),
            when(~is_rejected, finding_count).alias("findings"),
            substring_index(min_by("cells", "row_no"), ",", 1).alias("first_cell"),
            F.max("message").alias("message"),
        )
    )
    return run.save("catalog_status", status_df).drop("message")


def comparison_catalog_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    catalog: str | None = None,
    bases: Sequence[str] = CLAIM_TABLES,
) -> DataFrame:
    """Apply a JSON catalog of first-seen and master-lookup comparisons to each table and return the findings.

    Rules that cannot be applied are logged and saved with the reason. The remaining rules still run.
    """
    run = Run(spark, input_dir, output_dir)
    entries = load_catalog(spark, catalog, "base_comparisons.json")
    lists, *sheets = run.read_all("rule_lists", *bases)
    read_master, rejections = cache(run.read), []

    def apply_comparisons(base: str, sheet: DataFrame) -> list[DataFrame]:
        comparisons = []
        for rule_no, entry in entries.items():
            try:
                comparisons.append(
                    compile_comparison(rule_no, entry, sheet, read_master)
                )
            except RuleError as exc:
                log.warning("rule %d is rejected for %s: %s", rule_no, base, exc)
                rejections.append((base, rule_no, str(exc)))
        if not comparisons:
            return []
        findings = checkpoint_to_scratch(
            run_comparisons(sheet, comparisons, lists).withColumn("base", lit(base))
        )
        return [run.append(f"comparisons-{base}", attach_source(findings, sheet))]

    results = run_concurrently(
        spark, (partial(apply_comparisons, *args) for args in zip(bases, sheets))
    )
    run.save(
        "comparison_rejections",
        literal_rows(spark, rejections, "base string, rule_no int, message string"),
    )
    empty_df = literal_rows(
        spark,
        [],
        "base string, rule_no int, row_no bigint, expected string, cells string",
    )
    return union_by_name(
        empty_df,
        *(
            findings.select(empty_df.columns)
            for result in results
            for findings in result
        ),
    )
