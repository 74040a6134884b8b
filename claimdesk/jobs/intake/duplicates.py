"""Detects duplicate claims, claims with conflicting insured IDs and claims re-entered from the prior year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from claimdesk.functions.text import build_composite_key
from claimdesk.jobs.intake.snapshot import get_intake_snapshot
from claimdesk.jobs.run import Run
from claimdesk.operators.combine import count_by_source, union_by_name
from claimdesk.operators.duplicates import (
    find_conflicting_groups,
    get_exception_keys,
    explode_keys,
)
from claimdesk.operators.findings import (
    as_findings,
    with_source_after_join,
    defer_source_lookup,
)
from claimdesk.operators.joins import is_small, lookup
from claimdesk.sinks.scratch import checkpoint_to_scratch
from claimdesk.sources.lists import get_list_entries

# Columns of the seven composite keys used to identify duplicate claims in the register.
DUPLICATE_KEYS = (
    ("claim_no", "case_no"),
    ("claim_no", "case_no", "cover"),
    ("claim_no", "case_no", "cover", "reserve"),
    ("claim_no", "case_no", "cover", "loss_date"),
    ("claim_no", "case_no", "cover", "credit_no"),
    ("insured_doc", "cover", "reserve"),
    ("insured_doc", "cover", "credit_no"),
)
_KEY = ["key_no", "key"]
_REPORTED_KEY = 3


def _keys() -> list[Column]:
    return [
        build_composite_key(columns, if_null={"credit_no": "0"})
        for columns in DUPLICATE_KEYS
    ]


def _get_key_exceptions(rule_lists: DataFrame, prefix: str) -> DataFrame:
    return get_exception_keys(
        rule_lists,
        [f"{prefix}{key_no}" for key_no in range(1, len(DUPLICATE_KEYS) + 1)],
    )


def _filter_matching_all_keys(
    intake: DataFrame, candidates: DataFrame, match_keys: DataFrame, *aggregates: Column
) -> DataFrame:
    """Returns the candidate rows with all seven keys in ``match_keys``, plus aggregates over those matches."""
    matches = lookup(explode_keys(candidates, _keys()), match_keys, _KEY, "inner")
    per_row = matches.groupBy("row_no").agg(count("*").alias("_keys"), *aggregates)
    full_matches = per_row.filter(col("_keys") == len(DUPLICATE_KEYS)).drop("_keys")
    reported_key = _keys()[_REPORTED_KEY - 1].alias(f"key_{_REPORTED_KEY}")
    return with_source_after_join(
        lookup(intake, full_matches, "row_no", "inner"),
        intake,
        "claim_no",
        "case_no",
        reported_key,
    )


def _find_duplicate_candidates(intake: DataFrame) -> DataFrame:
    """Returns the key columns of the few rows whose reported key may be duplicated, comparing only hashes."""
    key_columns = dict.fromkeys(name for key in DUPLICATE_KEYS for name in key)
    hashed = intake.select(
        "row_no", *key_columns, xxhash64(_keys()[_REPORTED_KEY - 1]).alias("_hash")
    )
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    return checkpoint_to_scratch(
        lookup(hashed, duplicate_hashes, "_hash", "semi").drop("_hash")
    )


def check_duplicates(intake: DataFrame, rule_lists: DataFrame) -> DataFrame:
    """Finds every row whose keys each occur in some other row, unless any key is on an exception list.

    A large register is prefiltered to rows duplicated on one key before all seven keys are counted.
    """
    candidates = intake if is_small(intake) else _find_duplicate_candidates(intake)
    counts = count_by_source(
        _KEY,
        holders=explode_keys(candidates, _keys()),
        excepted=_get_key_exceptions(rule_lists, "x_dup"),
    )
    counts = counts.filter(col("excepted") == 0).drop("excepted")
    if candidates is not intake:
        # A key that is unique among the candidates may still match a non-candidate row.
        keys_to_recount = lookup(
            explode_keys(intake, _keys()),
            counts.filter(col("holders") == 1),
            _KEY,
            "semi",
        )
        counts = union_by_name(
            counts, keys_to_recount.groupBy(_KEY).agg(count("*").alias("holders"))
        )
    duplicate_count = F.max(when(col("key_no") == _REPORTED_KEY, col("holders"))).alias(
        "copies"
    )
    duplicates = _filter_matching_all_keys(
        intake, candidates, counts.filter(col("holders") > 1), duplicate_count
    )
    return as_findings(duplicates, "RegistrosDuplicados", "claim_no", "case_no")


def check_prior_year_duplicates(
    intake: DataFrame, archive: DataFrame, rule_lists: DataFrame, year: int
) -> DataFrame:
    """Finds prior-year cases with all keys in that year's final snapshot, unless every key has an exception."""
    candidates = intake.filter(col("case_no").startswith(str(year - 1)))
    counts = count_by_source(
        _KEY,
        holders=explode_keys(candidates, _keys()),
        archived=explode_keys(
            get_intake_snapshot(archive, dt.date(year - 1, 12, 31)), _keys()
        ),
        excepted=_get_key_exceptions(rule_lists, "x_year"),
    )
    shared_keys = counts.filter((col("holders") > 0) & (col("archived") > 0)).select(
        *_KEY, "excepted"
    )
    duplicates = _filter_matching_all_keys(
        candidates, candidates, shared_keys, F.min("excepted").alias("excepted")
    )
    violations = duplicates.filter(col("excepted") == 0).drop("excepted")
    return as_findings(violations, "RepetidosAnioAnterior", "claim_no", "case_no")


def check_conflicting_claims(intake: DataFrame, rule_lists: DataFrame) -> DataFrame:
    """Finds all rows of each claim that has more than one distinct ``insured_doc``."""
    conflicts = find_conflicting_groups(
        intake, "claim_no", "insured_doc", get_list_entries(rule_lists, "x_claim")
    )
    rows = with_source_after_join(
        conflicts, intake, "claim_no", "insured_doc"
    ).withColumnRenamed("first_value", "first_doc")
    return as_findings(rows, "SiniestroVariosDocumentos", "claim_no", "insured_doc")


def intake_duplicate_registers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reports duplicate rows in the register, so that reserves are not double-counted."""
    run = Run(spark, input_dir, output_dir)
    intake, rule_lists = run.read_all("claim_intake", "rule_lists")
    findings = defer_source_lookup(check_duplicates(intake, rule_lists), intake)
    return run.append("intake_duplicate_registers", findings).select(
        "row_no", "key_3", "copies", "cells"
    )


def intake_prior_year_repeats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2024,
) -> DataFrame:
    """Reports cases from the year before ``year`` that were re-entered in the new year's register."""
    run = Run(spark, input_dir, output_dir)
    intake, archive, rule_lists = run.read_all(
        "claim_intake", "claim_archive", "rule_lists"
    )
    findings = defer_source_lookup(
        check_prior_year_duplicates(intake, archive, rule_lists, year), intake
    )
    return run.append("intake_prior_year_repeats", findings).select(
        "row_no", "claim_no", "case_no", "key_3"
    )


def intake_conflicting_claim_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reports every row of the claims that are recorded under more than one insured person."""
    run = Run(spark, input_dir, output_dir)
    intake, rule_lists = run.read_all("claim_intake", "rule_lists")
    findings = defer_source_lookup(check_conflicting_claims(intake, rule_lists), intake)
    saved = run.append("intake_conflicting_claim_rows", findings)
    return saved.select(
        "row_no", "claim_no", "insured_doc", "first_doc", "differs", "cells"
    )
