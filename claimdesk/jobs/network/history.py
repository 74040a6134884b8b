"""Provider payment history: batch appends and case lookups."""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, lit, nullif

from claimdesk.functions.numbers import whole_pesos
from claimdesk.jobs.network.bills import (
    YEAR,
    filter_bills,
    validate_year,
    normalize_legacy_id,
    pay_key,
)
from claimdesk.jobs.run import Run
from claimdesk.layout import SCHEMAS
from claimdesk.operators.bloom import build_filter, might_contain
from claimdesk.operators.combine import fingerprint, union_by_name
from claimdesk.sources.tables import read_tables

HISTORY_TABLE = "network_history"
_SCHEMA = SCHEMAS[HISTORY_TABLE]


def compute_batch_label(proposals: DataFrame) -> str:
    """Return a deterministic batch label, so resubmitting the same bills yields the same label."""
    return "proposals-" + fingerprint(
        filter_bills(proposals).select("file_name", "row_no", "case_no", "amount")
    )


def read_history_before(
    run: Run, initial_history: DataFrame, batch_label: str
) -> DataFrame:
    """Read the history batches stored before ``batch_label``, or return ``initial_history`` if there are none."""
    table = run.table(HISTORY_TABLE)
    prior_batches = list(
        takewhile(lambda batch: batch.label != batch_label, table.batches())
    )
    return table.read(prior_batches, _SCHEMA) if prior_batches else initial_history


def append_to_history(
    run: Run,
    initial_history: DataFrame,
    proposals: DataFrame,
    year: int,
    batch_label: str,
) -> DataFrame:
    """Idempotently append the bills to the history's ``year`` partition and return the full history."""
    table = run.table(HISTORY_TABLE)
    payments = filter_bills(proposals).select(
        lit(year).alias("paid_year"),
        "case_no",
        whole_pesos("amount").cast("string").alias("amount"),
        pay_key().alias("pay_key"),
    )
    table.write(
        initial_history.select(*_SCHEMA.names), "opening", partition_by=["paid_year"]
    )
    table.write(payments, batch_label, partition_by=["paid_year"])
    return table.read(schema=_SCHEMA).select(*_SCHEMA.names)


def network_history_append(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
) -> DataFrame:
    """Append the proposals to the stored payment history. Resubmitting the same batch is a no-op."""
    run = Run(spark, input_dir, output_dir)
    initial_history, proposals = run.read_all(HISTORY_TABLE, "network_proposals")
    return append_to_history(
        run,
        initial_history,
        proposals,
        validate_year(year),
        compute_batch_label(proposals),
    )


def history_value_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the payment count and first and last payment year for each proposed case; null if never paid."""
    proposals, history = read_tables(
        spark, input_dir, "network_proposals", HISTORY_TABLE
    )
    paid_cases = history.select(
        normalize_legacy_id("case_no").alias("case_no"), "paid_year"
    )
    case_stats = (
        union_by_name(
            filter_bills(proposals).select("case_no", lit(True).alias("proposed")),
            paid_cases,
        )
        .groupBy("case_no")
        .agg(
            bool_or("proposed").alias("proposed"),
            nullif(count("paid_year"), lit(0)).alias("times_paid"),
            F.min("paid_year").alias("first_year"),
            F.max("paid_year").alias("last_year"),
        )
    )
    return case_stats.filter("proposed").drop("proposed")


def approx_history_screen(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    reuse_summary: bool = False,
) -> DataFrame:
    """Screen proposed cases against a Bloom filter of paid cases, with no false negatives.

    The filter is saved. With ``reuse_summary``, a later batch is screened against the saved filter
    without reading the history.
    """
    run = Run(spark, input_dir, output_dir)
    proposed_cases = (
        filter_bills(run.read("network_proposals")).select("case_no").distinct()
    )
    if reuse_summary:
        bloom_filter = run.table("network_history_summary").latest()
    else:
        paid_cases = run.read(HISTORY_TABLE).select(
            normalize_legacy_id("case_no").alias("case_no")
        )
        bloom_filter = run.save(
            "network_history_summary", build_filter(paid_cases, "case_no")
        )
    return might_contain(bloom_filter, proposed_cases, "case_no", "maybe_paid")
