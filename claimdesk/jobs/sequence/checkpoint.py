"""Incremental monthly checks of the payment number sequence, with a checkpoint saved after each month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from claimdesk.functions.dates import Period
from claimdesk.jobs.run import Run
from claimdesk.jobs.sequence.numbers import (
    CHECKPOINT_SCHEMA,
    PENDING_KINDS,
    get_payment_activity,
    advance_by_count,
    advance_by_ledger,
    build_initial_checkpoint,
)
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.joins import lookup
from claimdesk.sinks.saved import SavedTable
from claimdesk.sinks.scratch import checkpoint_to_scratch

MONTH = "2024-11"


class CheckpointStore:
    """Stores one checkpoint per month. Pending numbers and bounds share a table, so they update atomically."""

    def __init__(self, table: SavedTable, lists: DataFrame) -> None:
        self.table = table
        self.lists = lists

    def before(self, month: str) -> DataFrame:
        """Return the latest checkpoint before ``month``, or the initial checkpoint if there is none."""
        earlier = [batch for batch in self.table.batches() if batch.label < month]
        return (
            self.table.read(earlier[-1:], CHECKPOINT_SCHEMA)
            if earlier
            else build_initial_checkpoint(self.lists)
        )

    def advance(
        self,
        month: str,
        step: Callable[[DataFrame, DataFrame], DataFrame],
        activity: DataFrame,
    ) -> DataFrame:
        """Compute, save and return the checkpoint for ``month``, or read it if it already exists."""
        batches = self.table.batches()
        existing = [batch for batch in batches if batch.label == month]
        if existing:
            return self.table.read(existing, CHECKPOINT_SCHEMA)
        if batches and batches[-1].label > month:
            raise ValueError(
                f"the checkpoint stands at {batches[-1].label} and cannot go back to {month}"
            )
        if batches and len(Period.of_months(batches[-1].label, month).months) > 2:
            raise ValueError(
                f"the checkpoint stands at {batches[-1].label}, so numbers paid since would count as missing in"
                f" {month}; check the months in between first, as sequence_catch_up does"
            )
        return self.table.write(
            step(self.before(month), activity.filter(col("month") == month)), month
        )


def advance_payment_checkpoint(
    run: Run, payments: DataFrame, ledger: DataFrame, lists: DataFrame, month: str
) -> DataFrame:
    period = Period.of_months(month)
    store = CheckpointStore(run.table("payment_checkpoint"), lists)
    return store.advance(
        period.months[0],
        advance_by_ledger,
        get_payment_activity(payments, ledger, period),
    )


def payments_sequence_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: str = MONTH,
) -> DataFrame:
    """Find the month's issued but unpaid payment numbers and return the new checkpoint."""
    run = Run(spark, input_dir, output_dir)
    return advance_payment_checkpoint(
        run, *run.read_all("claim_payments", "payment_ledger", "rule_lists"), month
    )


def sequence_gaps_by_count(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    month: str = MONTH,
) -> DataFrame:
    """Report gaps in a range sized by the month's count of newly paid numbers, and return the checkpoint.

    This is the objections desk's sequence check, which maintains a separate checkpoint.
    """
    period = Period.of_months(month)
    month = period.months[0]
    run = Run(spark, input_dir, output_dir, run_id=month)
    payments, ledger, lists = run.read_all(
        "claim_payments", "payment_ledger", "rule_lists"
    )
    store = CheckpointStore(run.table("count_checkpoint"), lists)
    checkpoint = store.advance(
        month, advance_by_count, get_payment_activity(payments, ledger, period)
    )

    missing = checkpoint.filter(col("kind") == "missing").drop("kind")
    issued = ledger.filter(period.includes("issued_on"))
    not_issued = missing.join(
        issued.select("payment_no").distinct(), "payment_no", "anti"
    )
    findings = union_by_name(lookup(issued, missing, "payment_no", "inner"), not_issued)
    run.append(
        "sequence_gaps_by_count",
        findings.withColumn("rule", lit("ConsecutivosFaltantes")),
    )
    return checkpoint


def sequence_catch_up(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first_month: str = MONTH,
    last_month: str = "2025-01",
) -> DataFrame:
    """Backfill the payments desk's sequence check over a range of months and summarize each month.

    The inputs are read once for all months. A restart resumes from the last saved checkpoint.
    """
    period = Period.of_months(first_month, last_month)
    run = Run(spark, input_dir, output_dir)
    payments, ledger, lists = run.read_all(
        "claim_payments", "payment_ledger", "rule_lists"
    )
    store = CheckpointStore(run.table("payment_checkpoint"), lists)
    activity = checkpoint_to_scratch(get_payment_activity(payments, ledger, period))
    monthly_states = []
    for month in period.months:
        previous = store.before(month)
        current = store.advance(month, advance_by_ledger, activity)
        previous_pending = previous.filter(col("kind").isin(*PENDING_KINDS)).withColumn(
            "kind", lit("was_pending")
        )
        monthly_states.append(
            union_by_name(previous_pending, current).withColumn("run_month", lit(month))
        )

    kind_flags = (
        bool_or(col("kind") == kind).alias(kind)
        for kind in ("was_pending", *PENDING_KINDS, "last")
    )
    numbers = (
        union_by_name(*monthly_states)
        .groupBy("series", "run_month", "payment_no")
        .agg(*kind_flags)
    )
    monthly_summary = numbers.groupBy("series", "run_month").agg(
        count_if(col("was_pending") & ~col("carried")).alias("settled"),
        count_if("missing").alias("missing"),
        count_if(col("carried") | col("missing")).alias("pending"),
        F.max(when(col("last"), col("payment_no"))).alias("last_no"),
    )
    return monthly_summary.filter(col("last_no").isNotNull())
