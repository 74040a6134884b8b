"""Maintains the persisted claim register, with one row per claim, case and cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, struct, when

from claimdesk.jobs.run import Run
from claimdesk.layout import RECORD_KEY
from claimdesk.operators.combine import fingerprint
from claimdesk.operators.differences import get_latest_records
from claimdesk.session import run_concurrently

TRACKED_COLUMNS = ("insured_doc", "holder", "reserve")


def get_latest_entries(df: DataFrame) -> DataFrame:
    """Returns the latest entry for each record key, dropping rows with a null key column."""
    return get_latest_records(
        df.dropna(subset=list(RECORD_KEY)), RECORD_KEY, TRACKED_COLUMNS
    )


def upsert_entries(register: DataFrame, batch: DataFrame) -> DataFrame:
    """Upserts the batch into the register and returns the result with each record's ``outcome``."""
    existing = register.select(*RECORD_KEY, struct(*TRACKED_COLUMNS).alias("old"))
    incoming = batch.select(*RECORD_KEY, struct(*TRACKED_COLUMNS).alias("new"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = existing.join(incoming, list(RECORD_KEY), "full").withColumn(
        "entry", coalesce("new", "old")
    )
    return merged.select(*RECORD_KEY, "entry.*", outcome.alias("outcome"))


def claim_register_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    book: str = "intake_2024_11",
) -> DataFrame:
    """Upserts the intake rows into the persisted register, using the snapshot ``book`` for the initial load.

    Rows with an incomplete key are quarantined. Batches are identified by a content fingerprint,
    so resubmitting one is idempotent.
    """
    run = Run(spark, input_dir, output_dir)
    intake, archive = run.read_all("claim_intake", "claim_archive")
    snapshot = archive.filter(col("book") == book)
    register = run.table("claim_register")
    quarantine = run.table("claim_register_quarantine")
    has_null_key = greatest(*map(isnull, RECORD_KEY))
    batch_id = "intake-" + fingerprint(
        intake.select("row_no", *RECORD_KEY, *TRACKED_COLUMNS)
    )

    def upsert_register() -> DataFrame:
        schema = register.write(
            get_latest_entries(snapshot).withColumn("outcome", lit("kept")), "opening"
        ).schema
        register.write(
            upsert_entries(register.latest(schema), get_latest_entries(intake)),
            batch_id,
        )
        return register.latest(schema)

    def quarantine_invalid_rows() -> None:
        quarantine.write(snapshot.filter(has_null_key), "opening")
        quarantine.write(intake.filter(has_null_key), batch_id)

    return run_concurrently(spark, [upsert_register, quarantine_invalid_rows])[0]
