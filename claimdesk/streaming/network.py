"""Detect duplicate provider bills as proposal files arrive."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimdesk.jobs.network.bills import normalize_legacy_id, pay_key
from claimdesk.jobs.run import Run
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.joins import is_small, lookup, materialise_if_large
from claimdesk.sinks.keyed import KeyedTable
from claimdesk.sinks.scratch import checkpoint_to_scratch
from claimdesk.sources.tables import stream_table
from claimdesk.streaming.follow import FILES_PER_BATCH, run_stream


def stream_network_repeats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of bills that were proposed more than once or had already been paid."""
    run = Run(spark, input_dir, output_dir)
    history = run.read("network_history").groupBy(
        normalize_legacy_id("pay_key").alias("pay_key")
    )
    paid_counts = materialise_if_large(history.agg(count("*").alias("paid_before")))
    proposal_counts = _running_counts(
        stream_table(spark, input_dir, "network_proposals", files_per_batch)
    )
    table = KeyedTable(run.table("repeated_bills"), ["pay_key"])

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_paid_counts = paid_counts
        if not is_small(paid_counts):
            # Filter a large history by the batch's keys during the scan to avoid shuffling it for every batch.
            batch_df = checkpoint_to_scratch(batch_df)
            batch_paid_counts = lookup(
                paid_counts,
                batch_df.select("pay_key"),
                "pay_key",
                "semi",
                spread_by="pay_key",
                measure=False,
            )
        table.upsert(_duplicate_bill_alerts(batch_df, batch_paid_counts), batch_id)

    run_stream(run, "repeated_bills", proposal_counts, upsert_alerts, interval)
    return table.read(_duplicate_bill_alerts(proposal_counts, paid_counts).schema)


def _running_counts(proposals: DataFrame) -> DataFrame:
    """Compute running counts of rows and distinct files per bill.

    Files are counted by deduplicating (bill, file) pairs, so each state row stays a fixed size.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Deduplicate map-side: unlike an aggregation, streaming dropDuplicates shuffles every copy of a pair to one task.
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    bills = proposals.select(pay_key().alias("pay_key"), "file_name", "row_no").dropna(
        subset="pay_key"
    )
    bill_files = (
        bills.drop("row_no")
        .mapInArrow(deduplicate_batches, "pay_key string, file_name string")
        .dropDuplicates()
    )
    return (
        union_by_name(bills.drop("file_name"), bill_files)
        .groupBy("pay_key")
        .agg(
            count("row_no").alias("proposed"),
            count("file_name").alias("files"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )


def _duplicate_bill_alerts(
    proposal_counts: DataFrame, paid_counts: DataFrame
) -> DataFrame:
    """Return proposed bills that occur more than once, including past payments. Alerts are never retracted."""
    counts = proposal_counts.join(paid_counts, "pay_key", "left").fillna(
        {"paid_before": 0}
    )
    return counts.filter(col("proposed") + col("paid_before") > 1).select(
        "pay_key",
        "proposed",
        "files",
        "paid_before",
        "first_row_no",
        "last_row_no",
        lit(False).alias("removed"),
    )
