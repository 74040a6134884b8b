"""The cumulative provider payments table, with one version per proposal date.

Each version stores only that day's increment and is read together with all earlier versions. The cost
of publishing therefore scales with the daily batch, and earlier versions are never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, md5, struct, to_json, unhex, when

from claimdesk.functions.dates import parse_day_first_date
from claimdesk.functions.numbers import whole_pesos
from claimdesk.functions.text import bracketed
from claimdesk.jobs.network.bills import filter_bills, pay_key
from claimdesk.jobs.run import Run
from claimdesk.operators.joins import lookup
from claimdesk.sinks.saved import SavedTable

CUMULATIVE = "network_cumulative"
OPENING_LABEL = "opening"
_SCHEMA = "paid_year int, case_no string, amount string, pay_key string, file_name string, file_date date"


def read_version(
    table: SavedTable, version_date: dt.date, schema: str = _SCHEMA
) -> DataFrame:
    """Read a table as of the version published for ``version_date``."""
    version = table.find(version_date.isoformat())
    if version is None:
        raise FileNotFoundError(
            f"no version of {table.path} was published for {version_date}"
        )
    return table.read(
        [batch for batch in table.batches() if batch.number <= version.number], schema
    )


def get_pending_bills(run: Run, table_name: str, proposals: DataFrame) -> DataFrame:
    """Return bills dated after the table's latest version, adding ``version_date`` and the hash key ``bill``.

    Other unpublished bills, which either arrived late or have no date in their file name, are written
    once to the ``_set_aside`` quarantine table. Versions must retain ``bill`` for this check to work.
    """
    versions = run.table(table_name)
    quarantine = run.table(f"{table_name}_set_aside")
    bill_hash = unhex(md5(to_json(struct("file_name", "row_no", "case_no", "amount"))))
    bills = filter_bills(proposals).withColumns(
        {
            "version_date": parse_day_first_date(bracketed("file_name"), "-"),
            "bill": bill_hash,
        }
    )
    published = [batch for batch in versions.batches() if batch.label != OPENING_LABEL]
    has_date = col("version_date").isNotNull()
    is_pending = (
        has_date & (col("version_date") > lit(published[-1].label).cast("date"))
        if published
        else has_date
    )

    reason = when(has_date, "a version of this or a later day is published").otherwise(
        "no date in the file name"
    )
    rejected_df = bills.filter(~is_pending).withColumn("reason", reason)
    for table, batches in ((versions, published), (quarantine, quarantine.batches())):
        if batches:
            unmatched_df = rejected_df.select("row_no", "bill").join(
                table.read(batches, "bill binary"), "bill", "anti"
            )
            rejected_df = lookup(
                rejected_df, unmatched_df.select("row_no"), "row_no", "semi"
            )
    quarantine.write(rejected_df, run.run_id)
    return bills.filter(is_pending)


def adopt_days(table: SavedTable, df: DataFrame) -> None:
    """Stage all ``version_date`` partitions in one write, then commit each as a batch by renaming it, in date order."""
    with table.staged(
        df.withColumn("day", col("version_date").cast("string")), "day"
    ) as (staging_dir, partitions):
        for partition in partitions:
            table.adopt(f"{staging_dir}/{partition}", partition.removeprefix("day="))


def publish_versions(
    run: Run, initial_history: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Publish each proposal date after the last committed version, and return totals for every version."""
    table = run.table(CUMULATIVE)
    table.write(initial_history, OPENING_LABEL)
    pending_df = get_pending_bills(run, CUMULATIVE, proposals)
    df = pending_df.select(
        "version_date",
        "bill",
        "row_no",
        "case_no",
        "amount",
        pay_key().alias("pay_key"),
        "file_name",
    )
    adopt_days(table, df.withColumn("file_date", col("version_date")))
    return _count_rows_by_version(table.read(schema=_SCHEMA))


def _count_rows_by_version(df: DataFrame) -> DataFrame:
    daily_totals = df.groupBy(col("file_date").alias("version_date")).agg(
        count("*").alias("added_rows"),
        F.sum(whole_pesos("amount").cast("decimal(38,0)")).alias("added_amount"),
    )
    # The unpartitioned window processes only one row per day. The initial history has a null date and sorts first.
    cumulative_window = Window.orderBy(col("version_date").asc_nulls_first())
    versions = daily_totals.select(
        "version_date",
        "added_rows",
        F.sum("added_rows").over(cumulative_window).alias("total_rows"),
        F.sum("added_amount").over(cumulative_window).alias("total_amount"),
    )
    return versions.filter(col("version_date").isNotNull())


def network_results_accumulate(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a version of the cumulative payments table for each day's proposals."""
    run = Run(spark, input_dir, output_dir)
    return publish_versions(run, *run.read_all("network_history", "network_proposals"))
