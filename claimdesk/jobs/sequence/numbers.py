"""Advance the payment number checkpoint using a month's ledger entries and payments.

A checkpoint has one row per ``series``, ``kind`` and ``payment_no``. The kinds ``first`` and ``last``
are the bounds of the checked range. Pending numbers are ``missing`` if they went unpaid in that month
and ``carried`` if they were already unpaid. All processing uses distinct payment numbers, at most a
million per series, so a skewed series cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    when,
)

from claimdesk.functions.dates import Period, day, year_month
from claimdesk.functions.numbers import read_as
from claimdesk.functions.text import is_true
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.numbering import expand_range
from claimdesk.sinks.scratch import checkpoint_to_scratch

SERIES_SIZE = 1_000_000
CHECKPOINT_SCHEMA = "series bigint, kind string, payment_no bigint"
PENDING_KINDS = ("carried", "missing")

# Payment numbers in this ledger category are for provider bills, which never appear in the payment sheets.
PROVIDER_CATEGORY = "RED ASISTENCIAL"


def series() -> Column:
    """Return the ``series`` column: ``payment_no`` floor-divided by ``SERIES_SIZE``."""
    return expr(
        f"payment_no div {SERIES_SIZE} - int(payment_no % {SERIES_SIZE} < 0)"
    ).alias("series")


def for_provider() -> Column:
    """Return a predicate that matches ledger rows for provider bills."""
    return col("category").eqNullSafe(PROVIDER_CATEGORY)


def get_listed_payment_numbers(lists: DataFrame, list_name: str) -> DataFrame:
    """Return the list entries that parse as payment numbers, including duplicates."""
    numbers = lists.filter(col("list_name") == list_name).select(
        read_as("entry", "[0-9]{1,18}", "bigint")
    )
    return numbers.toDF("payment_no").dropna()


def build_initial_checkpoint(lists: DataFrame) -> DataFrame:
    """Build the first run's starting checkpoint from the manually maintained lists."""
    last = (
        get_listed_payment_numbers(lists, "seq_last")
        .groupBy(series())
        .agg(F.max("payment_no").alias("payment_no"))
    )
    pending = get_listed_payment_numbers(lists, "seq_pending").select(
        series(), "payment_no"
    )
    return union_by_name(
        last.withColumn("kind", lit("last")), pending.withColumn("kind", lit("carried"))
    )


def get_payment_activity(
    payments: DataFrame, ledger: DataFrame, period: Period
) -> DataFrame:
    """Union the period's payments (``paid_row``) and ledger entries (``ledger_row``) that have a payment number."""
    paid = payments.filter(period.includes(day("finance_date"))).select(
        year_month(day("finance_date")).alias("month"),
        "payment_no",
        col("row_no").alias("paid_row"),
    )
    issued = ledger.filter(period.includes("issued_on")).select(
        year_month("issued_on").alias("month"),
        "payment_no",
        col("row_no").alias("ledger_row"),
        for_provider().alias("for_provider"),
    )
    return union_by_name(paid, issued).filter(col("payment_no").isNotNull())


def advance_by_ledger(checkpoint: DataFrame, month: DataFrame) -> DataFrame:
    """Compute the next checkpoint, expecting every number up to the month's final ledger entry."""
    numbers = _summarize_numbers(checkpoint, month)
    final_entry = max_by("payment_no", when(~col("is_last"), col("ledger_row")))
    end = greatest("previous", "final_entry")
    bounds = _aggregate_by_series(
        numbers, final_entry.alias("final_entry")
    ).withColumns(
        {
            "end": end,
            "first": when(end > col("previous"), col("previous") + 1),
            "last": end,
        }
    )
    return _build_next_checkpoint(numbers, bounds)


def advance_by_count(checkpoint: DataFrame, month: DataFrame) -> DataFrame:
    """Compute the next checkpoint, expecting one consecutive number per paid number that was not pending."""
    numbers = _summarize_numbers(checkpoint, month)
    new_payment_row = when(col("fresh"), col("paid_row"))
    bounds = _aggregate_by_series(
        numbers,
        count(new_payment_row).alias("expected"),
        min_by("payment_no", new_payment_row).alias("first"),
        max_by("payment_no", new_payment_row).alias("last"),
    ).withColumns(
        {"end": col("previous") + col("expected"), "last": coalesce("last", "previous")}
    )
    # If a range overflows into the next series, both may report the same number missing. Keep the later series.
    deduped = (
        _build_next_checkpoint(numbers, bounds)
        .groupBy("kind", "payment_no")
        .agg(F.max("series").alias("series"))
    )
    return deduped.select("series", "kind", "payment_no")


def _summarize_numbers(checkpoint: DataFrame, month: DataFrame) -> DataFrame:
    """Aggregate the checkpoint and a month's `get_payment_activity` output into one row per payment number."""
    numbers = (
        union_by_name(checkpoint.drop("series"), month)
        .groupBy("payment_no")
        .agg(
            is_true(bool_or(col("kind") == "last")).alias("is_last"),
            is_true(bool_or(col("kind").isin(*PENDING_KINDS))).alias("pending"),
            F.min("paid_row").alias("paid_row"),
            F.max("ledger_row").alias("ledger_row"),
            is_true(bool_and("for_provider")).alias("for_provider"),
        )
    )
    is_new_payment = col("paid_row").isNotNull() & ~col("pending")
    return checkpoint_to_scratch(
        numbers.select("*", series(), is_new_payment.alias("fresh"))
    )


def _aggregate_by_series(numbers: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate each series tracked by the checkpoint, adding its last checkpointed number as ``previous``."""
    previous = F.max(when(col("is_last"), col("payment_no"))).alias("previous")
    return (
        numbers.groupBy("series")
        .agg(previous, *aggregates)
        .filter(col("previous").isNotNull())
    )


def _build_next_checkpoint(numbers: DataFrame, bounds: DataFrame) -> DataFrame:
    """Build the next checkpoint from the new bounds and the carried and missing numbers.

    ``bounds`` holds, per series, the ``end`` of the expected range and the new ``first`` and ``last``.
    """
    ranges = bounds.select("series", (col("previous") + 1).alias("start"), "end")
    # A count-based range may overflow into the next series, but a new payment only counts within its own series.
    accounted = numbers.filter(col("fresh") | col("for_provider")).select(
        col("payment_no").alias("accounted_no"),
        when(~col("for_provider"), col("series")).alias("only_in"),
    )
    is_accounted = (col("payment_no") == col("accounted_no")) & ~is_true(
        col("only_in") != col("series")
    )
    missing = expand_range(ranges, "start", "end", "payment_no").join(
        accounted, is_accounted, "anti"
    )
    carried = numbers.filter(col("pending") & col("paid_row").isNull()).join(
        bounds, "series", "semi"
    )
    return union_by_name(
        bounds.unpivot("series", ["first", "last"], "kind", "payment_no").dropna(),
        carried.select("series", lit("carried").alias("kind"), "payment_no"),
        missing.select("series", lit("missing").alias("kind"), "payment_no"),
    )
