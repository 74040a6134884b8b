"""Month-end archive rollover for the intake and objections desks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimdesk.functions.dates import Period
from claimdesk.jobs.intake.reserves import (
    RECORDS,
    gate_reserve_pivots,
    save_reserve_pivots,
)
from claimdesk.jobs.intake.snapshot import START, intake_copy
from claimdesk.jobs.objections.tables import (
    gate_count_pivot,
    objections_copy,
    save_count_pivot,
)
from claimdesk.jobs.run import Run
from claimdesk.jobs.working_copy import KEPT
from claimdesk.layout import SCHEMAS
from claimdesk.operators.pivots import MONTH_COLUMNS
from claimdesk.session import literal_rows, run_concurrently
from claimdesk.sinks.saved import Batch, SavedTable
from claimdesk.sinks.scratch import tidying_up

CUTOFFS = ("30/09/2024", "31/10/2024", "30/11/2024", "31/12/2024")

_ARCHIVE_TABLE = "claim_archive"
_OUTCOME_SCHEMA = (
    "desk string, cutoff date, book string, previous_book string, copy_rows bigint, book_rows bigint,"
    " unequal_months bigint, published boolean, saved_count bigint"
)


class Desk(NamedTuple):
    """A desk's source table, working copy and pivot configuration. ``agreement`` is its gate's pass/fail column."""

    table: str
    copy: Callable[[DataFrame, Period], DataFrame]
    gate: Callable[[Run, DataFrame, DataFrame, Period], DataFrame]
    agreement: str
    publish: Callable[[Run, DataFrame], DataFrame]
    pivots: str


DESKS = {
    "intake": Desk(
        "claim_intake",
        intake_copy,
        gate_reserve_pivots,
        "sums_equal",
        save_reserve_pivots,
        "intake_pivots",
    ),
    "objections": Desk(
        "claim_objections",
        objections_copy,
        gate_count_pivot,
        "counts_equal",
        save_count_pivot,
        "objections_pivot",
    ),
}


def month_end_archive_roll(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    desks: Sequence[str] = tuple(DESKS),
    start: str = START,
    cutoffs: Sequence[str] = CUTOFFS,
) -> DataFrame:
    """Archive each month-end snapshot as a book and publish its pivots if it reconciles with the previous book.

    Existing books are never rewritten, and completed months return their stored results.
    """
    periods = sorted(
        {Period.parse(start, cutoff) for cutoff in cutoffs},
        key=lambda period: period.cutoff,
    )
    if not periods or not desks or not DESKS.keys() >= set(desks):
        raise ValueError(
            f"give one or more cutoffs, and desks among {', '.join(DESKS)}"
        )
    parent_run = Run(spark, input_dir, output_dir)
    desks = list(dict.fromkeys(desks))
    initial_archive, *sheets = parent_run.read_all(
        _ARCHIVE_TABLE, *(DESKS[name].table for name in desks)
    )
    parent_run.table(_ARCHIVE_TABLE).write(
        initial_archive.select(SCHEMAS[_ARCHIVE_TABLE].names),
        "opening",
        partition_by=["book"],
    )
    outcomes = parent_run.table("archive_rolls")

    def roll_over_desk(desk_name: str, sheet: DataFrame) -> list[Batch]:
        batches = []
        for period in periods:
            run = Run(
                spark,
                input_dir,
                parent_run.output_dir,
                f"roll-{desk_name}-{period.label}",
                DESKS[desk_name].table,
            )
            if not outcomes.find(run.run_id):
                with tidying_up(spark):
                    outcomes.write(
                        literal_rows(
                            spark,
                            [_roll_month(run, desk_name, sheet, period)],
                            _OUTCOME_SCHEMA,
                        ),
                        run.run_id,
                    )
            batches.append(outcomes.find(run.run_id))
        return batches

    batches_per_desk = run_concurrently(
        spark, (partial(roll_over_desk, *args) for args in zip(desks, sheets))
    )
    return outcomes.read(list(chain.from_iterable(batches_per_desk)), _OUTCOME_SCHEMA)


def _roll_month(run: Run, desk_name: str, sheet: DataFrame, period: Period) -> tuple:
    desk = DESKS[desk_name]
    archive = run.table(_ARCHIVE_TABLE)
    book = _book_name(desk_name, period.cutoff)
    previous_book = _book_name(desk_name, period.previous_cutoff)
    books = archive.read(schema=SCHEMAS[_ARCHIVE_TABLE]).filter(
        col("book").isin(book, previous_book)
    )
    row_counts = dict(books.groupBy("book").count().collect())

    snapshot = desk.copy(sheet, period).filter(col("status") == KEPT)
    if book not in row_counts and not archive.find(book):
        archive_rows = snapshot.withColumn("book", lit(book)).select(
            SCHEMAS[_ARCHIVE_TABLE].names
        )
        snapshot = archive.write(archive_rows, book, partition_by=["book"])
        row_counts[book] = snapshot_count = snapshot.count()
    else:
        snapshot_count = snapshot.count()

    if previous_book in row_counts:
        mismatches = (
            desk.gate(run, snapshot, books, period).filter(~col(desk.agreement)).count()
        )
    else:
        previous_book, mismatches = None, 0
        desk.publish(run, snapshot)
    saved_count = _read_saved_count(run.table(desk.pivots))
    return (
        desk_name,
        period.cutoff,
        book,
        previous_book,
        snapshot_count,
        row_counts.get(book, 0),
        mismatches,
        mismatches == 0,
        saved_count,
    )


def _book_name(desk_name: str, month: dt.date) -> str:
    return f"{desk_name}_{month:%Y_%m}"


def _read_saved_count(pivots: SavedTable) -> int | None:
    """Return the grand total of the latest saved count pivot, or None if there is none."""
    if not pivots.batches():
        return None
    totals = (
        pivots.latest()
        .filter(col("is_total") & (col("report") == RECORDS))
        .first()
        .asDict()
    )
    return sum(totals.get(month, 0) for month in MONTH_COLUMNS)
