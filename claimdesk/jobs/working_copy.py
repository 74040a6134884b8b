"""The working copy for each desk's month-end processing: the period's rows, concatenated and renumbered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from claimdesk.functions.dates import Period, day
from claimdesk.functions.lines import serialize_cells, deserialize_cells
from claimdesk.jobs.run import Run
from claimdesk.layout import BASE_COLUMN_COUNT
from claimdesk.operators.numbering import with_position

FIRST_DATA_ROW = 2
KEPT, SET_ASIDE = "kept", "set_aside"


def build_working_copy(
    df: DataFrame,
    sheet_filters: Sequence[Column],
    date_column: str,
    period: Period,
    *,
    whole: bool = False,
) -> DataFrame:
    """Select the base columns of rows dated in the period and renumber the rows as a new sheet.

    ``sheet_filters`` holds one predicate per sheet to include, in output order. The original row number
    is preserved in ``source_row_no`` and the date is normalized to ``yyyy-MM-dd``. Rows with a non-null
    but unparseable date pass through unchanged, with ``status`` "set_aside" instead of "kept".

    Set ``whole`` if every column will be used, such as when saving the copy. The columns are then
    serialized into one line, which greatly reduces shuffle size but prevents column pruning.
    """
    date = day(date_column)
    sheet_index = coalesce(
        *(when(predicate, index) for index, predicate in enumerate(sheet_filters))
    )
    has_invalid_date = (
        sheet_index.isNotNull() & col(date_column).isNotNull() & date.isNull()
    )
    part = when(period.includes(date), sheet_index).when(
        has_invalid_date, len(sheet_filters)
    )
    columns = df.columns[1 : BASE_COLUMN_COUNT + 2]
    # Pack the columns into a single value, so the shuffle, join and sort copy them as one block.
    payload = (
        serialize_cells(columns)
        if whole
        else [expr(f"struct({', '.join(columns)})").alias("cells")]
    )
    selected = df.select(
        "row_no", part.alias("part"), date.alias("day"), *payload
    ).filter(col("part").isNotNull())

    is_valid = col("part") < len(sheet_filters)
    status = when(is_valid, KEPT).otherwise(SET_ASIDE)
    if whole:
        # Rank by status first (KEPT sorts lowest) to avoid a second sort when the write partitions by status.
        serialized = with_position(
            selected.withColumn("status", status), ["status", "part"], running_on=True
        )
        ranked = deserialize_cells(serialized, df.select(columns).schema)
    else:
        ranked = with_position(selected, ["part"], running_on=True).withColumn(
            "status", status
        )
    sheet_row = when(is_valid, FIRST_DATA_ROW + col("position")).otherwise(
        col("row_no")
    )
    renumbered = ranked.select(
        sheet_row.alias("row_no"),
        "cells.*",
        col("row_no").alias("source_row_no"),
        "status",
        "day",
    )
    return renumbered.withColumn(
        date_column, coalesce(col("day").cast("string"), date_column)
    ).drop("day")


def save_working_copy(run: Run, table_name: str, working_copy: DataFrame) -> DataFrame:
    """Overwrite the working copy and its set-aside rows in one write, then read back the "kept" rows."""
    return (
        run.save(table_name, working_copy, partition_by=["status"])
        .filter(col("status") == KEPT)
        .drop("status")
    )


def list_copy_rows(working_copy: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each row's original ``row_no``, its ``sheet_row`` in the working copy, and the given columns."""
    return working_copy.select(
        col("source_row_no").alias("row_no"), col("row_no").alias("sheet_row"), *columns
    )
