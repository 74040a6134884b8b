"""Column profiling to help choose validation rules for a sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    posexplode,
    when,
)

from claimdesk.functions.cells import cells_to_array, to_column_letters
from claimdesk.functions.text import has_extra_whitespace, matches
from claimdesk.operators.combine import union_by_name
from claimdesk.session import literal_rows

# Spark applies codegen and vectorised reads only to narrow scans. Each column is still read just once.
_CELLS_PER_SCAN = 16


def profile_columns(sheet: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column, with exact counts of null, distinct, digit-only and extra-whitespace values.

    Values are grouped and counted first, so each regex runs once per distinct value.
    """
    metadata_df = literal_rows(
        sheet.sparkSession,
        [
            (name, position, to_column_letters(position))
            for position, name in enumerate(columns)
        ],
        "column_name string, position int, letters string",
    )

    def unpivot_batch(start: int) -> DataFrame:
        batch_df = sheet.select(
            posexplode(cells_to_array(columns[start : start + _CELLS_PER_SCAN])).alias(
                "position", "text"
            )
        )
        return batch_df.filter(col("text").isNotNull()).withColumn(
            "position", col("position") + start
        )

    value_counts_df = (
        union_by_name(*map(unpivot_batch, range(0, len(columns), _CELLS_PER_SCAN)))
        .groupBy("position", "text")
        .count()
    )

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    # Union in all positions so that every column gets a row, even if the sheet is empty.
    profile_df = (
        union_by_name(value_counts_df, metadata_df.select("position"))
        .groupBy("position")
        .agg(
            count_rows_where(col("text").isNotNull()).alias("filled_rows"),
            count("text").alias("distinct_values"),
            count_rows_where(matches("text", "[0-9]+")).alias("digit_rows"),
            count_rows_where(has_extra_whitespace("text")).alias("untidy_rows"),
            F.min(length("text")).alias("min_length"),
            F.max(length("text")).alias("max_length"),
        )
    )
    null_count = (sheet.agg(count("*")).scalar() - col("filled_rows")).alias(
        "null_rows"
    )
    return profile_df.join(broadcast(metadata_df), "position").select(
        *metadata_df.columns, null_count, *profile_df.columns[2:]
    )
