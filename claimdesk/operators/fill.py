"""Fill-down for columns that staff enter only on the first line of a sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, nullif, struct

from claimdesk.operators.joins import lookup


def fill_from_first_line(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Overwrite each column with its value from the file's first line, unless that value is null or empty."""
    first_lines_df = lines_df.groupBy("file_name").agg(
        min_by(struct(*columns), "line_no").alias("_first")
    )
    fill_exprs = {
        name: coalesce(nullif(col("_first")[name], lit("")), col(name))
        for name in columns
    }
    return (
        lookup(lines_df, first_lines_df, "file_name", spread_by="line_no")
        .withColumns(fill_exprs)
        .drop("_first")
    )
