"""Parse raw spreadsheet exports into tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    nullif,
    try_element_at,
)

from claimdesk.operators.joins import lookup


def header_positions(
    lines: DataFrame,
    header_line: int,
    columns: Sequence[str],
    headers: Mapping[str, str],
) -> DataFrame:
    """Return, per file, the 1-based position in ``columns`` of each requested header, or null if missing.

    ``headers`` maps output column names to header text. Duplicate headers resolve to the leftmost one.
    Filtering on ``line_no`` lets the scan skip most of a large export.
    """
    positions = (
        nullif(array_position(array(*columns), header), lit(0)).cast("int").alias(name)
        for name, header in headers.items()
    )
    return lines.filter(col("line_no") == header_line).select("file_name", *positions)


def promote_header(
    lines: DataFrame,
    header_line: int,
    columns: Sequence[str],
    headers: Mapping[str, str],
) -> DataFrame:
    """Return the rows below each file's header line, with one column per requested header.

    Column order may differ between files. A missing header yields nulls for that file.
    """
    data_rows = lines.filter(col("line_no") > header_line).select(
        "file_name", "line_no", array(*columns).alias("_cells")
    )
    joined = lookup(
        data_rows,
        header_positions(lines, header_line, columns, headers),
        "file_name",
        spread_by="line_no",
    )
    output_cols = (try_element_at("_cells", col(name)).alias(name) for name in headers)
    return joined.select("file_name", "line_no", *output_cols)
