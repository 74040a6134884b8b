"""Import a workbook of claim sheets from CSV exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from claimdesk.jobs.run import Run
from claimdesk.layout import BASE_COLUMNS, BASE_COLUMN_COUNT
from claimdesk.sources.exports import read_workbook


def import_workbook(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    sheet_of: Callable[[Column], Column] | None = None,
    *,
    width: int = BASE_COLUMN_COUNT + 1,
    delimiter: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Ingest the sheets under ``path``, each a directory of numbered CSV files, preserving sheet row numbers.

    The first ``width`` columns are saved as strings. ``sheet_of`` maps a directory name to its sheet
    name, for sheet names that are not valid file names.
    """
    columns = [
        *BASE_COLUMNS[:width],
        *(f"c{position:03d}" for position in range(BASE_COLUMN_COUNT, width)),
    ]
    raw_df = read_workbook(spark, path, columns, delimiter, encoding)
    workbook_df = (
        raw_df.withColumn("sheet", sheet_of(raw_df["sheet"])) if sheet_of else raw_df
    )
    return Run(spark, path, output_dir).save("workbook", workbook_df)
