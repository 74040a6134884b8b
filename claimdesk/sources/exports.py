"""Load CSV spreadsheet exports as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    split_part,
    url_decode,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from claimdesk.functions.dates import day
from claimdesk.layout import SCHEMAS
from claimdesk.operators.joins import lookup
from claimdesk.sinks.scratch import checkpoint_to_scratch
from claimdesk.sources.tables import conform_to_schema

# Provenance columns identify a row's source and are not read from the sheet's cells.
_PATH_DERIVED_COLUMNS = ("sheet", "book", "paid_year", "list_name")
_PROVENANCE_COLUMNS = ("row_no", "line_no", "file_name", "bank", *_PATH_DERIVED_COLUMNS)


def read_lines(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    delimiter: str,
    encoding: str,
) -> DataFrame:
    """Read all CSV files under a path, adding ``file_path`` and a 1-based ``line_no`` to each line.

    Columns are named by position, regardless of the file's header, and read as strings to preserve
    leading zeros. Extra fields are dropped and missing fields are null. ``rows_before`` and
    ``rows_before_in_folder`` count the lines in preceding files, excluding one header per file.
    """
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in columns])
    )
    lines = reader.options(
        recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]"
    ).csv(path, sep=delimiter, encoding=encoding, escape='"', multiLine=True)
    # A single task reads each file in order, so its IDs are consecutive. Checkpoint to keep them stable.
    indexed = checkpoint_to_scratch(
        lines.select(
            "*",
            "_metadata.file_path",
            monotonically_increasing_id().alias("read_order"),
        )
    )
    file_stats = indexed.groupBy("file_path").agg(
        F.min("read_order").alias("first_read"), count("*").alias("lines")
    )
    numeric_sort_key = regexp_extract_all(_path_part(-1), lit("[0-9]+"), 0).cast(
        "array<double>"
    )
    # These windows process only one row per file.
    folder_window = Window.partitionBy(_path_part(-2)).orderBy(
        numeric_sort_key, "file_path"
    )
    row_count = col("lines") - 1
    file_stats = file_stats.select(
        "file_path",
        "first_read",
        (F.sum(row_count).over(Window.orderBy("file_path")) - row_count).alias(
            "rows_before"
        ),
        (F.sum(row_count).over(folder_window) - row_count).alias(
            "rows_before_in_folder"
        ),
    )
    joined = lookup(indexed, file_stats, "file_path", spread_by="read_order")
    return joined.withColumn("line_no", col("read_order") - col("first_read") + 1).drop(
        "read_order", "first_read"
    )


def read_workbook(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    delimiter: str,
    encoding: str,
) -> DataFrame:
    """Read ``sheet``, ``sheet_row`` and the data columns from one directory of numbered files per sheet.

    Every file starts with a header. Row numbers start at 2 and continue across a sheet's files, sorted
    by the numbers in their names, so a large sheet can be split into files and read in parallel.
    """
    data_rows = read_lines(spark, path, columns, delimiter, encoding).filter(
        col("line_no") > 1
    )
    sheet_row = col("rows_before_in_folder") + col("line_no")
    return data_rows.select(
        _path_part(-2).alias("sheet"), sheet_row.alias("sheet_row"), *columns
    )


def import_sheets(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    delimiter: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Load the CSV sheets under ``path`` into one DataFrame with the table's declared schema.

    The sheet, book, year or list name is the file name without ``.csv`` (case-insensitive), and the bank is
    the parent directory name. The header on line 1 is dropped, except for tables that keep raw lines.
    ``row_no`` is the sheet row number and continues across files in path order.
    """
    schema = SCHEMAS[table]
    lines = read_lines(
        spark,
        path,
        [name for name in schema.names if name not in _PROVENANCE_COLUMNS],
        delimiter,
        encoding,
    )
    if "line_no" not in schema.names:
        lines = lines.filter(col("line_no") > 1)
    if "row_no" in schema.names:
        lines = lines.withColumn("row_no", col("rows_before") + col("line_no"))

    file_name = _path_part(-1)
    provenance_cols = {"file_name": file_name, "bank": _path_part(-2)}
    provenance_cols |= dict.fromkeys(
        _PATH_DERIVED_COLUMNS, regexp_replace(file_name, r"(?i)\.csv\z", "")
    )
    date_cols = {
        field.name: day(field.name) for field in schema if field.dataType == DateType()
    }
    return conform_to_schema(
        lines.withColumns(provenance_cols | date_cols).select(*schema.names),
        schema,
        table,
    )


def _path_part(index: int) -> Column:
    """Return a URL-decoded segment of ``file_path``: -1 for the file name, -2 for its parent directory."""
    return url_decode(
        replace(split_part("file_path", lit("/"), lit(index)), lit("+"), lit("%2B"))
    )
