"""Delimited text exports that preserve every character of a cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so cap each file at a size that one task can read.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame, path: str, delimiter: str, partition_by: Sequence[str] = ()
) -> None:
    """Write delimited UTF-8 text with a header. Nulls and empty strings both become empty fields."""
    writer = df.write.options(
        **_CSV_OPTIONS, sep=delimiter, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, delimiter: str
) -> DataFrame:
    """Read files written by `write_delimited`. Empty fields become null, and malformed records raise an error."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, sep=delimiter, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
