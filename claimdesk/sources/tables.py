"""Batch and streaming readers for the declared tables in an input directory."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from claimdesk.files import FileSystem
from claimdesk.functions.text import quoted
from claimdesk.layout import SCHEMAS
from claimdesk.session import run_concurrently


class InputError(ValueError):
    """Raised when an input table or one of its declared columns is missing."""


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    path = f"{str(folder).rstrip('/')}/{name}.parquet"
    if not FileSystem(spark, path).exists(path):
        raise InputError(f"input table {name} is missing: there is no {path}")
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table and apply its declared schema, if it has one, keeping any extra columns at the end."""
    return conform_to_schema(
        spark.read.parquet(table_path(spark, folder, name)),
        SCHEMAS.get(name, StructType()),
        name,
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, (partial(read_table, spark, folder, name) for name in names)
    )


def conform_to_schema(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Cast and reorder the declared columns to match the schema.

    A missing column raises ``InputError``, since filling it with nulls would silently pass or fail every rule.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_types = {field.name: field.dataType for field in schema}
    missing = [column for column in expected_types if column not in actual_types]
    if missing:
        raise InputError(f"input table {name} lacks the columns {', '.join(missing)}")
    casts = {
        column: col(column).try_cast(dtype)
        for column, dtype in expected_types.items()
        if actual_types[column] != dtype
    }
    column_order = [
        *expected_types,
        *(column for column in actual_types if column not in expected_types),
    ]
    typed = df.withColumns(casts) if casts else df
    return (
        typed
        if column_order == list(actual_types)
        else typed.select(*map(quoted, column_order))
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream with its declared schema. The directory may initially be empty."""
    path = table_path(spark, folder, name)
    try:
        conform_to_schema(spark.read.parquet(path), SCHEMAS[name], name)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if not FileSystem(spark, path).is_folder(path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default Spark skips files a week older than the newest. Raise maxFileAge so late files are never skipped.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(SCHEMAS[name]).parquet(path)
