"""Helpers for reading corpus tables, materialising intermediate results and building document join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimdesk.operators.joins import input_bytes
from claimdesk.session import shuffle_partitions
from claimdesk.sinks.scratch import checkpoint_to_scratch
from claimdesk.sources.tables import conform_to_schema, table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
    # The vector column is omitted so that it keeps its stored precision.
    "embeddings": "vec_id long",
}

DOCUMENT_KEY = ["key", "key_check"]

_SHUFFLE_FILE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"
_MIN_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 4 << 20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the `SCHEMAS` tables, keeping any extra columns after the declared ones."""
    return conform_to_schema(
        spark.read.parquet(table_path(spark, folder, name)),
        StructType.fromDDL(SCHEMAS[name]),
        name,
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for the scan to split, to use otherwise idle cores."""
    size_bytes = input_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * _MIN_BYTES_PER_TASK <= size_bytes < parallelism * _ROW_GROUP_BYTES:
        return df.repartition(min(parallelism, size_bytes // _MIN_BYTES_PER_TASK))
    return df


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared scratch storage and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_FILE_CLEANUP_CONF)
    conf.set(_SHUFFLE_FILE_CLEANUP_CONF, "true")
    try:
        return checkpoint_to_scratch(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_FILE_CLEANUP_CONF, previous_value)


def materialise_with_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique row id and materialise the DataFrame so that later retries cannot change the ids."""
    return materialise(df.withColumn(id_column, monotonically_increasing_id()))


def top_n_per_group(
    df: DataFrame, group_column: str, value_column: str, n: int, id_column: str
) -> DataFrame:
    """Return the ``n`` highest-valued rows per group with a one-based ``rank``, breaking ties by lowest id.

    No task has to process an entire group. Spark's window group limit handles small ``n``; for larger
    ``n``, the top rows are first selected within hash buckets of each group.
    """

    def select_top_n(candidates: DataFrame, *partition_keys: str | Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(desc(value_column), id_column)
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= n)

    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        df = select_top_n(
            df, group_column, pmod(xxhash64(id_column), lit(shuffle_partitions(df)))
        )
    return select_top_n(df, group_column)


def document_key() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns: a non-null 96-bit hash identifying documents despite null or duplicate ids."""
    return [
        xxhash64("doc_id", "text").alias("key"),
        F.hash("doc_id", "text").alias("key_check"),
    ]


def pack_with_document_key(docs: DataFrame) -> DataFrame:
    """Pack all columns into the struct ``row`` and add the `DOCUMENT_KEY` columns."""
    return docs.select(*document_key(), struct("*").alias("row"))


def unpack_struct(df: DataFrame, struct_column: str, **results: Column) -> DataFrame:
    """Expand ``struct_column`` into top-level columns and add ``results``, replacing fields of the same name.

    Operators pack the caller's columns into a struct to avoid name collisions with their internal columns.
    """
    columns = {
        name.lower(): col(struct_column)[name].alias(name)
        for name in df.schema[struct_column].dataType.names
    }
    return df.select(
        *(
            columns | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )
