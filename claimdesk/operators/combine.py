"""Combine multiple DataFrames using unions and aggregations instead of joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, xxhash64


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(column: str, **dfs: DataFrame) -> DataFrame:
    """Union the DataFrames like `union_by_name`, storing each one's keyword argument name in ``column``."""
    return union_by_name(
        *(df.withColumn(column, lit(label)) for label, df in dfs.items())
    )


def count_by_source(keys: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Return one row per key found in any source, with its row count in each named source.

    Unlike a chain of joins, this needs only one shuffle, and skewed keys are pre-aggregated map-side.
    """
    combined = union_with_labels(
        "_source", **{name: df.select(*keys) for name, df in sources.items()}
    )
    return combined.groupBy(*keys).agg(
        *(count_if(col("_source") == name).alias(name) for name in sources)
    )


def fingerprint(df: DataFrame) -> str:
    """Return a short, order-independent digest of the rows, used to detect a resubmitted batch."""
    # xxhash64 skips nulls, so include null flags to distinguish rows such as (x, null) and (null, x).
    row_hash = xxhash64(*df.columns, *(isnull(name) for name in df.columns))
    row_count, hash_sum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
