"""Detection of duplicate composite keys and of values that conflict with a key's first value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    lit,
    min_by,
    posexplode,
)

from claimdesk.operators.joins import lookup


def explode_keys(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Explode each row into one ``(row_no, key_no, key)`` row per key, with a 1-based ``key_no``.

    This long format lets any number of keys be counted or joined in a single shuffle.
    """
    exploded_df = df.select("row_no", posexplode(array(*keys)).alias("key_no", "key"))
    return exploded_df.withColumn("key_no", col("key_no") + 1)


def get_exception_keys(lists: DataFrame, list_names: Sequence[str]) -> DataFrame:
    """Return exception list entries as ``(key_no, key)``, given one list name per key."""
    key_no = array_position(lit(list(list_names)), col("list_name")).cast("int")
    entries_df = lists.filter(
        col("list_name").isin(*list_names) & col("entry").isNotNull()
    )
    return entries_df.select(key_no.alias("key_no"), col("entry").alias("key"))


def find_conflicting_groups(
    df: DataFrame, key_col: str, value_col: str, exempt_keys_df: DataFrame
) -> DataFrame:
    """Return all rows for keys with more than one distinct value. Null counts as a value and as a key.

    Adds ``first_value`` and ``first_row_no`` from the key's earliest row, and a ``differs`` flag for
    rows with another value. Keys in the single-column ``exempt_keys_df`` are excluded. The first value
    comes from an aggregation rather than a window, so no task has to hold all rows for a key.
    """
    first_seen_df = df.groupBy(key_col, value_col).agg(F.min("row_no").alias("row_no"))
    conflicting_keys_df = (
        first_seen_df.groupBy(key_col)
        .agg(
            min_by(value_col, "row_no").alias("first_value"),
            F.min("row_no").alias("first_row_no"),
            count("*").alias("_values"),
        )
        .filter(col("_values") > 1)
        .drop("_values")
        .join(exempt_keys_df.toDF(key_col), key_col, "anti")
    )
    conflicts_df = lookup(df, conflicting_keys_df, key_col, "inner", null_safe=True)
    return conflicts_df.withColumn(
        "differs", ~col(value_col).eqNullSafe(col("first_value"))
    )
