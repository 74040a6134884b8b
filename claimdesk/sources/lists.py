"""Manually maintained reference lists of allowed values and approved exceptions."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

# Session config: lists with fewer distinct entries than this can be inlined as query literals.
SHORT_LIST_ENTRIES_CONF = "spark.claimdesk.shortListEntries"
DEFAULT_SHORT_LIST_ENTRIES = 1_000


def get_list_entries(
    lists: DataFrame, *names: str, column: str = "entry", keep_null: bool = False
) -> DataFrame:
    """Return the distinct entries of the named lists as one column, dropping nulls unless ``keep_null`` is set."""
    entries = lists.filter(col("list_name").isin(*names)).select(
        col("entry").alias(column)
    )
    return (
        entries if keep_null else entries.filter(col(column).isNotNull())
    ).distinct()


def collect_short_lists(
    lists: DataFrame, names: Collection[str]
) -> dict[str, list[str]]:
    """Collect the named lists that are small enough to inline. Larger lists are omitted and must be joined.

    Each list is fetched only up to the size threshold, which is enough to detect that it is too large.
    """
    conf = lists.sparkSession.conf
    # Spark applies the per-list limit before the shuffle only up to this threshold; above it, one task gets the whole list.
    pushdown_threshold = max(
        int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")), 1
    )
    entry_limit = min(
        int(conf.get(SHORT_LIST_ENTRIES_CONF, str(DEFAULT_SHORT_LIST_ENTRIES))),
        pushdown_threshold,
    )
    entries = (
        lists.filter(col("list_name").isin(*names))
        .select("list_name", "entry")
        .dropna()
    )
    rows = entries.take(entry_limit)
    if len(rows) == entry_limit:
        row_number = F.row_number().over(
            Window.partitionBy("list_name").orderBy("entry")
        )
        rows = (
            entries.distinct()
            .withColumn("place", row_number)
            .filter(col("place") <= entry_limit)
            .collect()
        )
    entries_by_list = {
        name: sorted({row.entry for row in rows if row.list_name == name})
        for name in names
    }
    return {
        name: values
        for name, values in entries_by_list.items()
        if len(values) < entry_limit
    }


def build_membership_flags(
    lists: DataFrame, flags: Mapping[str, Collection[str]]
) -> DataFrame:
    """Return one row per ``entry``, with a boolean column per flag for membership in any of that flag's lists."""
    entries = lists.filter(
        col("list_name").isin(*set().union(*flags.values())) & col("entry").isNotNull()
    )
    return entries.groupBy("entry").agg(
        *(
            bool_or(col("list_name").isin(*names)).alias(flag)
            for flag, names in flags.items()
        )
    )


def get_list_pairs(
    lists: DataFrame, name: str, key_col: str, value_col: str
) -> DataFrame:
    """Return the distinct non-null key-value pairs of a two-column list, using the given column names."""
    condition = (
        (col("list_name") == name)
        & col("entry").isNotNull()
        & col("paired").isNotNull()
    )
    return (
        lists.filter(condition)
        .select(col("entry").alias(key_col), col("paired").alias(value_col))
        .distinct()
    )
