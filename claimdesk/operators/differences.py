"""Change detection between a sheet and an earlier snapshot of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    greatest,
    isnotnull,
    max_by,
    posexplode,
    struct,
    when,
)

from claimdesk.functions.lines import serialize_cells, split_line
from claimdesk.operators.combine import (
    count_by_source,
    union_by_name,
    union_with_labels,
)
from claimdesk.operators.joins import lookup


def find_unmatched_rows(
    current_df: DataFrame, previous_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the rows whose non-null key appears on only one side, including duplicates."""
    counts_df = count_by_source([key_col], current=current_df, previous=previous_df)
    unmatched_keys_df = counts_df.filter(
        (col("current") == 0) | (col("previous") == 0)
    ).select(key_col)
    return lookup(
        union_by_name(current_df, previous_df), unmatched_keys_df, key_col, "semi"
    )


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return each key with the ``value_cols`` of its latest row by ``row_no``."""
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), "row_no").alias("entry")
    )
    return latest_df.select(*key_cols, "entry.*")


def find_changed_cells(
    new_df: DataFrame,
    old_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compare each key's latest record in the two snapshots and return one row per changed cell.

    The result has ``row_no``, ``old_row_no``, ``position`` in ``value_cols``, ``old_text`` and ``new_text``.
    Records that have a null key column or appear in only one snapshot are skipped.
    """

    def serialize_records(df: DataFrame) -> DataFrame:
        return df.dropna(subset=list(key_cols)).select(
            *key_cols, "row_no", *serialize_cells(value_cols)
        )

    def get_latest_by_encoding(side: str, encoding: str) -> Column:
        record = when(
            (col("side") == side) & isnotnull(encoding), struct("row_no", encoding)
        )
        return F.max(record).alias(f"{side}_{encoding}")

    def resolve_latest_record(side: str) -> Column:
        parsed_line = struct(
            f"{side}_line.row_no", split_line(f"{side}_line.line").alias("texts")
        )
        return greatest(parsed_line, f"{side}_texts").alias(side)

    # Records encoded only as lines are split into cells only if those lines differ.
    may_differ = (col("new_line.line") != col("old_line.line")) | isnotnull(
        coalesce("new_texts", "old_texts")
    )
    latest_df = (
        union_with_labels(
            "side", new=serialize_records(new_df), old=serialize_records(old_df)
        )
        .groupBy(*key_cols)
        .agg(
            *(
                get_latest_by_encoding(side, encoding)
                for side in ("new", "old")
                for encoding in ("line", "texts")
            )
        )
        .filter(may_differ)
        .select(resolve_latest_record("new"), resolve_latest_record("old"))
    )
    changed_df = latest_df.filter(col("new.texts") != col("old.texts")).select(
        col("new.row_no").alias("row_no"),
        col("old.row_no").alias("old_row_no"),
        col("old.texts").alias("old_text"),
        col("new.texts").alias("new_text"),
    )
    cell_pairs_df = changed_df.select(
        "row_no",
        "old_row_no",
        posexplode(arrays_zip("old_text", "new_text")).alias("position", "cell"),
    )
    is_changed = ~col("cell.old_text").eqNullSafe(col("cell.new_text"))
    return cell_pairs_df.filter(is_changed).select(
        "row_no", "old_row_no", "position", "cell.*"
    )
