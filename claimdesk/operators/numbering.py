"""Gapless row numbering and range expansion without a single-partition bottleneck."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
)
from pyspark.sql.types import AtomicType

from claimdesk.session import shuffle_partitions

# Row numbers are unique, so a block has at most 2**12 rows and a superblock (`_stretch`) at most 2**22 blocks.
_BLOCK_BITS = 12
_SUPERBLOCK_BITS = 22
_RANGE_CHUNK_SIZE = 10_000


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str = "row_no",
    running_on: bool = False,
) -> DataFrame:
    """Add ``position``, the zero-based index of each row within its group, ordered by ``order_col``.

    ``order_col`` must be an integer that is unique within a group, and group columns must be non-null.
    Rows are ranked within blocks of consecutive values and offset by the row count of earlier blocks,
    so even a group containing every row is sorted in parallel. With ``running_on``, numbering continues
    across groups in ascending order; this is intended for a small number of groups.
    """

    def count_preceding_rows(partition_cols: Sequence[str], *sort_cols: str) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        ) - col("_rows")

    with_block_df = df.withColumn("_block", shiftright(order_col, _BLOCK_BITS))
    block_counts_df = (
        with_block_df.groupBy(*group_cols, "_block")
        .agg(count("*").alias("_rows"))
        .withColumn("_stretch", shiftright("_block", _SUPERBLOCK_BITS))
    )
    offset = (
        count_preceding_rows([], *group_cols, "_stretch")
        if running_on
        else count_preceding_rows(group_cols, "_stretch")
    )
    superblock_offsets_df = (
        block_counts_df.groupBy(*group_cols, "_stretch")
        .agg(F.sum("_rows").alias("_rows"))
        .select(*group_cols, "_stretch", offset.alias("_start"))
    )
    block_offsets_df = block_counts_df.join(
        superblock_offsets_df, [*group_cols, "_stretch"], "left"
    ).select(
        *group_cols,
        "_block",
        (
            col("_start") + count_preceding_rows([*group_cols, "_stretch"], "_block")
        ).alias("_start"),
    )
    index_in_block = (
        row_number().over(Window.partitionBy(*group_cols, "_block").orderBy(order_col))
        - 1
    )
    # The ranking window already requires a shuffle by block, so the join shares that shuffle.
    joined_df = with_block_df.join(
        block_offsets_df.hint("shuffle_hash"), [*group_cols, "_block"], "left"
    )
    return joined_df.withColumn("position", col("_start") + index_in_block).drop(
        "_block", "_start"
    )


def expand_range(
    ranges_df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, with the value in ``output_col``.

    Long ranges are split into chunks that are expanded in parallel. An empty range yields no rows.
    """
    chunks_df = ranges_df.filter(col(start_col) <= col(end_col)).withColumn(
        output_col, explode(sequence(start_col, end_col, lit(_RANGE_CHUNK_SIZE)))
    )
    chunk_end = least(col(output_col) + (_RANGE_CHUNK_SIZE - 1), col(end_col))
    atomic_cols = [
        field.name
        for field in chunks_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    # Set the partition count explicitly, or AQE would coalesce this small shuffle into a single partition.
    repartitioned_df = chunks_df.repartition(
        shuffle_partitions(ranges_df), *atomic_cols
    )
    return repartitioned_df.withColumn(
        output_col, explode(sequence(output_col, chunk_end))
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return expand_range(df.withColumn("_one", lit(1)), "_one", count_col, "_copy").drop(
        "_one", count_col, "_copy"
    )
