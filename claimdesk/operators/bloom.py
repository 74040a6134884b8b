"""A Bloom filter stored as a table, so that it can scale beyond a single machine.

This is a blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007):
each value hashes to one row of eight 64-bit words and sets one bit in each. The filter is built with an
aggregation and probed with a join on the block number. At two bytes per value the false positive rate
is about 0.1%; there are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from claimdesk.functions.text import is_true

_WORDS = [f"word_{index}" for index in range(8)]
_VALUES_PER_BLOCK = 32


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from a string column's non-null values. Each row also stores the number of ``blocks``."""
    non_null = df.filter(col(column).isNotNull())
    num_blocks = (
        non_null.agg(approx_count_distinct(column)).first()[0] // _VALUES_PER_BLOCK + 1
    )
    words = (
        bit_or(_bit_mask(column, index)).alias(word)
        for index, word in enumerate(_WORDS)
    )
    return (
        non_null.groupBy(_block(column, num_blocks))
        .agg(*words)
        .withColumn("blocks", lit(num_blocks).cast("bigint"))
    )


def might_contain(
    bloom: DataFrame, df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Probe the filter with a DataFrame of distinct values, adding the boolean result as ``output_column``."""
    metadata = bloom.select("blocks").take(1)
    joined = df.select("*", _block(column, metadata[0].blocks if metadata else 1)).join(
        bloom, "block", "left"
    )
    bits_set = (
        col(word).bitwiseAND(_bit_mask(column, index)) != 0
        for index, word in enumerate(_WORDS)
    )
    return joined.select(*df.columns, is_true(least(*bits_set)).alias(output_column))


def _block(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks)).alias("block")


def _bit_mask(column: str, word_index: int) -> Column:
    """Return the value's single-bit mask for one word, using six bits of a hash independent of the block hash."""
    bit_index = (
        shiftright(xxhash64(lit("bits"), column), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
