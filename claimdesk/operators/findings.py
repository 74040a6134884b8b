"""The common schema for findings: the rule, the failing cells and the source row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
)

from claimdesk.functions.cells import cell_addresses
from claimdesk.functions.text import quoted
from claimdesk.operators.joins import is_small
from claimdesk.sinks.scratch import checkpoint_to_scratch

_MAX_BROADCAST_FINDINGS = 500_000
_BITMAP_WORDS = 2**23


def source_row(sheet: DataFrame) -> Column:
    """Pack all sheet columns into the ``source`` struct that is reported with each finding."""
    return expr(f"struct({', '.join(map(quoted, sheet.columns))})").alias("source")


def with_source(sheet: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the row number, the given columns and the full row as a ``source`` struct.

    Downstream operators copy the struct as one value, which is several times cheaper than 113 columns.
    """
    return sheet.select("row_no", *columns, source_row(sheet))


def with_source_after_join(
    joined_df: DataFrame, sheet: DataFrame, *columns: str | Column
) -> DataFrame:
    """Like `with_source`, but for the output of a selective join. Columns added by the join are preserved."""
    return joined_df.select(
        "row_no", *columns, *joined_df.columns[len(sheet.columns) :], source_row(sheet)
    )


def attach_source(findings_df: DataFrame, sheet: DataFrame) -> DataFrame:
    """Join materialised findings to the sheet on ``row_no`` to add their ``source`` row."""
    packed_df = findings_df.select(
        "row_no", struct(*findings_df.drop("row_no").columns).alias("finding")
    )
    # Repeated findings compress very well on disk, so check the row count as well as the size.
    if is_small(findings_df) and findings_df.count() <= _MAX_BROADCAST_FINDINGS:
        joined_df = sheet.join(broadcast(packed_df), "row_no")
    else:
        joined_df = _prefilter_by_bitmap(sheet, findings_df).join(
            packed_df.hint("merge"), "row_no"
        )
    return joined_df.select("row_no", "finding.*", source_row(sheet))


def defer_source_lookup(findings_df: DataFrame, sheet: DataFrame) -> DataFrame:
    """Compute the findings without ``source`` and join it back afterwards, unless the sheet is small."""
    return (
        findings_df
        if is_small(sheet)
        else attach_source(checkpoint_to_scratch(findings_df.drop("source")), sheet)
    )


def _prefilter_by_bitmap(sheet: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Filter the sheet in its scan stage using a broadcast bitmap of the findings' row numbers.

    The bitmap has at most `_BITMAP_WORDS` rows of 64 bits each. Row numbers beyond that capacity wrap
    around and cause false positives, which the subsequent exact join removes.
    """
    word_index = pmod(shiftright("row_no", 6), lit(_BITMAP_WORDS))
    bit_index = col("row_no").bitwiseAND(63).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmap_df = findings_df.groupBy(word_index.alias("_word")).agg(
        bitmask.alias("_bits")
    )
    return sheet.join(
        broadcast(bitmap_df),
        (word_index == col("_word")) & (bit_get("_bits", bit_index) == 1),
        "semi",
    )


def as_findings(failed_df: DataFrame, rule: str | Column, *cells: str) -> DataFrame:
    """Annotate failed rows with the rule and the addresses of the failing cells."""
    return failed_df.withColumns({"rule": lit(rule), "cells": cell_addresses(*cells)})


def format_cell_findings(findings_df: DataFrame) -> DataFrame:
    """Select the report columns for single-cell rules, including the invalid value."""
    return findings_df.select("rule", "row_no", col("cells").alias("cell"), "cell_text")


def format_row_findings(findings_df: DataFrame) -> DataFrame:
    """Select the report columns for rules that compare several cells in a row."""
    return findings_df.select("rule", "row_no", "cells")
