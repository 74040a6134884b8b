"""Parse monetary amounts and shares as exact decimals. Malformed input never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    format_number,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

from claimdesk.functions.text import ColumnOrName, as_column, matches, remove_substrings

MONEY_TYPE = "decimal(15,2)"
RATIO_TYPE = "decimal(7,4)"
TOTAL_TYPE = "decimal(38,2)"


def read_as(cell: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast the cell to ``data_type`` if it fully matches the pattern; otherwise return null."""
    return when(matches(cell, pattern), as_column(cell).try_cast(data_type))


def money(cell: ColumnOrName) -> Column:
    """Parse a peso amount with at most two decimal places and no thousands separators."""
    return read_as(cell, r"-?[0-9]{1,13}(\.[0-9]{1,2})?", MONEY_TYPE)


def ratio(cell: ColumnOrName) -> Column:
    """Parse a share written as a ratio, such as ``1`` or ``0.65``."""
    return read_as(cell, r"[0-9]{1,3}(\.[0-9]{1,4})?", RATIO_TYPE)


def whole_pesos(cell: ColumnOrName) -> Column:
    """Parse whole pesos with optional thousands separators, returning 0 if empty or invalid."""
    return coalesce(
        read_as(remove_substrings(cell, ",."), "-?[0-9]{1,15}", "bigint"), lit(0)
    )


def integer_text(cell: ColumnOrName) -> Column:
    """Strip leading zeros from a digit string of any length. Return null for other input."""
    return when(matches(cell, "[0-9]+"), regexp_replace(cell, r"\A0+(?=[0-9])", ""))


def leading_year(cell: ColumnOrName) -> Column:
    """Extract the year prefix of a case number, or null if there is none."""
    return read_as(substring(cell, 1, 4), "[0-9]{4}", "int")


def percent_to_ratio(percent: Column) -> Column:
    """Convert an integer percentage to a ratio."""
    return (percent.cast("decimal(5,0)") / 100).cast(RATIO_TYPE)


def combined_share(cell: ColumnOrName) -> Column:
    """Parse the co-insurers' combined share as a ratio: ``35%;15%`` is 0.5 and ``0.35`` is 0.35.

    A single number is not rescaled, with or without ``%``. Unparseable text becomes 0 and
    nulls are preserved.
    """
    text = remove_substrings(cell, "% ")
    pair_pattern = r"\A([0-9]{1,3});([0-9]{1,3})(?:;|\z)"
    first, second = (
        regexp_extract(text, pair_pattern, group).try_cast("int") for group in (1, 2)
    )
    share = coalesce(
        ratio(text), percent_to_ratio(first + second), lit(0).cast(RATIO_TYPE)
    )
    return when(as_column(cell).isNotNull(), share)


def round_to_cents(value: Column) -> Column:
    """Round to cents using half-even rounding."""
    return bround(value, 2)


def truncate_to_pesos(value: Column) -> Column:
    """Truncate a total toward zero to whole pesos."""
    return (value - value % 1).cast(TOTAL_TYPE)


def total(value: ColumnOrName) -> Column:
    """Return the exact sum of a monetary column, or 0 if there are no non-null values."""
    return coalesce(F.sum(as_column(value).cast(TOTAL_TYPE)), lit(0).cast(TOTAL_TYPE))


def formatted(
    cell: ColumnOrName, decimals: int, decimal_sep: str = ".", thousands_sep: str = ""
) -> Column:
    """Format an amount for display, rounding half away from zero. Unparseable values are left unchanged."""
    display_text = format_number(F.round(money(cell), decimals), decimals)
    return coalesce(
        translate(display_text, ".,", decimal_sep + thousands_sep), as_column(cell)
    )
