"""Helpers for identifying provider bills in proposals and in the payment history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, translate

from claimdesk.functions.text import bracketed, remove_substrings

# Default run year. It is never derived from the system clock.
YEAR = 2025


def is_bill() -> Column:
    """Return whether a proposal row is a bill. Rows without a case number are treated as blank."""
    return col("case_no").isNotNull()


def filter_bills(proposals: DataFrame) -> DataFrame:
    return proposals.filter(is_bill())


def pay_key() -> Column:
    """Build the composite payment key from the case number and raw amount string; null if either is null."""
    return concat("case_no", lit(" "), "amount")


def normalize_legacy_id(col_name: str) -> Column:
    """Strip the legacy dash that older history records have in their case number or payment key."""
    return remove_substrings(col_name, [" -"])


def file_date() -> Column:
    """Extract the bracketed date from a proposal's file name as a ``dd/MM/yyyy`` string."""
    return translate(bracketed("file_name"), "-", "/")


def validate_year(year: int) -> int:
    if not isinstance(year, int) or not 1 <= year <= 9999:
        raise ValueError(
            f"the year of the run must be given as a number such as {YEAR}, not {year!r}"
        )
    return year
