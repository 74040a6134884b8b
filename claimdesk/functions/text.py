"""Column expressions for cleaning and matching strings."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    when,
)

ColumnOrName = Column | str

# Unicode whitespace. Java's \s would miss the non-breaking spaces that are common in pasted cells.
SPACE = r"\p{IsWhite_Space}"


def as_column(cell: ColumnOrName) -> Column:
    return col(cell) if isinstance(cell, str) else cell


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark accepts special characters."""
    return "`" + name.replace("`", "``") + "`"


def as_text(name: str) -> Column:
    """Cast the named column to string."""
    return expr(f"string({quoted(name)})")


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that filtering on its negation keeps those rows."""
    return coalesce(condition, lit(False))


def is_in_values(name: str, values: Sequence[str]) -> Column:
    """Check whether the named column, cast to string, is in ``values``. The result is never null.

    ``isin`` would make several JVM calls per value. Hex literals need no escaping.
    """
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return expr(
        f"coalesce(string({quoted(name)}) IN ({literals}), false)"
        if values
        else "false"
    )


def matches(cell: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    return rlike(cell, lit(rf"\A(?:{pattern})\z"))


def has_extra_whitespace(cell: ColumnOrName) -> Column:
    """Check for leading, trailing or consecutive whitespace."""
    return as_column(cell).rlike(rf"\A{SPACE}|{SPACE}(?:{SPACE}|\z)")


def remove_substrings(cell: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Remove all occurrences of each substring. A plain string is treated as a list of characters."""
    text = as_column(cell)
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def remove_whitespace(cell: ColumnOrName) -> Column:
    return regexp_replace(cell, f"{SPACE}+", "")


def trim_whitespace(cell: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(cell, rf"\A{SPACE}+|(?<!{SPACE}){SPACE}++\z", "")


def normalize_whitespace(cell: ColumnOrName) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(cell, f"{SPACE}+", " "))


def clean_code(cell: ColumnOrName) -> Column:
    """Remove non-breaking spaces and tabs from a code, then trim it."""
    return trim(remove_substrings(cell, "\N{NO-BREAK SPACE}\t"))


def keep_digits(cell: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(cell, "[^0-9]+", "")


def upper_spanish(cell: ColumnOrName) -> Column:
    """Uppercase only a-z and ñ, which preserves the string length."""
    return translate(cell, string.ascii_lowercase + "ñ", string.ascii_uppercase + "Ñ")


def bracketed(cell: ColumnOrName) -> Column:
    """Extract the text between the first ``(`` and the next ``)``, or null if there is no such pair."""
    pattern = r"\A[^(]*+\(([^)]*+)\)"
    return when(as_column(cell).rlike(pattern), regexp_extract(cell, pattern, 1))


def build_composite_key(
    columns: Sequence[str], if_null: Mapping[str, str] | None = None
) -> Column:
    """Concatenate columns with ``-``, matching the composite key format staff use in the exception lists.

    Nulls become ``nan`` unless ``if_null`` specifies another placeholder for the column.
    """
    placeholders = if_null or {}
    parts = ", ".join(
        f"coalesce({quoted(name)}, '{placeholders.get(name, 'nan')}')"
        for name in columns
    )
    return expr(f"concat_ws('-', {parts})")
