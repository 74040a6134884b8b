"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    shiftrightunsigned,
    split,
    transform,
    xxhash64,
)

WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def valid_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD so Python workers can decode the text."""
    return make_valid_utf8(text_or_empty(column)).alias(column)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it per element."""
    return transform(array(value), lambda x: body(x))[0]


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic pseudo-random value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / float(1 << 52)
