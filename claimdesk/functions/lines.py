"""Serialize a row's cells to one delimited string to reduce the size of full-row shuffles.

Stored as a column, struct field or array element, each cell takes eight bytes plus its padded text,
even when null. For sheets with many short values, this overhead dominates the row size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    concat_ws,
    expr,
    is_valid_utf8,
    lit,
    nullif,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from claimdesk.functions.cells import cells_to_array
from claimdesk.functions.text import is_true, quoted

# NUL sorts before every other character, so serialization preserves the cells' sort order.
_SEPARATOR = "\0"


def serialize_cells(cells: Sequence[str]) -> list[Column]:
    """Serialize the named columns to the string ``line``, with nulls as empty fields, or the array ``texts``.

    Exactly one of the two is null. The array is the fallback for rows that would not round-trip:
    those with a cell that is an empty string, contains the separator, or is not valid UTF-8.
    """
    values = cells_to_array(cells)
    content = concat_ws(" ", values)
    lossless = (
        ~is_true(array_contains(values, ""))
        & ~content.contains(_SEPARATOR)
        & is_valid_utf8(content)
    )
    return [
        when(lossless, array_join(values, _SEPARATOR, "")).alias("line"),
        when(~lossless, values).alias("texts"),
    ]


def split_line(line_col: str) -> Column:
    """Split a serialized line back into its `cells_to_array` values, restoring nulls."""
    return transform(split(line_col, _SEPARATOR), lambda value: nullif(value, lit("")))


def deserialize_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Replace the `serialize_cells` columns with a ``cells`` struct of string or integer fields."""
    split_df = df.withColumn("texts", coalesce("texts", split_line("line")))
    field_exprs = (
        f"CAST(get(texts, {index}) AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for index, field in enumerate(schema)
    )
    return split_df.withColumn("cells", expr(f"struct({', '.join(field_exprs)})")).drop(
        "line", "texts"
    )
