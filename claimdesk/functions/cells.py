"""Spreadsheet addresses such as ``AT57``, which let staff find a reported cell in their sheet."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from claimdesk.functions.text import quoted
from claimdesk.layout import BASE_COLUMNS


def to_column_letters(position: int) -> str:
    """Convert a zero-based position to spreadsheet column letters: 0 is A, 26 is AA."""
    if position < 0:
        raise ValueError(f"a column position cannot be negative: {position}")
    prefix = to_column_letters(position // 26 - 1) if position >= 26 else ""
    return prefix + string.ascii_uppercase[position % 26]


def resolve_column(cells: Sequence[str], column: int | str) -> str:
    """Resolve a name or zero-based position to a column name. The position may be a numeric string."""
    if column in cells:
        return column
    if str(column).isdecimal() and int(column) < len(cells):
        return cells[int(column)]
    raise LookupError(
        f"the sheet has no column {column!r}; its positions run from 0 to {len(cells) - 1}"
    )


def cell_addresses(*columns: str, cells: Sequence[str] = BASE_COLUMNS) -> Column:
    """Return each row's comma-separated cell addresses for ``columns``. ``cells`` is the sheet's column order."""
    address_exprs = (
        f"'{to_column_letters(cells.index(name))}' || row_no" for name in columns
    )
    return expr(" || ',' || ".join(address_exprs))


def cells_to_array(cells: Sequence[str]) -> Column:
    """Combine the named columns into an array of strings."""
    return expr("array(" + ", ".join(f"string({quoted(name)})" for name in cells) + ")")
