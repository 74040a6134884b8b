"""Reference queries in plain DuckDB SQL that define each job's expected output from the input tables.

Each query is stored next to its job as ``<job>.sql``. The queries favor simplicity over performance
and share no code with the jobs, so tests can use them as an independent oracle. They may use the
macros below, and ``@include(name)`` to embed another query.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_MACROS = {
    "space": r"[\t-\r\x{{85}}\p{{Z}}]",
    "months": (
        "['ENERO', 'FEBRERO', 'MARZO', 'ABRIL', 'MAYO', 'JUNIO', 'JULIO', 'AGOSTO',"
        " 'SEPTIEMBRE', 'OCTUBRE', 'NOVIEMBRE', 'DICIEMBRE']"
    ),
    "day": (
        "(CASE WHEN {0} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' AND {0} NOT LIKE '0000%'"
        " THEN try_strptime({0}, '%Y-%m-%d')::DATE"
        " WHEN {0} SIMILAR TO '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}' AND {0} NOT LIKE '%0000'"
        " THEN try_strptime({0}, '%d/%m/%Y')::DATE END)"
    ),
    "money": r"(CASE WHEN {0} SIMILAR TO '-?[0-9]{{1,13}}(\.[0-9]{{1,2}})?' THEN TRY_CAST({0} AS DECIMAL(15, 2)) END)",
    "ratio": r"(CASE WHEN {0} SIMILAR TO '[0-9]{{1,3}}(\.[0-9]{{1,4}})?' THEN TRY_CAST({0} AS DECIMAL(7, 4)) END)",
    "pesos": (
        "(CASE WHEN translate({0}, ',.', '') SIMILAR TO '-?[0-9]{{1,15}}'"
        " THEN TRY_CAST(translate({0}, ',.', '') AS BIGINT) ELSE 0 END)"
    ),
    "half_even": "(CASE WHEN abs({0} * 100) % 2 = 0.5 THEN trunc({0} * 100) ELSE round({0} * 100) END * 0.01)",
    "listed": "coalesce({0} IN (SELECT entry FROM rule_lists WHERE list_name = '{1}'), false)",
}


def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load a statement and expand its macros. It expects the input tables as views of the same names."""

    def expand_macro(match: re.Match) -> str:
        if match[1] == "include":
            return f"({load_statement(match[2])})"
        return _SQL_MACROS[match[1]].format(*(match[2] or "").split(", "))

    return re.sub(
        r"@([a-z_]+)(?:\(([^()]*)\))?",
        expand_macro,
        statement_files()[name].read_text(encoding="utf-8"),
    )
