"""Declarative validation rules: a catalog entry specifies a kind of test, its columns and its parameters as strings.

An entry is a mapping with these keys:

``kind``
    The name of a function in `claimdesk.operators.conditions`, ``listed`` or ``sql``.
``columns``
    Comma-separated column names or zero-based positions.
``name``
    The report section. Defaults to the kind.
kind-specific parameters
    For example ``size`` or ``options``. ``listed`` takes ``lists``. ``sql`` takes ``condition``, a Spark SQL
    predicate in which ``{0}``, ``{1}`` ... are placeholders for the entry's columns.
``allow_empty``
    If ``true``, rows with a null in the first column pass.
``or_listed``, ``except_column``
    A row also passes if ``except_column`` (by default the first column) is in one of the ``or_listed`` lists.
``only_if``
    A Spark SQL predicate. Only rows that match it are validated.

A catalog can run arbitrary SQL expressions, so it should be reviewed like code.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from claimdesk.functions.cells import resolve_column
from claimdesk.functions.text import as_text, quoted
from claimdesk.layout import get_sheet_columns
from claimdesk.operators import conditions
from claimdesk.operators.patterns import validate_regex_recursion
from claimdesk.operators.rules import (
    Rule,
    Test,
    any_of,
    as_condition,
    if_then_else,
    listed,
)
from claimdesk.parameters import parse_flag, parse_list, parse_keyword_arguments

KINDS = {
    name: function
    for name, function in inspect.getmembers(conditions, inspect.isfunction)
    if function.__module__ == conditions.__name__
}

_COMMON_ENTRY_KEYS = (
    "rule_no",
    "kind",
    "columns",
    "name",
    "allow_empty",
    "or_listed",
    "except_column",
    "only_if",
)


class RuleError(ValueError):
    """Raised when a catalog entry cannot be applied to a sheet."""


def stringify_entry(entry: object) -> dict[str, str]:
    """Convert a catalog entry's values to strings. An entry that failed to load is a `RuleError` and is raised."""
    if isinstance(entry, RuleError):
        raise entry
    if not isinstance(entry, Mapping):
        raise RuleError(f"a rule must be an object, not {entry!r}")
    return {key: str(value) for key, value in entry.items()}


def compile_rule(entry: object, sheet: DataFrame) -> Rule:
    """Compile a catalog entry into a rule for this sheet. Raise `RuleError` with the reason if it is invalid."""
    try:
        rule = _build_rule(stringify_entry(entry), get_sheet_columns(sheet.columns))
        condition = as_condition(rule.passes)
        # Analyse the condition in isolation to catch invalid SQL early, before it can fail the other rules.
        sheet.filter(condition.given(dict.fromkeys(condition.needs, lit(False))))
    except (
        LookupError,
        TypeError,
        ValueError,
        ArithmeticError,
        PySparkException,
    ) as exc:
        raise RuleError(str(exc).strip().splitlines()[0]) from exc
    return rule


def _build_rule(entry: Mapping[str, str], sheet_columns: list[str]) -> Rule:
    columns = [
        resolve_column(sheet_columns, column)
        for column in parse_list(entry.get("columns", ""))
    ]
    if not columns:
        raise ValueError("the rule names no column")
    kind = entry.get("kind", "")
    test = _build_test(
        kind,
        columns,
        {key: value for key, value in entry.items() if key not in _COMMON_ENTRY_KEYS},
    )
    if parse_flag(entry.get("allow_empty", "false")):
        test = any_of(conditions.empty(quoted(columns[0])), test)
    if "or_listed" in entry:
        except_column = resolve_column(
            sheet_columns, entry.get("except_column", columns[0])
        )
        test = any_of(test, listed(except_column, *parse_list(entry["or_listed"])))
    if "only_if" in entry:
        test = if_then_else(_parse_sql_predicate(entry["only_if"], columns), test)
    return Rule(entry.get("name", kind), columns, test)


def _build_test(kind: str, columns: list[str], parameters: Mapping[str, str]) -> Test:
    def is_listed(*, lists: str) -> Test:
        return listed(columns[0], *parse_list(lists))

    def sql(*, condition: str) -> Test:
        return _parse_sql_predicate(condition, columns)

    validate_regex_recursion(parameters.get("regex", ""))
    if kind in KINDS:
        return KINDS[kind](
            *map(as_text, columns), **parse_keyword_arguments(KINDS[kind], parameters)
        )
    if kind in ("listed", "sql"):
        return (is_listed if kind == "listed" else sql)(**parameters)
    raise ValueError(
        f"unknown kind {kind!r}; the kinds are listed, sql, {', '.join(KINDS)}"
    )


def _parse_sql_predicate(predicate: str, columns: list[str]) -> Column:
    """Parse a Spark SQL predicate, replacing ``{n}`` outside string literals with the rule's nth column."""
    if re.search("rlike|regexp|split|str_to_map", predicate, re.IGNORECASE):
        for raw_prefix, _, literal in re.findall(
            r"""(\b[rR])?(['"])((?:\\.|[^\\])*?)\2""", predicate, re.DOTALL
        ):
            validate_regex_recursion(
                literal if raw_prefix else re.sub(r"\\(.)", r"\1", literal)
            )
    literal_or_placeholder = r"""'[^']*'|"[^"]*"|\{([0-9]+)\}"""
    return expr(
        re.sub(
            literal_or_placeholder,
            lambda m: quoted(columns[int(m[1])]) if m[1] else m[0],
            predicate,
        )
    )
