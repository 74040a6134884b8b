"""Row-level validation rules, evaluated together in a single scan of a sheet."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    named_struct,
    when,
)

from claimdesk.functions.cells import cell_addresses
from claimdesk.functions.text import as_text, is_in_values, is_true
from claimdesk.layout import BASE_COLUMNS, get_sheet_columns
from claimdesk.operators.findings import source_row
from claimdesk.operators.joins import lookup
from claimdesk.sources.lists import build_membership_flags, collect_short_lists


class Membership(NamedTuple):
    """A lookup that checks whether a column's value is in any of the named lists."""

    column: str
    lists: tuple[str, ...]


LookupResults = Mapping[Membership, Column]


@dataclass(frozen=True)
class Condition:
    """A row predicate, expressed as a function of the results of the list lookups in ``needs``.

    Conditions combine with AND, OR and NOT only. An unresolved lookup evaluates to null, so under
    SQL's three-valued logic the condition is true only if no lookup result could make it false.
    """

    given: Callable[[LookupResults], Column]
    needs: frozenset[Membership] = frozenset()


Test = Condition | Column


def as_condition(predicate: Test) -> Condition:
    """Wrap a column predicate as a Condition, treating null (e.g. an empty or unparseable cell) as false."""
    if isinstance(predicate, Condition):
        return predicate
    null_safe_predicate = is_true(predicate)
    return Condition(lambda _: null_safe_predicate)


def listed(column: str, *list_names: str) -> Condition:
    """Require the column's value to be in one of the named lists. Empty cells never match."""
    membership = Membership(column, list_names)
    return Condition(lambda results: results[membership], frozenset([membership]))


def any_of(*predicates: Test) -> Condition:
    return _combine(operator.or_, predicates)


def all_of(*predicates: Test) -> Condition:
    return _combine(operator.and_, predicates)


def negate(predicate: Test) -> Condition:
    condition = as_condition(predicate)
    return Condition(lambda results: ~condition.given(results), condition.needs)


def if_then_else(
    predicate: Test, then: Test, otherwise: Test | None = None
) -> Condition:
    """Require ``then`` for rows matching ``predicate``, and ``otherwise``, if given, for the rest."""
    implication = any_of(negate(predicate), then)
    return (
        implication
        if otherwise is None
        else all_of(implication, any_of(predicate, otherwise))
    )


def _combine(
    op: Callable[[Column, Column], Column], predicates: Sequence[Test]
) -> Condition:
    """Combine predicates as a balanced tree, keeping the expression shallow even for large catalogs."""
    if len(predicates) == 1:
        return as_condition(predicates[0])
    left = _combine(op, predicates[: len(predicates) // 2])
    right = _combine(op, predicates[len(predicates) // 2 :])
    return Condition(
        lambda results: op(left.given(results), right.given(results)),
        left.needs | right.needs,
    )


@dataclass(frozen=True)
class Rule:
    """A validation rule that every row of a sheet must pass.

    ``name`` is the rule's section in the report, ``cells`` are the columns that a finding refers
    to, and ``details`` are additional values to include in the finding.
    """

    name: str
    cells: Sequence[str]
    passes: Test
    details: Mapping[str, Column] = field(default_factory=dict)


def check(
    sheet: DataFrame,
    rules: Sequence[Rule],
    lists: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate the sheet in a single scan and return one finding per row and violated rule.

    A finding has ``row_no``, ``rule``, ``cells`` (addresses), ``cell_text`` (the text of the rule's
    first cell), the rule's details, the columns to ``keep``, and the whole row as ``source``.
    ``sheet`` may also be a DataFrame of claim rows that already have a ``source`` column.
    """
    if not rules:
        raise ValueError("there are no rules to check")
    conditions = [as_condition(rule.passes) for rule in rules]
    memberships = all_of(*conditions).needs
    inline_results = _inline_short_lists(memberships, lists)
    to_join = sorted(memberships.difference(inline_results))

    # Filter during the scan, so only rows that may fail get a source column and are joined to the long lists.
    unresolved = dict.fromkeys(to_join, lit(None).cast("boolean"))
    predicates = [
        condition.given(inline_results | unresolved) for condition in conditions
    ]
    candidates = sheet.filter(~all_of(*predicates).given({}))
    has_source = "source" in sheet.columns
    candidates = candidates if has_source else candidates.select("*", source_row(sheet))
    if to_join:
        candidates, join_results = _join_long_lists(candidates, sheet, to_join, lists)
        predicates = [
            condition.given(inline_results | join_results) for condition in conditions
        ]

    sheet_columns = BASE_COLUMNS if has_source else get_sheet_columns(sheet.columns)
    null_details = dict.fromkeys(
        (name for rule in rules for name in rule.details), lit(None)
    )
    field_names = [lit(name) for name in ("rule", "cells", "cell_text", *null_details)]

    def build_finding(rule: Rule) -> Column:
        values = [
            lit(rule.name),
            cell_addresses(*rule.cells, cells=sheet_columns),
            as_text(rule.cells[0]),
        ]
        values += {**null_details, **rule.details}.values()
        return named_struct(*chain.from_iterable(zip(field_names, values)))

    violations = array(
        *(when(~passes, build_finding(rule)) for rule, passes in zip(rules, predicates))
    )
    evaluated = candidates.select("row_no", violations.alias("broken"), *keep, "source")
    return evaluated.select("row_no", inline(array_compact("broken")), *keep, "source")


def _inline_short_lists(
    memberships: frozenset[Membership], lists: DataFrame | None
) -> dict[Membership, Column]:
    """Resolve the lookups whose lists are short enough to inline as literals, avoiding a join."""
    if not memberships:
        return {}
    if lists is None:
        raise ValueError("these rules look up lists, but no table of lists was given")
    short_lists = collect_short_lists(
        lists, {name for membership in memberships for name in membership.lists}
    )
    return {
        membership: is_in_values(
            membership.column,
            [entry for name in membership.lists for entry in short_lists[name]],
        )
        for membership in memberships
        if short_lists.keys() >= set(membership.lists)
    }


def _join_long_lists(
    df: DataFrame, sheet: DataFrame, memberships: Sequence[Membership], lists: DataFrame
) -> tuple[DataFrame, dict[Membership, Column]]:
    """Resolve lookups for a subset of the sheet's rows with one join per column. ``memberships`` must be sorted."""
    flags = {
        membership: f"_listed_{index}" for index, membership in enumerate(memberships)
    }
    for column, group in groupby(memberships, key=lambda membership: membership.column):
        join_key = as_text(column).alias("_entry")
        members = build_membership_flags(
            lists, {flags[membership]: membership.lists for membership in group}
        )
        lookup_table = members.withColumnRenamed("entry", "_entry")
        df = lookup(
            df.select("*", join_key),
            lookup_table,
            "_entry",
            skewed_like=sheet.select(join_key),
        ).drop("_entry")
    return df, {membership: is_true(col(flag)) for membership, flag in flags.items()}
