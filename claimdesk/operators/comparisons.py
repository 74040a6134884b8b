"""Config-driven comparisons that validate a column against other rows or against a master table.

Each catalog entry is a string mapping with these keys:

``kind``
    ``first_seen``: the value must match the one in the key's earliest row. ``lookup``: the key must exist
    in the master table, and the value must be non-null and match every master row for that key.
``key``, ``value``
    A column name or zero-based position. Keys are compared with null-safe equality.
``name``
    The report section. Defaults to the kind.
``except``
    Comma-separated names of lists of exempt keys. For ``lookup``, an empty entry exempts the null key.
``all_rows``
    For ``first_seen``: ``true`` reports all rows for a key if any of them is a mismatch.
``master``, ``master_key``, ``master_value``
    For ``lookup``: the master table and its columns. Column names default to those in the sheet.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from claimdesk.functions.cells import cell_addresses, resolve_column
from claimdesk.functions.text import as_text, is_true
from claimdesk.layout import BASE_COLUMN_COUNT, get_sheet_columns
from claimdesk.operators.catalog import RuleError, stringify_entry
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.duplicates import find_conflicting_groups
from claimdesk.operators.joins import lookup
from claimdesk.parameters import parse_flag, parse_list
from claimdesk.sources.lists import get_list_entries

_COMMON_ENTRY_KEYS = {"rule_no", "kind", "key", "value", "name", "except"}
_ENTRY_KEYS_BY_KIND = {
    "first_seen": {"all_rows"},
    "lookup": {"master", "master_key", "master_value"},
}


@dataclass(frozen=True)
class Comparison:
    """A compiled comparison rule.

    ``master`` has the columns ``key`` and ``value``. If it is None, each key's first value is expected.
    """

    number: int
    name: str
    key: str
    value: str
    excepted: Sequence[str] = ()
    all_rows: bool = False
    master: DataFrame | None = None


def compile_comparison(
    rule_no: int,
    entry: object,
    sheet: DataFrame,
    read_table: Callable[[str], DataFrame],
) -> Comparison:
    """Compile a catalog entry into a comparison for this sheet. Raise `RuleError` if the entry is invalid."""
    try:
        return _build_comparison(
            rule_no,
            stringify_entry(entry),
            get_sheet_columns(sheet.columns),
            read_table,
        )
    except (LookupError, ValueError) as exc:
        raise RuleError(str(exc)) from exc


def run_comparisons(
    sheet: DataFrame, comparisons: Sequence[Comparison], lists: DataFrame
) -> DataFrame:
    """Return ``row_no, rule_no, rule, cells, expected`` for each row and failed comparison.

    Comparisons of the same kind share their shuffles, which carry only keys, values and row numbers.
    """
    rules_by_check = {
        _find_first_seen_mismatches: [
            rule for rule in comparisons if rule.master is None
        ],
        _find_lookup_mismatches: [
            rule for rule in comparisons if rule.master is not None
        ],
    }
    failed_df = union_by_name(
        *(
            check(_explode_key_values(sheet, rules), rules, lists)
            for check, rules in rules_by_check.items()
            if rules
        )
    )

    def select_by_rule(get_value: Callable[[Comparison], Column | str]) -> Column:
        return coalesce(
            *(
                when(col("rule_no") == rule.number, get_value(rule))
                for rule in comparisons
            )
        )

    addresses = select_by_rule(
        lambda rule: cell_addresses(
            rule.key, rule.value, cells=get_sheet_columns(sheet.columns)
        )
    )
    rule_name = select_by_rule(lambda rule: rule.name)
    return failed_df.select(
        "row_no",
        "rule_no",
        rule_name.alias("rule"),
        addresses.alias("cells"),
        "expected",
    )


def _build_comparison(
    rule_no: int,
    entry: Mapping[str, str],
    sheet_cols: list[str],
    read_table: Callable[[str], DataFrame],
) -> Comparison:
    kind = entry.get("kind")
    if kind not in _ENTRY_KEYS_BY_KIND:
        raise ValueError(
            f"unknown kind {kind!r}; the kinds are {', '.join(_ENTRY_KEYS_BY_KIND)}"
        )
    if unknown_keys := sorted(
        entry.keys() - _COMMON_ENTRY_KEYS - _ENTRY_KEYS_BY_KIND[kind]
    ):
        raise ValueError(f"{kind} has no parameter {unknown_keys[0]!r}")
    cols_by_role = {
        role: resolve_column(sheet_cols, entry.get(role, ""))
        for role in ("key", "value")
    }
    master_df = None
    if kind == "lookup":
        source_df = read_table(entry.get("master", ""))
        master_cols = (
            get_sheet_columns(source_df.columns)
            if len(source_df.columns) > BASE_COLUMN_COUNT
            else source_df.columns
        )
        master_cols_by_role = {
            role: resolve_column(master_cols, entry.get(f"master_{role}", name))
            for role, name in cols_by_role.items()
        }
        master_df = source_df.select(
            *(as_text(name).alias(role) for role, name in master_cols_by_role.items())
        )
    exception_lists = parse_list(entry.get("except", ""))
    all_rows = parse_flag(entry.get("all_rows", "false"))
    return Comparison(
        rule_no,
        entry.get("name", kind),
        *cols_by_role.values(),
        exception_lists,
        all_rows,
        master_df,
    )


def _rule_scoped_key(comparison: Comparison, key_col: str) -> Column:
    """Prefix the key with the rule number so that it is never null and cannot collide across rules."""
    return concat_ws("=", lit(str(comparison.number)), as_text(key_col)).alias("key")


def _explode_key_values(
    sheet: DataFrame, comparisons: Sequence[Comparison]
) -> DataFrame:
    rule_structs = (
        struct(
            lit(rule.number).alias("rule_no"),
            _rule_scoped_key(rule, rule.key),
            as_text(rule.value).alias("value"),
        )
        for rule in comparisons
    )
    return sheet.select("row_no", inline(array(*rule_structs)))


def _exempt_keys(
    comparisons: Sequence[Comparison], lists: DataFrame, keep_null: bool
) -> DataFrame:
    key_dfs = (
        get_list_entries(lists, *rule.excepted, keep_null=keep_null).select(
            _rule_scoped_key(rule, "entry")
        )
        for rule in comparisons
    )
    return union_by_name(*key_dfs)


def _find_first_seen_mismatches(
    rows: DataFrame, comparisons: Sequence[Comparison], lists: DataFrame
) -> DataFrame:
    conflicts_df = find_conflicting_groups(
        rows, "key", "value", _exempt_keys(comparisons, lists, keep_null=False)
    )
    report_all_rows = col("rule_no").isin(
        [rule.number for rule in comparisons if rule.all_rows]
    )
    return conflicts_df.filter(col("differs") | report_all_rows).withColumnRenamed(
        "first_value", "expected"
    )


def _find_lookup_mismatches(
    rows: DataFrame, comparisons: Sequence[Comparison], lists: DataFrame
) -> DataFrame:
    """Return the rows that fail a master table lookup, with the expected value.

    The two lowest distinct values per master key determine the result, which avoids a one-to-many join.
    """
    master_df = union_by_name(
        *(
            rule.master.select(_rule_scoped_key(rule, "key"), "value")
            for rule in comparisons
        )
    ).distinct()
    value_rank = row_number().over(
        Window.partitionBy("key").orderBy(asc_nulls_last("value"))
    )
    lowest_values_df = master_df.withColumn("place", value_rank).filter(
        col("place") <= 2
    )
    key_summary_df = (
        union_by_name(
            lowest_values_df, _exempt_keys(comparisons, lists, keep_null=True)
        )
        .groupBy("key")
        .agg(
            count("place").alias("values"),
            F.min("value").alias("lowest"),
            F.max(when(col("place") == 2, col("value"))).alias("second"),
            bool_or(col("place").isNull()).alias("excused"),
        )
    )
    is_lowest = col("value") == col("lowest")
    failed_df = lookup(rows, key_summary_df, "key").filter(
        ~is_true(col("excused") | (is_lowest & (col("values") == 1)))
    )
    return failed_df.withColumn(
        "expected", when(is_lowest, col("second")).otherwise(col("lowest"))
    )
