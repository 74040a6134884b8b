"""Tests for rule kinds, single-pass validation and the rule catalog."""

import json

import pytest
from pyspark.sql.functions import length

from claimdesk.jobs.audit.catalog import comparison_catalog_run, rule_catalog_run
from claimdesk.jobs.run import Run
from claimdesk.operators import conditions as cell
from claimdesk.operators.catalog import KINDS, RuleError, compile_rule
from claimdesk.operators.patterns import validate_regex_recursion
from claimdesk.operators.rules import Rule, any_of, check, if_then_else, listed
from claimdesk.session import literal_rows
from tests.awkward import NBSP
from tests.tables import as_multiset, make_dataframe, lists, sheet, write_tables

# Rule kind -> (parameters, valid values, invalid values). Multi-column values are delimited by "|".
EXAMPLES = {
    "filled": ({}, ["x", ""], [None]),
    "empty": ({}, [None], ["", " "]),
    "equals": ({"text": "X"}, ["X"], ["x", None]),
    "one_of": ({"options": "SI, NO"}, ["SI", "NO"], ["si", "", None]),
    "starts_with": ({"prefixes": "31,35"}, ["31", "3599"], ["3", " 31", None]),
    "pattern": ({"regex": "a|b+"}, ["a", "bb"], ["ab", "a\n", None]),
    "digits": ({"ignoring": ",."}, ["1.000,5", "0"], ["-1", ".", "²", "1 ", None]),
    "integer": ({}, ["-1", f"{NBSP}+2 ", "9" * 40], ["1.5", "1_000", "+", None]),
    "in_range": (
        {"low": "1", "high": "30"},
        ["1", "30.0", "015"],
        ["0.99", "30.01", "x", None],
    ),
    "length": ({"size": "3"}, ["abc", "a\N{GRINNING FACE}c"], ["ab", None]),
    "integer_length": ({"size": "2"}, ["12", "0012"], ["01", "123", "1a", None]),
    "alphanumeric": ({}, ["Ab9", ""], ["ñ", "a b", "a\n", None]),
    "clean_name": ({}, ["ANA PEÑA", f"A{NBSP}B"], [" A", "A ", "A  B", "JOSÉ", None]),
    "no_space": ({}, ["ab"], ["a b", f"a{NBSP}", None]),
    "single_spaced": ({}, [" a b "], ["a \tb", None]),
    "tidy": ({}, ["a b", ""], [" a", "a\n", "a  b", None]),
    "case_number": (
        {},
        ["2024 01 003 007030"],
        ["2024 01 003 00703", "202401003007030", None],
    ),
    "percentage": (
        {"allow_whole": "False"},
        ["0.35", "35% ; 15%"],
        ["1", "0.355", "35%", None],
    ),
    "expiry": ({}, ["01/03/2024;12"], ["01/03/2024", "1/3/2024;1", None]),
    "iso_date": ({}, ["2024-02-29"], ["29/02/2024", "2023-02-29", None]),
    "date": ({}, ["2024-02-29", "29/02/2024"], ["5/3/2024", None]),
    "any_date": (
        {},
        ["2024-02-29", "5/3/2024", "1 de mayo de 2024"],
        ["30/02/2024", "pronto", None],
    ),
    "date_order": (
        {"order": "<"},
        ["2024-01-01|02/01/2024"],
        ["2024-01-01|2024-01-01", "2024-01-01|x"],
    ),
    "month_of_date": ({}, ["MARZO|2024-03-31"], ["ABRIL|2024-03-31", "|x"]),
    "at_most_years": (
        {"years": "2"},
        ["2022-01-01|2024-01-01", "x|2024-01-01"],
        ["2022-01-01|2024-01-02"],
    ),
    "at_least_years": (
        {"years": "2"},
        ["2022-01-01|2024-01-02", "x|2024-01-01"],
        ["2022-01-01|2024-01-01"],
    ),
    "same": ({}, ["a|a", None], ["a|A"]),
    "code_prefixes": ({}, ["3401|3499|334|7", "7|31|334|7"], ["3401|3199|334|7"]),
    "composed_claim": (
        {},
        ["7705032024|0077|2024-03-05"],
        ["007705032024|0077|2024-03-05"],
    ),
    "whole_share": ({}, ["1", "01.000"], ["1.", "0.5", "10", None]),
    "shares_add_up": ({}, ["0.7|0.3"], ["0.7|0.29", "1|"]),
    "share_of_amount": (
        {},
        ["0.05|0.5|0.02", "100|0.65|65"],
        ["0.05|0.5|0.03", "x|1|1"],
    ),
    "positive_share": ({}, ["0.01|0.0001"], ["-5|1", "5|0"]),
}


def test_every_kind_has_examples():
    assert set(EXAMPLES) == set(KINDS)


@pytest.mark.parametrize("kind", EXAMPLES)
def test_rule_kind_flags_only_invalid_values(spark, kind):
    parameters, valid_values, invalid_values = EXAMPLES[kind]
    column_count = valid_values[0].count("|") + 1 if valid_values[0] else 1
    rows = [
        [None] * column_count if text is None else text.split("|")
        for text in valid_values + invalid_values
    ]
    schema = "row_no long, sheet string, " + ", ".join(
        f"cell_{index} string" for index in range(column_count)
    )
    df = literal_rows(
        spark, [(row_no, "only", *values) for row_no, values in enumerate(rows)], schema
    )
    rule = compile_rule(
        {
            "kind": kind,
            "columns": ",".join(map(str, range(column_count))),
            **parameters,
        },
        df,
    )
    assert sorted(row.row_no for row in check(df, [rule]).collect()) == list(
        range(len(valid_values), len(rows))
    )


def test_finding_includes_cell_references_and_source_row(spark):
    payments_df = make_dataframe(
        spark,
        "claim_payments",
        sheet({"amount": "x", "holder": "BANCO UNO"}, {"amount": "5", "cover": "A"}),
    )
    rules = [
        Rule(
            "Number",
            ["amount", "claim_no"],
            cell.digits("amount"),
            {"size": length("amount")},
        ),
        Rule("Cover", ["cover"], cell.filled("cover")),
    ]
    findings_df = check(payments_df, rules).select(
        "rule", "cells", "cell_text", "size", "source.holder"
    )
    assert as_multiset(findings_df) == as_multiset(
        [
            ("Number", "AT2,A2", "x", 1, "BANCO UNO"),
            ("Cover", "AG2", None, None, "BANCO UNO"),
        ]
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_small_and_large_lookup_lists_produce_same_findings(request, session):
    spark = request.getfixturevalue(session)
    rows = sheet(
        {"holder": "A", "jobless_proof": "SI"},
        {"holder": "A"},
        {"holder": "B", "jobless_proof": "SI"},
        {"holder": None},
        {"holder": "A", "case_no": "excused"},
    )
    proof_condition = if_then_else(
        listed("holder", "need_proof"),
        cell.filled("jobless_proof"),
        cell.empty("jobless_proof"),
    )
    rules = [
        Rule(
            "Proof",
            ["jobless_proof"],
            any_of(proof_condition, listed("case_no", "excused")),
        ),
        Rule(
            "Nothing allowed",
            ["holder"],
            any_of(cell.empty("case_no"), listed("holder", "absent")),
        ),
    ]
    rule_lists_df = make_dataframe(
        spark,
        "rule_lists",
        lists(need_proof=["A", "A", None], excused=["excused", None]),
    )
    findings_df = check(
        make_dataframe(spark, "claim_payments", rows), rules, rule_lists_df
    ).select("rule", "row_no")
    assert as_multiset(findings_df) == as_multiset(
        [("Proof", 3), ("Proof", 4), ("Nothing allowed", 6)]
    )


def test_catalog_modifiers(spark):
    rows = sheet(
        {"cover": "OK"},
        {"cover": "BAD"},
        {"cover": None},
        {"cover": "BAD", "case_no": "excused"},
        {"cover": "BAD", "line_code": "{0}"},
        line_code="334",
    )
    entry = {
        "kind": "listed",
        "columns": "cover",
        "lists": "covers",
        "allow_empty": "true",
        "or_listed": "x_case",
        "except_column": "2",
        "only_if": "line_code <> '{0}' AND length({0}) > 0",
    }
    payments_df = make_dataframe(spark, "claim_payments", rows)
    rule_lists_df = make_dataframe(
        spark, "rule_lists", lists(covers=["OK"], x_case=["excused"])
    )
    assert as_multiset(
        check(payments_df, [compile_rule(entry, payments_df)], rule_lists_df).select(
            "cells"
        )
    ) == as_multiset([("AG3",)])


@pytest.mark.parametrize(
    "entry, reason",
    [
        ({"kind": "filled", "columns": "200"}, "no column '200'"),
        ({"kind": "filled"}, "names no column"),
        ({"kind": "sparkly", "columns": "0"}, "unknown kind"),
        ({"kind": "length", "columns": "0"}, "size"),
        ({"kind": "length", "columns": "0", "size": "ten"}, "ten"),
        ({"kind": "filled", "columns": "0", "size": "1"}, "no parameter 'size'"),
        ({"kind": "filled", "columns": "0", "allow_empty": "no"}, "true or false"),
        ({"kind": "date_order", "columns": "1,21", "order": "="}, "order must be"),
        ({"kind": "sql", "columns": "0", "condition": "{0} ="}, "Syntax error"),
        ({"kind": "sql", "columns": "0", "condition": "nowhere = 1"}, "nowhere"),
        ({"kind": "sql", "columns": "0", "condition": "count(*) > 1"}, "WHERE"),
    ],
)
def test_invalid_catalog_entry_is_rejected_with_reason(spark, entry, reason):
    with pytest.raises(RuleError, match=reason):
        compile_rule(entry, make_dataframe(spark, "claim_payments", []))


def test_rule_runtime_error_does_not_block_other_rules(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path / "input",
        claim_payments=sheet({"amount": "x"}, {"amount": "5", "claim_no": "1"}),
    )
    catalog_path = tmp_path / "catalog.json"
    entries = [
        {"name": "Claim", "kind": "filled", "columns": "claim_no"},
        {"kind": "sql", "columns": "amount", "condition": "int({0}) > 0"},
        {"kind": "filled", "columns": "amount"},
        {"kind": "pattern", "columns": "amount", "regex": "("},
    ]
    catalog_path.write_text(json.dumps(entries))
    status_df = rule_catalog_run(
        spark,
        input_dir,
        output_dir,
        catalog=str(catalog_path),
        bases=["claim_payments"],
    )
    assert as_multiset(status_df.drop("base")) == as_multiset(
        [
            (1, "SUCCESS", 1, "A2"),
            (2, "ERROR", None, None),
            (3, "INFO", 0, None),
            (4, "ERROR", None, None),
        ]
    )
    run = Run(spark, input_dir, output_dir)
    assert (
        "CAST_INVALID_INPUT"
        in run.table("catalog_status").latest().filter("rule_no = 2").first().message
    )
    assert as_multiset(run.report.overview().drop("run_id")) == as_multiset(
        [("claim_payments", "Claim", 1)]
    )


def test_malformed_entries_and_unsafe_regexes_do_not_block_other_rules(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input", claim_payments=sheet({"remarks": "long " * 20_000})
    )
    valid_entry = {"kind": "filled", "columns": "claim_no"}
    entries = [
        valid_entry,
        {**valid_entry, "rule_no": "2a"},
        {**valid_entry, "rule_no": 1},
        "not an object",
        {"kind": "pattern", "columns": "remarks", "regex": r"(.|\s)*"},
        {"kind": "sql", "columns": "remarks", "condition": r"{0} RLIKE '(.|\\s)*'"},
        {"kind": "pattern", "columns": "remarks", "regex": r"(.|\s)*+"},
    ]
    (tmp_path / "catalog.json").write_text(json.dumps(entries))
    status_df = rule_catalog_run(
        spark,
        input_dir,
        catalog=str(tmp_path / "catalog.json"),
        bases=["claim_payments"],
    )
    expected_errors = dict.fromkeys([-2, -3, -4, 5, 6], "ERROR")
    assert dict(status_df.select("rule_no", "status").collect()) == {
        1: "SUCCESS",
        7: "INFO",
        **expected_errors,
    }


def test_only_regexes_that_risk_stack_overflow_are_rejected():
    for safe_pattern in (
        r"[(|)]*",
        r"(ab)+",
        r"(a|b)?",
        r"(?:a|b){2,9}",
        r"\(a|b\)*",
        r"([0-9]{3}\p{L})*",
        r"(?i)(a+)*+",
    ):
        validate_regex_recursion(safe_pattern)
    for unsafe_pattern in (
        r"(?:a|b)+",
        r"(\w+ )*",
        r"((a|b)c){2,}",
        r"(ab?)*?",
        r"(a|b){1,5000}",
    ):
        with pytest.raises(ValueError, match="overflows"):
            validate_regex_recursion(unsafe_pattern)


def test_comparison_catalog_supports_any_columns_and_isolates_invalid_entries(
    spark, tmp_path, output_dir
):
    intake_rows = [
        ("A", "1"),
        ("A", "2"),
        ("A", "1"),
        (None, "1"),
        (None, None),
        ("B", "1"),
        ("C", "1"),
        ("X", "9"),
    ]
    master_rows = [
        ("A", "1"),
        ("B", "1"),
        ("B", "3"),
        ("B", "2"),
        ("C", "1"),
        ("C", None),
    ]
    input_dir = write_tables(
        tmp_path / "input",
        claim_intake=sheet(
            *({"cover": cover, "phone": phone} for cover, phone in intake_rows)
        ),
        network_history=[
            {"paid_year": 2024, "case_no": key, "amount": value}
            for key, value in master_rows
        ],
        rule_lists=lists(excused=["X", None]),
    )
    common_options = {"key": "cover", "value": "58", "except": "excused"}
    entries = [
        {"kind": "first_seen", **common_options},
        {"kind": "first_seen", **common_options, "all_rows": True},
        {
            "kind": "lookup",
            **common_options,
            "master": "network_history",
            "master_key": 1,
            "master_value": "amount",
        },
        {"kind": "lookup", **common_options, "master": "nowhere"},
        {"kind": "first_seen", "key": "cover"},
    ]
    (tmp_path / "catalog.json").write_text(json.dumps(entries))
    findings_df = comparison_catalog_run(
        spark,
        input_dir,
        output_dir,
        catalog=str(tmp_path / "catalog.json"),
        bases=["claim_intake"],
    )
    assert as_multiset(
        findings_df.select("rule_no", "row_no", "expected")
    ) == as_multiset(
        [
            (1, 3, "1"),
            (1, 6, "1"),
            *((2, row_no, "1") for row_no in range(2, 7)),
            (3, 3, "1"),
            (3, 7, "2"),
            (3, 8, None),
        ]
    )
    run = Run(spark, input_dir, output_dir)
    assert ("AG7,BG7", "B") in as_multiset(
        run.report.section("lookup").select("cells", "source.cover")
    )
    assert as_multiset(
        run.table("comparison_rejections").latest().select("rule_no")
    ) == as_multiset([(4,), (5,)])
