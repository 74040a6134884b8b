"""Validates the co-insurance shares and amounts of each payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from claimdesk.functions.numbers import combined_share, money, ratio, round_to_cents
from claimdesk.functions.text import is_true
from claimdesk.jobs.run import Run
from claimdesk.operators import conditions as cell
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.findings import as_findings, defer_source_lookup, with_source
from claimdesk.operators.joins import skew_safe_left_join, expand_copies
from claimdesk.operators.rules import Rule, check, if_then_else, listed


def build_value_rules() -> list[Rule]:
    def build_amount_rule(
        name: str, booked_column: str, computed: Column, condition: Column
    ) -> Rule:
        details = {
            "computed": computed.cast("decimal(28,6)"),
            "booked": money(booked_column),
        }
        return Rule(
            name,
            [booked_column],
            if_then_else(condition, computed == money(booked_column)),
            details,
        )

    own_amount = round_to_cents(money("amount") * ratio("own_share"))
    coinsurer_amount = money("amount") * combined_share("coinsurer_share")
    total_amount = coalesce(own_amount, lit(0)) + coalesce(coinsurer_amount, lit(0))
    always = lit(True)
    is_coinsured = col("issue_type") == "COASEGURO"
    return [
        build_amount_rule("ValidacionPropioCalculado", "own_value", own_amount, always),
        build_amount_rule(
            "ValidacionCoaseguroCalculado",
            "coinsurer_value",
            round_to_cents(coinsurer_amount),
            is_coinsured,
        ),
        build_amount_rule(
            "ValorCienPorcientoCalculado", "amount", total_amount, always
        ),
    ]


def check_coinsurance_terms(
    payments: DataFrame, master: DataFrame, rule_lists: DataFrame
) -> DataFrame:
    """Finds payments with an unknown co-insurer, a co-insurer despite a 100% own share, or a share mismatch."""
    coinsurer_rule = Rule(
        "ValidacionCoaseguro",
        ["coinsurer"],
        if_then_else(
            ratio("own_share") == 1,
            cell.empty("coinsurer"),
            listed("coinsurer", "coinsurers"),
        ),
        {"own_ratio": ratio("own_share")},
    )
    agreed_shares = master.select("policy_no", ratio("own_share").alias("listed_ratio"))
    payment_shares = with_source(
        payments, "policy_no", ratio("own_share").alias("own_ratio")
    )
    joined = skew_safe_left_join(
        payment_shares, agreed_shares, "policy_no", null_safe=True
    )
    mismatches = expand_copies(
        joined.filter(~is_true(col("own_ratio") == col("listed_ratio")))
    )
    return union_by_name(
        check(payments, [coinsurer_rule], rule_lists),
        as_findings(mismatches, "ValidacionPorcentajePropio", "own_share"),
    )


def coinsurance_terms_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reports payments whose co-insurer is not allowed or whose own share does not match the policy master."""
    run = Run(spark, input_dir, output_dir)
    payments, master, rule_lists = run.read_all(
        "claim_payments", "policy_master", "rule_lists"
    )
    saved = run.append(
        "coinsurance_terms_check",
        defer_source_lookup(
            check_coinsurance_terms(payments, master, rule_lists), payments
        ),
    )
    return saved.select(
        "rule", "row_no", col("cells").alias("cell"), "own_ratio", "listed_ratio"
    )


def coinsurance_value_checks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recomputes both parties' amounts from their shares and reports mismatches with the booked amounts."""
    findings = Run(spark, input_dir, output_dir).check(
        "coinsurance_value_checks", "claim_payments", build_value_rules()
    )
    return findings.select("rule", "row_no", "computed", "booked")
