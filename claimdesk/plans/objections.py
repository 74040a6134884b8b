"""Month-end close pipeline for the objections desk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdesk.functions.dates import Period
from claimdesk.jobs.coinsurance.checks import check_coinsurance_terms, build_value_rules
from claimdesk.jobs.objections.checks import (
    cell_rules,
    conditional_rules,
    prescription_rule,
    shared_rules,
)
from claimdesk.jobs.objections.tables import (
    CUTOFF,
    START,
    gate_count_pivot,
    save_objections_copy,
)
from claimdesk.jobs.payments.checks import bank_findings
from claimdesk.jobs.payments.totals import select_payment_amounts, prove_control_totals
from claimdesk.jobs.run import Run
from claimdesk.operators.rules import check
from claimdesk.plans.steps import StepTracker


def objections_month_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = CUTOFF,
    with_shared_rules: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the objections month-end close: working copy, desk checks, shared payment checks and the count pivot.

    ``with_shared_rules`` adds a step that applies the payments desk's format, list and date rules.
    Returns the number of rows saved by each step.
    """
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir, f"objections-{run_id or period.label}")
    sheet, archive, policy_master, lists = run.read_pinned(
        "claim_objections", "claim_archive", "policy_master", "rule_lists"
    )
    objections = save_objections_copy(run, sheet, period)
    steps = StepTracker(run)
    steps.do(
        steps.checking(
            objections,
            lists,
            objections_cell_checks=cell_rules(),
            objections_conditional_checks=conditional_rules(),
            objections_prescription_check=[prescription_rule()],
            coinsurance_value_checks=build_value_rules(),
        ),
        steps.comparing(
            objections,
            coinsurance_terms_check=lambda: check_coinsurance_terms(
                objections, policy_master, lists
            ),
            payments_bank_check=lambda: bank_findings(objections, lists),
        ),
        steps.saving(
            "objections_count_gate",
            lambda: gate_count_pivot(run, objections, archive, period),
        ),
        steps.saving(
            "payments_control_totals",
            lambda: prove_control_totals(
                run, "objections_control_totals", select_payment_amounts(objections)
            ),
        ),
        steps.saving("objections_snapshot", lambda: objections),
    )
    if with_shared_rules:
        steps.do(
            steps.reporting(
                "objections_shared_checks",
                lambda: check(objections, shared_rules(), lists),
            )
        )
    return steps.summary()
