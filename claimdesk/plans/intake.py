"""Month-end close pipeline for the intake desk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdesk.functions.dates import Period
from claimdesk.jobs.intake.checks import (
    cell_rules,
    credit_number_rules,
    cross_field_rules,
    holder_name_findings,
)
from claimdesk.jobs.intake.duplicates import (
    check_conflicting_claims,
    check_duplicates,
    check_prior_year_duplicates,
)
from claimdesk.jobs.intake.reconcile import (
    BANK_CUTOFF,
    reconcile_bank_claims,
    reconcile_snapshots,
)
from claimdesk.jobs.intake.reserves import gate_reserve_pivots
from claimdesk.jobs.intake.snapshot import CUTOFF, START, save_intake_copy
from claimdesk.jobs.run import Run
from claimdesk.plans.steps import StepTracker


def intake_month_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str | None = None,
    cutoff: str | None = None,
    bank_cutoff: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the intake month-end close: working copy, all checks and reconciliations, and the gated pivots.

    Bank claims are reconciled up to the cutoff, or up to ``bank_cutoff`` if the bank data lags behind.
    The period defaults to 2024, for which the bank data ends in June. Returns the number of rows
    saved by each step.
    """
    if start is None and cutoff is None:
        start = START
        cutoff = CUTOFF
        bank_cutoff = bank_cutoff or BANK_CUTOFF
    period = Period.parse(start, cutoff)
    bank_period = Period.parse(start, bank_cutoff or cutoff)
    run = Run(spark, input_dir, output_dir, f"intake-{run_id or period.label}")
    sheets, archive, bank_claims, policy_master, lists = run.read_pinned(
        "claim_intake", "claim_archive", "bank_claims", "policy_master", "rule_lists"
    )
    intake = save_intake_copy(run, sheets, period)
    year = period.cutoff.year
    steps = StepTracker(run)
    steps.do(
        steps.checking(
            intake,
            lists,
            intake_cell_checks=cell_rules(),
            intake_cross_field_checks=cross_field_rules(),
            intake_credit_number_check=credit_number_rules(),
        ),
        steps.comparing(
            intake,
            intake_duplicate_registers=lambda: check_duplicates(intake, lists),
            intake_prior_year_repeats=lambda: check_prior_year_duplicates(
                intake, archive, lists, year
            ),
            intake_holder_name_check=lambda: holder_name_findings(
                intake, policy_master, lists
            ),
            intake_conflicting_claim_rows=lambda: check_conflicting_claims(
                intake, lists
            ),
        ),
        steps.saving(
            "intake_totals_gate",
            lambda: gate_reserve_pivots(run, intake, archive, period),
        ),
        steps.reporting(
            "intake_snapshot_diff", lambda: reconcile_snapshots(intake, archive, period)
        ),
        steps.reporting(
            "bank_claims_reconcile",
            lambda: reconcile_bank_claims(bank_claims, intake, bank_period),
        ),
        steps.saving("intake_snapshot", lambda: intake),
    )
    return steps.summary()
