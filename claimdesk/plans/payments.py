"""Month-end close pipeline for the payments desk."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimdesk.functions.dates import Period
from claimdesk.jobs.coinsurance.checks import check_coinsurance_terms, build_value_rules
from claimdesk.jobs.payments.base import CUTOFF, START, save_payment_base
from claimdesk.jobs.payments.checks import bank_findings, payment_rules
from claimdesk.jobs.payments.totals import (
    select_payment_amounts,
    prove_control_totals,
    save_month_pivots,
    save_share_totals,
    sum_by_line_and_month,
)
from claimdesk.jobs.run import Run
from claimdesk.jobs.sequence.checkpoint import advance_payment_checkpoint
from claimdesk.plans.steps import StepTracker


def payments_month_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    start: str = START,
    cutoff: str = CUTOFF,
    run_id: str | None = None,
) -> DataFrame:
    """Run the payments month-end close: base table, checks, control totals, cutoff-month sequence gaps and summaries.

    Returns the number of rows saved by each step.
    """
    period = Period.parse(start, cutoff)
    run = Run(spark, input_dir, output_dir, f"payments-{run_id or period.label}")
    sheets, ledger, policy_master, lists = run.read_pinned(
        "claim_payments", "payment_ledger", "policy_master", "rule_lists"
    )
    payments = save_payment_base(run, sheets, period)
    month = period.months[-1]
    steps = StepTracker(run)
    steps.do(
        steps.checking(
            payments,
            lists,
            **payment_rules(),
            coinsurance_value_checks=build_value_rules(),
        ),
        steps.comparing(
            payments,
            coinsurance_terms_check=lambda: check_coinsurance_terms(
                payments, policy_master, lists
            ),
            payments_bank_check=lambda: bank_findings(payments, lists),
        ),
        steps.saving(
            "payments_sequence_gaps",
            lambda: advance_payment_checkpoint(run, payments, ledger, lists, month),
        ),
        steps.sharing(
            sum_by_line_and_month(select_payment_amounts(payments)),
            payments_month_pivots=partial(save_month_pivots, run),
            payments_control_totals=partial(
                prove_control_totals, run, "payment_control_totals"
            ),
            payments_share_totals=partial(save_share_totals, run),
        ),
        steps.saving("payments_consolidate", lambda: payments),
    )
    return steps.summary()
