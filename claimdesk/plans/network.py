"""Pipeline that processes one batch of proposals for the provider-network desk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimdesk.jobs.network.bills import YEAR, validate_year
from claimdesk.jobs.network.checks import (
    cell_rules,
    invoice_reference_findings,
    key_rules,
    policy_findings,
)
from claimdesk.jobs.network.cumulative import publish_versions
from claimdesk.jobs.network.history import (
    append_to_history,
    compute_batch_label,
    read_history_before,
)
from claimdesk.jobs.network.invoices import get_earliest_case_years, save_invoices
from claimdesk.jobs.network.values import (
    check_duplicate_payments,
    reconcile_values,
    check_bill_values,
)
from claimdesk.jobs.run import Run
from claimdesk.plans.steps import StepTracker
from claimdesk.sources.tables import read_table


def network_proposal_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    run_id: str | None = None,
) -> DataFrame:
    """Validate a batch of proposals against audit, policy and history data, then append it to the history tables.

    The checks read the history as it was before this batch, even after a restart, so a bill is never
    flagged as a duplicate of itself. Returns the number of rows saved by each step.
    """
    year = validate_year(year)
    batch_label = compute_batch_label(read_table(spark, input_dir, "network_proposals"))
    run = Run(spark, input_dir, output_dir, f"network-{year}-{run_id or batch_label}")
    proposals, invoice_exports, initial_history, policy_master, lists = run.read_pinned(
        "network_proposals",
        "invoice_report",
        "network_history",
        "policy_master",
        "rule_lists",
    )
    history = read_history_before(run, initial_history, batch_label)
    invoices = save_invoices(run, invoice_exports)
    steps = StepTracker(run)
    steps.do(
        steps.checking(
            proposals,
            lists,
            network_cell_checks=cell_rules(),
            network_key_checks=key_rules(),
        ),
        steps.comparing(
            proposals,
            network_duplicate_payments=lambda: check_duplicate_payments(
                proposals, invoices, history, lists, year
            ),
            network_policy_checks=lambda: policy_findings(proposals, policy_master),
            network_value_findings=lambda: check_bill_values(
                proposals, invoices, lists
            ),
            network_invoice_reference_check=lambda: invoice_reference_findings(
                proposals, invoices, lists
            ),
        ),
        steps.saving(
            "network_value_reconcile",
            lambda: run.save(
                "network_validation",
                reconcile_values(proposals, invoices, history, year),
            ),
        ),
        steps.saving(
            "network_earliest_case_year",
            lambda: run.save("network_case_years", get_earliest_case_years(proposals)),
        ),
        steps.saving("invoice_report_load", lambda: invoices),
    )
    steps.do(
        steps.saving(
            "network_history_append",
            lambda: append_to_history(
                run, initial_history, proposals, year, batch_label
            ),
        ),
        steps.saving(
            "network_results_accumulate",
            lambda: publish_versions(run, initial_history, proposals),
        ),
    )
    return steps.summary()
