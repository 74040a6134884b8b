"""Tests for query plan properties that affect performance on large tables."""

import re

import pytest

from claimdesk.functions.dates import Period
from claimdesk.jobs.audit.lifecycle import (
    claim_lifecycle_reconcile,
    exception_usage_audit,
    findings_carryover,
)
from claimdesk.jobs.intake.duplicates import intake_duplicate_registers
from claimdesk.jobs.intake.reconcile import intake_snapshot_diff, snapshot_cell_changes
from claimdesk.jobs.intake.snapshot import intake_copy
from claimdesk.jobs.network.history import history_value_frequency
from claimdesk.jobs.payments.repeats import (
    policy_first_seen_conflicts,
    find_duplicate_payments,
)
from claimdesk.jobs.run import Run
from claimdesk.jobs.sequence.numbers import get_payment_activity
from claimdesk.operators.numbering import with_position
from claimdesk.operators.rules import check
from claimdesk.sources.tables import read_table, read_tables
from tests.plans import collect_shuffle_stats
from tests.tables import as_multiset


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        claim_lifecycle_reconcile,
        exception_usage_audit,
        findings_carryover,
        history_value_frequency,
        snapshot_cell_changes,
    ],
)
def test_reconciliations_use_one_shuffle_and_no_join(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert parse_plan_operators(plan).count("Exchange") == 1
    assert "partial_" in plan and "Join" not in plan


def test_unmaterialized_snapshot_prunes_unused_columns(spark, sample_dir, plan_of):
    snapshot_df = intake_copy(
        read_table(spark, sample_dir, "claim_intake"), Period.of_months("2024-11")
    )
    plan = plan_of(snapshot_df.filter("status = 'kept'").select("row_no", "reserve"))
    assert (
        "ReadSchema: struct<row_no:bigint,sheet:string,assigned_date:string,reserve:string>"
        in plan
    )


def test_row_numbering_avoids_single_partition_shuffle(spark, sample_dir, plan_of):
    assert "SinglePartition" not in plan_of(
        with_position(read_table(spark, sample_dir, "claim_payments"), ["sheet"])
    )


def test_payment_activity_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    payments_df, ledger_df = read_tables(
        spark, sample_dir, "claim_payments", "payment_ledger"
    )
    plan = plan_of(
        get_payment_activity(payments_df, ledger_df, Period.of_months("2024-11"))
    )
    assert (
        "GreaterThanOrEqual(issued_on,2024-11-01), LessThanOrEqual(issued_on,2024-11-30)"
        in plan
    )
    assert (
        "ReadSchema: struct<row_no:bigint,finance_date:string,payment_no:bigint>"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [intake_duplicate_registers, intake_snapshot_diff, policy_first_seen_conflicts],
)
def test_only_flagged_rows_are_shuffled_with_all_columns(
    large_spark, sample_dir, monkeypatch, job
):
    appended_dfs = []
    monkeypatch.setattr(
        Run,
        "append",
        lambda run, step, findings: appended_dfs.append(findings) or findings,
    )
    finding_count = job(large_spark, sample_dir).count()
    assert (
        0
        < sum(
            row_count
            for column_count, row_count in collect_shuffle_stats(appended_dfs[0])
            if column_count > 100
        )
        <= finding_count
    )


def test_duplicate_payments_are_independent_of_block_size(spark, awkward_dir, plan_of):
    payments_df = read_table(spark, awkward_dir, "claim_payments")
    assert as_multiset(
        find_duplicate_payments(payments_df, 30, block_bits=2)
    ) == as_multiset(find_duplicate_payments(payments_df, 30))
    assert "HashJoin" not in plan_of(find_duplicate_payments(payments_df, 30))
