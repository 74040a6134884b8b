"""Tests that a restarted run produces the same output as an uninterrupted run."""

import datetime as dt
import itertools
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimdesk.files import FileSystem
from claimdesk.jobs.run import Run
from claimdesk.plans.intake import intake_month_close
from claimdesk.plans.network import network_proposal_run
from claimdesk.plans.objections import objections_month_close
from claimdesk.plans.payments import payments_month_close
from claimdesk.sources.tables import InputError
from tests.tables import add_file, as_multiset, read_all_files, sheet, write_tables


class SimulatedCrash(Exception):
    pass


def saved_rows(output_dir):
    """Return the rows of all committed batches, grouped by table and partition."""
    rows_by_partition = {}
    for marker in Path(output_dir).glob("*/batch=*/_SUCCESS"):
        for path in marker.parent.rglob("*.parquet"):
            partition = re.sub(
                "/batch=[^/]*", "", str(path.parent.relative_to(output_dir))
            )
            rows_by_partition.setdefault(partition, []).extend(
                map(repr, pq.ParquetFile(path).read().to_pylist())
            )
    return {partition: sorted(rows) for partition, rows in rows_by_partition.items()}


def crash_after_markers(monkeypatch, max_markers):
    """Allow `max_markers` completion marker writes, then raise SimulatedCrash on every further attempt."""
    original_touch = FileSystem.touch
    attempts = itertools.count()

    def touch_or_crash(fs, path):
        if next(attempts) >= max_markers:
            raise SimulatedCrash
        original_touch(fs, path)

    monkeypatch.setattr(FileSystem, "touch", touch_or_crash)


@pytest.mark.parametrize(
    "plan, markers",
    [
        (intake_month_close, 6),
        (payments_month_close, 9),
        (objections_month_close, 0),
        (network_proposal_run, 15),
    ],
)
def test_restart_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, monkeypatch, plan, markers
):
    baseline_dir = str(tmp_path / "unbroken")
    restart_dir = str(tmp_path / "restarted")
    expected = as_multiset(plan(spark, awkward_dir, baseline_dir))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_markers(patch, markers)
        plan(spark, awkward_dir, restart_dir)

    assert as_multiset(plan(spark, awkward_dir, restart_dir)) == expected
    assert saved_rows(restart_dir) == saved_rows(baseline_dir)
    files_before_rerun = read_all_files(restart_dir)
    assert as_multiset(plan(spark, awkward_dir, restart_dir)) == expected
    assert read_all_files(restart_dir) == files_before_rerun


def test_month_close_findings_include_source_row_from_snapshot(
    spark, awkward_dir, output_dir
):
    objections_month_close(spark, awkward_dir, output_dir)
    run = Run(spark, awkward_dir, output_dir)
    snapshot_df = (
        run.table("objections_copy").latest().filter("status = 'kept'").drop("status")
    )
    source_rows = {row.row_no: row for row in snapshot_df.collect()}
    for rule in ("ValidacionBancos", "ValidacionPorcentajePropio", "DatoTipoNumero"):
        findings = run.report.section(rule).collect()
        assert findings and all(
            finding.source == source_rows[finding.row_no] for finding in findings
        )


def test_duplicate_check_matches_earlier_batches_but_ignores_reruns(
    spark, tmp_path, output_dir
):
    def count_duplicates(file_name, run_id=None):
        proposals = sheet({"case_no": "2024001", "amount": "5"}, file_name=file_name)
        input_dir = write_tables(
            tmp_path / f"{file_name}-{run_id}", network_proposals=proposals
        )
        row_counts = dict(
            network_proposal_run(spark, input_dir, output_dir, run_id=run_id).collect()
        )
        return row_counts["network_duplicate_payments"]

    assert count_duplicates("first") == count_duplicates("first", run_id="again") == 0
    assert count_duplicates("second") == 2
    assert (
        Run(spark, str(tmp_path), output_dir).table("network_history").read().count()
        == 2
    )


def test_custom_period_close_needs_no_bank_cutoff_and_detects_changed_inputs(
    spark, tmp_path, output_dir
):
    bank_rows = (
        {"claim_no": str(month), "assigned_on": dt.date(2025, month, 9)}
        for month in (1, 2)
    )
    input_dir = write_tables(
        tmp_path / "input", bank_claims=sheet(*bank_rows, bank="UNO", sheet="DEUDORES")
    )

    def close_month(**options):
        summary_df = intake_month_close(
            spark,
            input_dir,
            output_dir,
            start="01/01/2025",
            cutoff="31/01/2025",
            **options,
        )
        return dict(summary_df.collect())["bank_claims_reconcile"]

    assert close_month() == 1
    add_file(
        input_dir,
        "claim_intake",
        sheet({"claim_no": "1", "assigned_date": "2025-01-09"}),
    )
    with pytest.raises(InputError, match="new run id"):
        close_month()
    assert close_month(run_id="corrected") == 0


def test_nothing_is_written_when_a_parameter_table_or_column_is_missing(
    spark, empty_dir, tmp_path, output_dir
):
    with pytest.raises(ValueError, match="cutoff"):
        payments_month_close(spark, empty_dir, output_dir, cutoff=None)
    with pytest.raises(ValueError, match="year"):
        network_proposal_run(spark, empty_dir, output_dir, year=None)

    input_dir = tmp_path / "input"
    for table_name in ("claim_payments", "payment_ledger", "rule_lists"):
        add_file(input_dir, table_name, [])
    with pytest.raises(InputError, match="policy_master is missing"):
        payments_month_close(spark, str(input_dir), output_dir)

    policy_master = pq.read_table(Path(empty_dir) / "policy_master.parquet")
    pq.write_table(
        policy_master.drop_columns("own_share"), input_dir / "policy_master.parquet"
    )
    with pytest.raises(InputError, match="lacks the columns own_share"):
        payments_month_close(spark, str(input_dir), output_dir)
    assert not Path(output_dir).exists()
