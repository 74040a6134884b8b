"""Tests for the tables and reports that jobs write to their output directory."""

import datetime as dt
from pathlib import Path

import pytest
from claimdesk.jobs.coinsurance.settlement import coinsurer_statement
from claimdesk.jobs.filing.sheets import (
    filing_clean_columns,
    filing_sheet_assertions,
    filing_split_processed,
)
from claimdesk.jobs.intake.reconcile import bank_claims_reconcile
from claimdesk.jobs.intake.register import claim_register_upsert
from claimdesk.jobs.intake.reserves import intake_reserve_pivots, intake_totals_gate
from claimdesk.jobs.intake.snapshot import intake_snapshot
from claimdesk.jobs.network.cumulative import (
    adopt_days,
    network_results_accumulate,
    read_version,
)
from claimdesk.jobs.network.daily import (
    VALIDATION_TABLE,
    VALIDATION_SCHEMA,
    network_daily_validation,
)
from claimdesk.jobs.network.history import network_history_append
from claimdesk.jobs.network.invoices import invoice_report_load
from claimdesk.jobs.objections.tables import objections_count_gate
from claimdesk.jobs.payments.base import payments_delimited_export, payments_typed_load
from claimdesk.jobs.payments.totals import payments_control_totals
from claimdesk.jobs.run import Run
from claimdesk.jobs.sequence.checkpoint import (
    payments_sequence_gaps,
    sequence_catch_up,
    sequence_gaps_by_count,
)
from claimdesk.layout import BASE_COLUMNS
from claimdesk.plans.archive import month_end_archive_roll
from tests.tables import as_multiset, read_all_files, lists, sheet, write_tables


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a factory that writes the given tables to a new input directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def saved(spark, empty_dir, output_dir):
    return Run(spark, empty_dir, output_dir)


def findings_by_rule(run):
    return as_multiset(run.report.overview().select("rule", "findings"))


def test_snapshot_keeps_base_columns_and_quarantines_invalid_dates(
    spark, sample_dir, inputs, output_dir, saved
):
    intake_snapshot(spark, sample_dir, output_dir)
    assert saved.table("intake_copy").latest().columns == [
        "row_no",
        "sheet",
        *BASE_COLUMNS,
        "source_row_no",
        "status",
    ]

    raw_dates = ["05/02/2024", "2024-03-01", "2024-02-30", None]
    input_dir = inputs(
        claim_intake=sheet(*({"assigned_date": raw_date} for raw_date in raw_dates))
    )
    intake_snapshot(
        spark, input_dir, output_dir, start="01/02/2024", cutoff="29/02/2024"
    )
    snapshot_df = (
        saved.table("intake_copy")
        .latest()
        .select("status", "source_row_no", "assigned_date")
    )
    assert as_multiset(snapshot_df) == as_multiset(
        [("kept", 2, "2024-02-05"), ("set_aside", 4, "2024-02-30")]
    )


def test_totals_gate_publishes_only_when_reserve_totals_match(
    spark, inputs, output_dir, saved
):
    def make_book(*reserves):
        rows = ({"reserve": reserve} for reserve in reserves)
        return sheet(
            *rows,
            book="intake_2024_11",
            line_name="VIDA",
            assigned_date="2024-03-01",
            assigned_month="MARZO",
        )

    open_month_row = {
        **make_book("7")[0],
        "row_no": 9,
        "assigned_date": "2024-12-01",
        "assigned_month": "DICIEMBRE",
    }
    matching_totals_dir = inputs(
        claim_intake=[*make_book("60", "40"), open_month_row],
        claim_archive=make_book("100"),
    )
    assert as_multiset(
        intake_totals_gate(spark, matching_totals_dir, output_dir)
    ) == as_multiset([("MARZO", 100, 100, 2, 1, True, False, True)])
    pivots_df = saved.table("intake_pivots").latest()
    assert pivots_df.columns == [
        "line_name",
        "is_total",
        "marzo",
        "diciembre",
        "report",
    ]
    assert as_multiset(
        pivots_df.filter("is_total").drop("line_name", "is_total")
    ) == as_multiset([(100, 7, "VALOR_RESERVA"), (2, 1, "TOTAL_REGISTROS")])
    assert findings_by_rule(saved) == as_multiset([("DiferenciaConteoReservas", 4)])

    published_files = read_all_files(saved.table("intake_pivots").path)
    intake_totals_gate(
        spark,
        inputs(claim_intake=make_book("99"), claim_archive=make_book("100")),
        output_dir,
    )
    assert read_all_files(saved.table("intake_pivots").path) == published_files
    assert as_multiset(
        saved.report.section("DiferenciaSumaReservas").select("line_name", "marzo")
    ) == as_multiset(
        [
            ("VIDA", "99"),
            ("TOTAL_ACTUAL", "99"),
            ("TOTAL_ANTERIOR", "100"),
            ("VALIDACION", "false"),
        ]
    )


def test_count_gate_publishes_full_pivot_without_findings(
    spark, inputs, output_dir, saved
):
    rows = sheet(
        {"movement_date": "2024-02-01"},
        {"movement_date": "2021-05-01"},
        line_name="VIDA",
        reserve="x",
    )
    input_dir = inputs(
        claim_objections=rows, claim_archive=[{**rows[0], "book": "objections_2024_09"}]
    )
    assert as_multiset(
        objections_count_gate(spark, input_dir, output_dir)
    ) == as_multiset([("FEBRERO", 1, 1, True, True)])
    assert as_multiset(
        saved.table("objections_pivot").latest().select("febrero", "mayo")
    ) == as_multiset([(1, 1), (1, 1)])
    assert saved.report.table.batches() == []


def test_reserve_pivots_exclude_start_date(spark, inputs):
    rows = (
        {"assigned_date": f"2024-01-0{day}", "reserve": f"{10**day}"}
        for day in (1, 2, 3)
    )
    input_dir = inputs(
        claim_intake=sheet(*rows, line_name="VIDA", assigned_month="ENERO")
    )
    pivots_df = intake_reserve_pivots(
        spark, input_dir, start="01/01/2024", cutoff="02/01/2024"
    )
    assert (
        pivots_df.filter("is_total AND report = 'VALOR_RESERVA'").first().enero == 100
    )


def test_control_totals_are_reported_only_on_mismatch(spark, inputs, output_dir, saved):
    for own_value, expected in (("7", []), ("6.99", [("TotalesControl", 1)])):
        rows = sheet({"amount": "10", "own_value": own_value, "coinsurer_value": "3"})
        payments_control_totals(spark, inputs(claim_payments=rows), output_dir)
        assert findings_by_rule(saved) == as_multiset(expected)


def test_reconciliation_writes_one_report_section_per_bank(
    spark, inputs, output_dir, saved
):
    rows = sheet(
        {"bank": "UNO"},
        {"bank": "DOS"},
        sheet="DEUDORES",
        claim_no="1",
        assigned_on=dt.date(2024, 1, 1),
    )
    bank_claims_reconcile(spark, inputs(bank_claims=rows), output_dir)
    assert findings_by_rule(saved) == as_multiset([("Cruce UNO", 1), ("Cruce DOS", 1)])


def test_typed_load_partitions_by_year_and_quarantines_invalid_rows(
    spark, inputs, output_dir, saved
):
    rows = sheet(
        {"amount": "5"},
        {"amount": "cinco"},
        claim_no="007",
        own_share="1",
        finance_date="01/02/2023",
    )
    payments_typed_load(spark, inputs(claim_payments=rows), output_dir)
    assert (
        Path(saved.table("payments_typed").newest().path) / "finance_year=2023"
    ).is_dir()
    assert saved.table("payments_typed").latest().first().claim_no == "007"
    quarantine_df = saved.table("payments_quarantine").latest()
    assert as_multiset(
        quarantine_df.select("source.amount", "problems")
    ) == as_multiset([("cinco", "amount")])


def test_export_applies_format_options(spark, inputs, output_dir, saved):
    input_dir = inputs(
        claim_payments=sheet({"holder": "PEÑA|CIA", "own_value": "1234.5"})
    )
    payments_delimited_export(spark, input_dir, output_dir)
    options = {"decimals": {"own_value": 1}, "decimal_mark": ".", "thousands_mark": " "}
    payments_delimited_export(
        spark, input_dir, output_dir, columns=["holder", "own_value"], **options
    )
    (export_path,) = Path(saved.table("payments_export").newest().path).glob("*.csv")
    assert (
        export_path.read_text(encoding="utf-8")
        == 'row_no|holder|own_value\n2|"PEÑA|CIA"|1 234.5\n'
    )


def test_invalid_coinsurance_splits_are_rejected_with_reason(
    spark, inputs, output_dir, saved
):
    invalid_splits = [
        (None, "35%"),
        ("A", None),
        ("A;B", "35%"),
        ("A; ", "35%;15%"),
        ("A;B", "35%;2"),
    ]
    rows = (
        {"coinsurer": names, "coinsurer_share": shares}
        for names, shares in invalid_splits
    )
    input_dir = inputs(
        claim_payments=sheet(
            *rows, issue_type="COASEGURO", amount="1", finance_date="2024-01-01"
        )
    )
    assert coinsurer_statement(spark, input_dir, output_dir).count() == 0
    assert [
        row.reason
        for row in saved.table("coinsurer_statement_rejected")
        .latest()
        .sort("row_no")
        .collect()
    ] == [
        "no company",
        "no share",
        "companies and shares differ in number",
        "empty company name",
        "unreadable share",
    ]


@pytest.fixture
def numbers_dir(inputs):
    """Payments 11-13 are issued in November and 14 in December; 11 and 13 are paid in November, 12 and 14 in December."""
    paid_dates = {
        11: "2024-11-05",
        13: "2024-11-06",
        12: "2024-12-01",
        14: "2024-12-02",
    }
    issue_months = {11: 11, 12: 11, 13: 11, 14: 12}
    return inputs(
        claim_payments=sheet(
            *(
                {"payment_no": payment_no, "finance_date": paid_date}
                for payment_no, paid_date in paid_dates.items()
            )
        ),
        payment_ledger=sheet(
            *(
                {"payment_no": payment_no, "issued_on": dt.date(2024, month, 1)}
                for payment_no, month in issue_months.items()
            )
        ),
        rule_lists=lists(seq_last=["10"], seq_pending=["4"]),
    )


def test_sequence_gaps_resume_from_checkpoint_and_advance_once_per_month(
    spark, numbers_dir, output_dir, saved
):
    def close_month(month):
        return as_multiset(
            payments_sequence_gaps(spark, numbers_dir, output_dir, month=month).drop(
                "series"
            )
        )

    expected_november = as_multiset(
        [("first", 11), ("last", 13), ("missing", 12), ("carried", 4)]
    )
    assert close_month("2024-11") == close_month("2024-11") == expected_november
    assert close_month("2024-12") == as_multiset(
        [("first", 14), ("last", 14), ("carried", 4)]
    )
    assert close_month("2024-11") == expected_november
    assert [batch.label for batch in saved.table("payment_checkpoint").batches()] == [
        "2024-11",
        "2024-12",
    ]
    with pytest.raises(ValueError, match="cannot go back"):
        close_month("2024-10")


def test_sequence_gaps_reject_skipped_month(spark, numbers_dir, output_dir):
    payments_sequence_gaps(spark, numbers_dir, output_dir, month="2024-11")
    with pytest.raises(ValueError, match="sequence_catch_up"):
        payments_sequence_gaps(spark, numbers_dir, output_dir, month="2025-01")


def test_number_missing_from_two_series_is_assigned_to_later_series(spark, inputs):
    payments = sheet(
        *({"payment_no": payment_no} for payment_no in (5, 6, 7, 1_000_005)),
        finance_date="2024-11-05",
    )
    input_dir = inputs(
        claim_payments=payments, rule_lists=lists(seq_last=["999998", "1000000"])
    )
    missing_df = (
        sequence_gaps_by_count(spark, input_dir).filter("kind = 'missing'").drop("kind")
    )
    assert as_multiset(missing_df) == as_multiset(
        [(0, 999_999), (0, 1_000_000), (1, 1_000_001)]
    )


def test_catch_up_resumes_after_last_completed_month(spark, numbers_dir, output_dir):
    payments_sequence_gaps(spark, numbers_dir, output_dir)
    november_files = read_all_files(output_dir)
    assert as_multiset(
        sequence_catch_up(spark, numbers_dir, output_dir, last_month="2024-12")
    ) == as_multiset([(0, "2024-11", 0, 1, 2, 13), (0, "2024-12", 1, 0, 1, 14)])
    assert november_files.items() <= read_all_files(output_dir).items()


def test_missing_numbers_are_reported_once_with_their_ledger_rows(
    spark, numbers_dir, output_dir, saved
):
    for _ in range(2):
        sequence_gaps_by_count(spark, numbers_dir, output_dir)
    assert as_multiset(
        saved.report.section("ConsecutivosFaltantes").select("payment_no", "row_no")
    ) == as_multiset([(12, 3)])


def test_invoice_load_reports_files_missing_required_headers(
    spark, awkward_dir, output_dir, saved
):
    invoice_report_load(spark, awkward_dir, output_dir)
    missing_headers = dict(saved.table("invoice_files_incomplete").latest().collect())
    assert set(missing_headers) == {"doubled", "headless"}
    assert missing_headers["doubled"] == [
        "prefijo factura",
        "valor aprobado",
        "Valor Liquidado",
    ]


def test_history_append_is_idempotent_and_preserves_other_years(
    spark, inputs, output_dir
):
    def append_batch(case_no):
        input_dir = inputs(
            network_history=[{"paid_year": 2024, "case_no": "old"}],
            network_proposals=sheet({"case_no": case_no}, file_name="P"),
        )
        return as_multiset(
            network_history_append(spark, input_dir, output_dir).select(
                "paid_year", "case_no"
            )
        )

    assert (
        append_batch("a")
        == append_batch("a")
        == as_multiset([(2024, "old"), (2025, "a")])
    )
    files_before = read_all_files(output_dir)
    assert append_batch("b") == as_multiset([(2024, "old"), (2025, "a"), (2025, "b")])
    assert files_before.items() <= read_all_files(output_dir).items()


def test_published_versions_are_immutable(spark, inputs, output_dir, saved):
    def accumulate_files(*file_names):
        proposals = sheet(
            *({"file_name": name} for name in file_names), case_no="1", amount="10"
        )
        input_dir = inputs(
            network_history=[{"paid_year": 2024, "amount": "1"}],
            network_proposals=proposals,
        )
        versions = network_results_accumulate(spark, input_dir, output_dir).collect()
        return sorted((row.version_date.day, row.total_amount) for row in versions)

    assert accumulate_files("A (02-01-2025)") == [(2, 11)]
    assert accumulate_files(
        "A (02-01-2025)", "late (02-01-2025)", "B (03-01-2025)", "undated"
    ) == [(2, 11), (3, 21)]
    first_version_df = read_version(
        saved.table("network_cumulative"), dt.date(2025, 1, 2)
    )
    assert as_multiset(first_version_df.select("file_name")) == as_multiset(
        [(None,), ("A (02-01-2025)",)]
    )
    quarantine_df = saved.table("network_cumulative_set_aside").latest()
    assert as_multiset(quarantine_df.select("file_name")) == as_multiset(
        [("late (02-01-2025)",), ("undated",)]
    )


def test_each_proposal_is_published_or_quarantined_exactly_once_across_runs(
    spark, inputs, output_dir, saved
):
    file_names = [
        "A (02-01-2025)",
        "undated",
        "A (02-01-2025)",
        "B (03-01-2025)",
        "C (04-01-2025)",
    ]
    proposals = sheet(*({"file_name": name} for name in file_names), case_no="1")
    for batch in (proposals[:2], proposals[:4], proposals[:4], proposals[4:]):
        network_results_accumulate(spark, inputs(network_proposals=batch), output_dir)
    assert as_multiset(
        saved.table("network_cumulative").read().select("row_no")
    ) == as_multiset([(2,), (5,), (6,)])
    assert as_multiset(
        saved.table("network_cumulative_set_aside").read().select("row_no")
    ) == as_multiset([(3,), (4,)])


def test_incremental_daily_validation_matches_full_run(
    spark, inputs, output_dir, saved, monkeypatch
):
    file_names = [
        "A (02-01-2025)",
        "B (02-01-2025)",
        "undated",
        "C (03-01-2025)",
        "D (05-01-2025)",
    ]
    proposals = sheet(
        *({"file_name": name} for name in file_names), case_no="2024001", amount="10"
    )
    history = [{"paid_year": 2024, "case_no": "2024001 -", "pay_key": "2024001 - 7"}]

    def run_validation(batch, target_dir):
        validated_df = network_daily_validation(
            spark, inputs(network_proposals=batch, network_history=history), target_dir
        )
        return as_multiset(
            validated_df.selectExpr(
                "day(version_date)", "row_no", "case_count", "key_count"
            )
        )

    def fail_before_history_write(table, df):
        assert "history" not in table.path
        adopt_days(table, df)

    with monkeypatch.context() as patch, pytest.raises(AssertionError):
        patch.setattr(
            "claimdesk.jobs.network.daily.adopt_days", fail_before_history_write
        )
        run_validation(proposals[:3], output_dir)
    first_day_files = read_all_files(saved.table(VALIDATION_TABLE).path)
    expected = as_multiset([(2, 2, 3, 2), (2, 3, 3, 2), (3, 5, 4, 3), (5, 6, 5, 4)])
    assert (
        run_validation(proposals, None)
        == run_validation(proposals, output_dir)
        == run_validation(proposals, output_dir)
        == expected
    )
    assert (
        first_day_files
        and first_day_files.items()
        <= read_all_files(saved.table(VALIDATION_TABLE).path).items()
    )
    assert (
        read_version(
            saved.table(VALIDATION_TABLE), dt.date(2025, 1, 3), VALIDATION_SCHEMA
        ).count()
        == 3
    )
    assert saved.table("network_daily_history").read().count() == 5
    assert as_multiset(
        saved.table(f"{VALIDATION_TABLE}_set_aside").read().select("file_name")
    ) == as_multiset([("undated",)])


def test_archive_roll_validates_each_month_against_previous_book(
    spark, inputs, output_dir, saved
):
    def roll_archive(reserve, *cutoffs):
        january_row = {
            "assigned_date": "2025-01-10",
            "assigned_month": "ENERO",
            "reserve": reserve,
        }
        february_row = {
            "assigned_date": "10/02/2025",
            "assigned_month": "FEBRERO",
            "reserve": "5",
        }
        input_dir = inputs(
            claim_intake=sheet(january_row, february_row, line_name="VIDA")
        )
        summary_df = month_end_archive_roll(
            spark,
            input_dir,
            output_dir,
            desks=["intake"],
            start="01/01/2025",
            cutoffs=cutoffs,
        )
        return sorted(row[2:] for row in summary_df.collect())

    expected_first_run = [
        ("intake_2025_01", None, 1, 1, 0, True, 1),
        ("intake_2025_02", "intake_2025_01", 2, 2, 0, True, 2),
    ]
    assert roll_archive("100", "31/01/2025", "28/02/2025") == expected_first_run
    archived_files = read_all_files(output_dir)
    assert roll_archive("999", "28/02/2025", "31/03/2025") == [
        expected_first_run[1],
        ("intake_2025_03", "intake_2025_02", 2, 2, 1, False, 2),
    ]
    assert archived_files.items() <= read_all_files(output_dir).items()
    assert findings_by_rule(saved) == as_multiset([("DiferenciaSumaReservas", 4)])
    assert set(saved.table("claim_archive").latest().columns) == {
        "row_no",
        "book",
        *BASE_COLUMNS,
    }


def test_register_upsert_is_idempotent(spark, inputs, output_dir, saved):
    def upsert_batch(*rows):
        archive = sheet(
            {"claim_no": "1", "reserve": "5"},
            case_no="c",
            cover="v",
            book="intake_2024_11",
        )
        input_dir = inputs(
            claim_archive=archive, claim_intake=sheet(*rows, case_no="c", cover="v")
        )
        return as_multiset(
            claim_register_upsert(spark, input_dir, output_dir).select(
                "claim_no", "reserve", "outcome"
            )
        )

    december_rows = [{"claim_no": "1", "reserve": "6"}, {"claim_no": None}]
    assert (
        upsert_batch(*december_rows)
        == upsert_batch(*december_rows)
        == as_multiset([("1", "6", "updated")])
    )
    assert upsert_batch({"claim_no": "2"}) == as_multiset(
        [("1", "6", "kept"), ("2", None, "inserted")]
    )
    assert as_multiset(
        saved.table("claim_register_quarantine").read().select("row_no")
    ) == as_multiset([(3,)])


def test_filing_jobs_write_full_rows(spark, inputs, output_dir, saved):
    row = {
        "file_name": "F",
        "line_no": 1,
        "role_code": "9",
        "tax_id": "1-2",
        "phone": "5-5",
        "status": "Procesado",
    }
    input_dir = inputs(filing_rows=[row, {**row, "line_no": 2, "status": None}])

    filing_clean_columns(spark, input_dir, output_dir, digit_columns=["phone"])
    assert as_multiset(
        saved.table("filing_cleaned").latest().select("tax_id", "phone", "status")
    ) == as_multiset([("1-2", "55", "Procesado"), ("1-2", "55", None)])
    filing_sheet_assertions(spark, input_dir, output_dir)
    messages = saved.table("filing_assertions").latest().first()[-3:]
    assert [message.split(":")[0] for message in messages] == ["OK", "ERROR", "ERROR"]

    with pytest.raises(LookupError):
        filing_split_processed(spark, input_dir, output_dir, status_column="estado")
    assert saved.table("filing_backup").batches() == []
    for _ in range(2):
        filing_split_processed(spark, input_dir, output_dir)
    combined_rows = as_multiset(saved.table("filing_processed").read()) + as_multiset(
        saved.table("filing_working").latest()
    )
    assert (
        combined_rows == as_multiset(saved.table("filing_backup").read())
        and len(combined_rows) == 2
    )
