"""Tests that the CLI exposes every job and passes it correctly typed arguments."""

import pytest

from claimdesk.cli import build_parser, main
from claimdesk.jobs.run import Run
from claimdesk.registry import all_jobs
from tests.tables import as_multiset, sheet, write_tables


def test_help_describes_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in all_jobs().items())


def test_unsaved_result_is_written_under_job_name(spark, tmp_path, output_dir, capsys):
    payments = (
        {"finance_date": day} for day in ("2024-01-01", "2024-01-03", "2024-01-09")
    )
    input_dir = write_tables(
        tmp_path / "input",
        claim_payments=sheet(*payments, insured_doc="7", cover="A", amount="5"),
    )
    main(["repeated_payments_within_days", input_dir, output_dir, "--days", "5"])
    saved_df = (
        Run(spark, input_dir, output_dir)
        .table("repeated_payments_within_days")
        .latest()
    )
    assert as_multiset(saved_df) == as_multiset([(3, 2, 2, 1, False)])
    assert "days_since" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options, message",
    [
        (["--cutoff", "2024-11-29"], "cutoff must be given as dd/MM/yyyy"),
        ([], "required: --cutoff"),
    ],
)
def test_invalid_or_missing_period_exits_with_error(
    spark, empty_dir, output_dir, capsys, options, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "payments_month_close",
                empty_dir,
                output_dir,
                "--start",
                "01/01/2024",
                *options,
            ]
        )
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err
