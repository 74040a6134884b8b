"""Tests for sketch error bounds and model accuracy on held-out claims."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import pytest

from claimdesk.jobs.models.expected_reserve import expected_reserve_model
from claimdesk.jobs.models.objection_risk import objection_risk_model
from claimdesk.jobs.network.history import approx_history_screen
from claimdesk.jobs.payments.statistics import (
    approx_amount_quantiles,
    approx_distinct_by_line,
)
from claimdesk.jobs.run import Run
from tests.brute_force import pesos, parse_date_or_none
from tests.tables import add_file, as_multiset, read_rows, sheet, write_tables

SPLIT_DATE = dt.date(2024, 8, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_on_or_after_split(row):
    return (parse_date_or_none(row["assigned_date"]) or dt.date.min) >= SPLIT_DATE


def test_distinct_counts_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for row in read_rows(folder, "claim_payments"):
        if row["line_name"] is not None and (
            day := parse_date_or_none(row["finance_date"])
        ):
            groups[row["line_name"], day.isoformat()[:7]].append(row)
            groups[row["line_name"], "ALL"].append(row)
    estimates = approx_distinct_by_line(spark, folder).collect()
    assert as_multiset(row[:3] for row in estimates) == as_multiset(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for row in estimates:
        for estimate, column in (
            (row.claims, "claim_no"),
            (row.persons, "insured_doc"),
        ):
            exact = len({payment[column] for payment in groups[row[:2]]} - {None})
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    amounts = defaultdict(list)
    for row in read_rows(folder, "claim_payments"):
        if row["cover"] is not None and pesos(row["amount"]) is not None:
            amounts[row["cover"]].append(pesos(row["amount"]))
    estimates = approx_amount_quantiles(spark, folder).collect()
    assert as_multiset(row[:2] for row in estimates) == as_multiset(
        (cover, len(values)) for cover, values in amounts.items()
    )
    for cover, count, *quantiles in estimates:
        for probability, quantile in zip((0.01, 0.5, 0.99), quantiles):
            assert quantile in amounts[cover]
            assert (
                sum(amount < quantile for amount in amounts[cover])
                <= (probability + 0.001) * count + 1
            )
            assert (
                sum(amount <= quantile for amount in amounts[cover])
                >= (probability - 0.001) * count - 1
            )


def test_history_screen_has_no_false_negatives(spark, folder):
    raw_cases = {row["case_no"] for row in read_rows(folder, "network_history")} - {
        None
    }
    paid = {case.replace(" -", "") for case in raw_cases}
    proposed = {row["case_no"] for row in read_rows(folder, "network_proposals")} - {
        None
    }
    results = approx_history_screen(spark, folder).collect()
    flagged = {row.case_no for row in results if row.maybe_paid}
    assert sorted(row.case_no for row in results) == sorted(proposed)
    assert proposed & paid <= flagged
    assert len(flagged - paid) <= 0.01 * len(proposed - paid) + 5


def test_history_screen_reuses_saved_summary_for_later_batch(
    spark, tmp_path, output_dir
):
    first_batch_dir = write_tables(
        tmp_path / "first",
        network_history=[{"paid_year": 2024, "case_no": "2024001 -"}],
    )
    approx_history_screen(spark, first_batch_dir, output_dir)
    add_file(
        tmp_path / "later",
        "network_proposals",
        sheet({"case_no": "2024001"}, {"case_no": "2"}, file_name="P"),
    )
    result_df = approx_history_screen(
        spark, str(tmp_path / "later"), output_dir, reuse_summary=True
    )
    assert as_multiset(result_df) == as_multiset([("2024001", True), ("2", False)])


def test_objection_model_ranks_held_out_claims_without_label_leakage(
    spark, sample_dir, tmp_path, output_dir
):
    scored = objection_risk_model(spark, sample_dir, output_dir).collect()
    pos_scores, neg_scores = (
        [row.risk for row in scored if row.objected == label] for label in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )
    assert len(scored) >= 500 and auc >= 0.70
    metrics = (
        Run(spark, sample_dir, output_dir)
        .table("objection_risk_quality")
        .latest()
        .first()
    )
    assert (metrics.claims, metrics.auc) == (len(scored), pytest.approx(auc, abs=1e-9))

    held_out_claims = {row.claim_no for row in scored}
    train_labels = [
        row
        for row in read_rows(sample_dir, "claim_objections")
        if row["claim_no"] not in held_out_claims
    ]
    masked_dir = write_tables(
        tmp_path,
        claim_intake=read_rows(sample_dir, "claim_intake"),
        claim_objections=train_labels,
    )
    masked_risks = {
        row.claim_no: row.risk
        for row in objection_risk_model(spark, masked_dir).collect()
    }
    assert masked_risks == pytest.approx(
        {row.claim_no: row.risk for row in scored}, abs=1e-6
    )


def test_reserve_model_beats_median_baseline_without_label_leakage(
    spark, sample_dir, tmp_path, output_dir
):
    intake = [
        row
        for row in read_rows(sample_dir, "claim_intake")
        if (pesos(row["reserve"]) or 0) > 0
    ]
    train_reserves = [
        pesos(row["reserve"])
        for row in intake
        if parse_date_or_none(row["assigned_date"]) and not is_on_or_after_split(row)
    ]
    predictions = expected_reserve_model(spark, sample_dir, output_dir).collect()
    mean_log_error = statistics.fmean(
        abs(math.log(float(row.reserve) / row.expected)) for row in predictions
    )
    median = statistics.median(train_reserves)
    assert sorted(row.row_no for row in predictions) == sorted(
        row["row_no"] for row in intake if is_on_or_after_split(row)
    )
    assert (
        mean_log_error
        <= statistics.fmean(abs(math.log(row.reserve / median)) for row in predictions)
        / 2
    )
    assert all(
        row.suspect == (not 0.1 <= float(row.reserve) / row.expected <= 10)
        for row in predictions
    )
    metrics = (
        Run(spark, sample_dir, output_dir)
        .table("expected_reserve_quality")
        .latest()
        .first()
    )
    assert metrics.mean_log_error == pytest.approx(mean_log_error)

    masked_dir = write_tables(
        tmp_path,
        claim_intake=[
            {**row, "reserve": "1"} if is_on_or_after_split(row) else row
            for row in intake
        ],
    )
    masked_predictions = {
        row.row_no: row.expected
        for row in expected_reserve_model(spark, masked_dir).collect()
    }
    assert masked_predictions == pytest.approx(
        {row.row_no: row.expected for row in predictions}
    )


def test_reserve_model_handles_high_cardinality_covers(spark, tmp_path):
    covers = [
        {"cover": f"COVER {i}", "reserve": str(10 ** (2 + i % 7))} for i in range(700)
    ]
    held_out = ({**cover, "assigned_date": "2024-09-01"} for cover in covers)
    input_dir = write_tables(
        tmp_path,
        claim_intake=sheet(*covers * 20, *held_out, assigned_date="2024-01-05"),
    )
    assert as_multiset(expected_reserve_model(spark, input_dir).select("suspect")) == {
        (False,): 700
    }


@pytest.mark.parametrize("earlier_rows", [0, 1])
def test_models_handle_unseen_and_invalid_values_with_minimal_training_data(
    spark, tmp_path, earlier_rows
):
    rows = [
        {
            "claim_no": "2",
            "assigned_date": "2024-08-01",
            "cover": "NEW",
            "loss_date": "?",
        },
        {
            "claim_no": "3",
            "assigned_date": "2024-09-01",
            "loss_date": "0001-01-01",
            "notice_date": "9999-12-31",
        },
        {"claim_no": "4", "assigned_date": "never"},
        *[{"claim_no": "1", "assigned_date": "2024-07-31", "cover": "OLD"}]
        * earlier_rows,
    ]
    input_dir = write_tables(tmp_path, claim_intake=sheet(*rows, reserve="1000"))
    risks = objection_risk_model(spark, input_dir).collect()
    assert sorted(row.claim_no for row in risks) == ["2", "3"] and all(
        0 <= row.risk <= 1 for row in risks
    )
    reserves = expected_reserve_model(spark, input_dir).collect()
    assert len(reserves) == 2 and all(0 < row.expected < math.inf for row in reserves)
