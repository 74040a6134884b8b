"""Tests for loading input tables from CSV sheets and from Parquet files with schema drift."""

import csv
import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from claimdesk.cli import main
from claimdesk.jobs.run import Run
from claimdesk.layout import BASE_COLUMNS
from claimdesk.sources.exports import import_sheets
from claimdesk.sources.tables import read_table
from tests.tables import as_multiset, read_rows


def save_sheet(path, rows, delimiter=",", encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, delimiter=delimiter).writerows(rows)


def test_claim_csv_import_maps_columns_by_position(spark, sample_dir, tmp_path):
    payments = sorted(
        read_rows(sample_dir, "claim_payments"),
        key=lambda row: (row["sheet"], row["row_no"]),
    )
    for sheet_name in {row["sheet"] for row in payments}:
        csv_rows = [
            [*(row[column] for column in BASE_COLUMNS), "stray"]
            for row in payments
            if row["sheet"] == sheet_name
        ]
        save_sheet(
            tmp_path / "csv" / f"{sheet_name}.csv",
            [[f"own header of {sheet_name}"] * 112, *csv_rows],
        )

    main(["import", "claim_payments", str(tmp_path / "csv"), str(tmp_path / "input")])
    expected = [
        (row_no, row["sheet"], *(row[column] or None for column in BASE_COLUMNS))
        for row_no, row in enumerate(payments, 2)
    ]
    assert as_multiset(
        read_table(spark, str(tmp_path / "input"), "claim_payments")
    ) == as_multiset(expected)


def test_import_derives_bank_and_sheet_from_file_path(spark, tmp_path):
    csv_rows = [["SINIESTRO", "FECHA"], ["007", "05/03/2024"], ["año", "pronto"]]
    save_sheet(tmp_path / "BANCO A+B" / "DEUDORES.csv", csv_rows, ";", "latin-1")
    claims_df = import_sheets(
        spark, str(tmp_path), "bank_claims", delimiter=";", encoding="ISO-8859-1"
    )
    assert as_multiset(claims_df.drop("insured_doc", "balance")) == as_multiset(
        [
            (2, "BANCO A+B", "DEUDORES", "007", dt.date(2024, 3, 5)),
            (3, "BANCO A+B", "DEUDORES", "año", None),
        ]
    )


def test_workbook_import_numbers_rows_per_sheet_across_files(
    spark, tmp_path, output_dir
):
    header = ["any", "header"]
    edge_case_text = ' 007, "quoted" \\\nsecond line ñ '
    save_sheet(
        tmp_path / "csv" / "CASOS NUEVOS" / "part 10.csv", [header, ["last", "x"]]
    )
    save_sheet(tmp_path / "csv" / "CASOS NUEVOS" / "part 9.csv", [header])
    save_sheet(
        tmp_path / "csv" / "CASOS NUEVOS" / "part 2.csv",
        [header, [edge_case_text, ""], ["", ""], header],
    )
    save_sheet(tmp_path / "csv" / "OGDS" / "1.csv", [header, ["#1", "2", "stray"]])
    main(["import_workbook", str(tmp_path / "csv"), output_dir, "--width", "2"])
    first_sheet_rows = [
        (2, edge_case_text, None),
        (3, None, None),
        (4, *header),
        (5, "last", "x"),
    ]
    workbook_df = Run(spark, str(tmp_path), output_dir).table("workbook").latest()
    assert as_multiset(workbook_df) == as_multiset(
        [*(("CASOS NUEVOS", *row) for row in first_sheet_rows), ("OGDS", 2, "#1", "2")]
    )


def test_csv_extension_match_is_case_insensitive(spark, tmp_path):
    for file_name in ("A.csv", "B.CSV", "C.Csv", "notes.txt"):
        save_sheet(tmp_path / file_name, [["header"], [file_name]])
    intake_df = import_sheets(spark, str(tmp_path), "claim_intake").select(
        "row_no", "sheet", "claim_no"
    )
    assert as_multiset(intake_df) == as_multiset(
        [(2, "A", "A.csv"), (3, "B", "B.CSV"), (4, "C", "C.Csv")]
    )


def test_raw_exports_keep_every_line(spark, tmp_path):
    save_sheet(
        tmp_path / "audit.csv",
        [["", "title"], ["", ""], ["", "two\nlines"], ["", "last"]],
    )
    lines_df = import_sheets(spark, str(tmp_path), "invoice_report").select(
        "file_name", "line_no", "col_b"
    )
    assert as_multiset(lines_df) == as_multiset(
        ("audit.csv", *line)
        for line in enumerate(["title", None, "two\nlines", "last"], 1)
    )


def test_read_table_reorders_and_casts_columns_to_declared_schema(spark, tmp_path):
    drifted_data = {
        "note": ["x"],
        "pay_key": ["k"],
        "amount": [5],
        "case_no": [2024001],
        "paid_year": ["2024"],
    }
    pq.write_table(pa.table(drifted_data), tmp_path / "network_history.parquet")
    assert as_multiset(
        read_table(spark, str(tmp_path), "network_history")
    ) == as_multiset([(2024, "2024001", "5", "k", "x")])
