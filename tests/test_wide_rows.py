"""Jobs that shuffle every column of a sheet keep the shuffle size small and preserve all cell values."""

import random
import re

import pytest
from pyspark.sql.functions import broadcast, col, lit, replace, unhex

from claimdesk.jobs.intake.reconcile import snapshot_cell_changes
from claimdesk.jobs.intake.snapshot import intake_snapshot
from claimdesk.jobs.payments.base import payments_consolidate
from claimdesk.jobs.run import Run
from claimdesk.layout import BASE_COLUMNS, RECORD_KEY
from claimdesk.operators.combine import union_by_name
from claimdesk.operators.differences import find_changed_cells
from claimdesk.session import literal_rows
from tests.plans import shuffled_bytes
from tests.tables import as_multiset, make_dataframe, sheet

# Synthetic strings that a delimited encoding could corrupt. `inject_invalid_utf8` replaces the tags with invalid UTF-8.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "a b",
    "a\0",
    "\0",
    "a\1",
    '"a",\\\r\n',
    "null",
    "Ñ\N{GRINNING FACE}",
    "<C3>",
    "<91>",
]

SAVED_COPIES = [
    pytest.param(payments_consolidate, "claim_payments", "payment_base", id="payments"),
    pytest.param(intake_snapshot, "claim_intake", "intake_copy", id="intake"),
]


def inject_invalid_utf8(df, *columns):
    for hex_byte in ("C3", "91"):
        invalid_utf8 = unhex(lit(hex_byte)).cast("string")
        df = df.withColumns(
            {
                name: replace(name, lit(f"<{hex_byte}>"), invalid_utf8)
                for name in columns
            }
        )
    return df


def corrupted_hex(text):
    return (
        text.encode().replace(b"<C3>", b"\xc3").replace(b"<91>", b"\x91").hex().upper()
    )


def as_hex(*columns):
    return [f"hex({name})" for name in columns]


@pytest.mark.parametrize(("job", "table", "output"), SAVED_COPIES)
def test_saved_copy_reduces_shuffle_size_and_avoids_extra_sort(
    large_spark, sample_dir, monkeypatch, capsys, job, table, output
):
    def count_sorts(df):
        df.explain("formatted")
        return len(
            re.findall(r"^\(\d+\) Sort\b", capsys.readouterr().out, re.MULTILINE)
        )

    saved_outputs = {}
    monkeypatch.setattr(
        Run,
        "save",
        lambda run, name, df, partition_by: saved_outputs.setdefault(name, df),
    )
    job(large_spark, sample_dir)
    saved_df = saved_outputs[output]
    assert count_sorts(saved_df.sortWithinPartitions("status")) == count_sorts(saved_df)

    saved_keys_df = broadcast(saved_df.select(col("source_row_no").alias("row_no")))
    baseline_df = (
        Run(large_spark, sample_dir)
        .read(table)
        .join(saved_keys_df, "row_no", "semi")
        .repartition("sheet")
    )
    assert shuffled_bytes(saved_df) < 0.6 * shuffled_bytes(baseline_df)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
@pytest.mark.parametrize(("job", "table", "output"), SAVED_COPIES)
def test_saved_copy_preserves_edge_case_values_and_duplicate_rows(
    request, tmp_path, output_dir, session, job, table, output
):
    spark = request.getfixturevalue(session)
    rows = sheet(
        *(
            {"c003": first, "c004": second, "event_five": second}
            for first in EDGE_CASE_TEXTS
            for second in EDGE_CASE_TEXTS
        ),
        *({"payment_no": number} for number in (0, -(2**63), 2**63 - 1)),
        claim_no="1",
        assigned_date="2024-03-01",
        finance_date="2024-03-01",
    )
    source_df = inject_invalid_utf8(
        make_dataframe(spark, table, rows + rows[:3]), "c003", "c004", "event_five"
    )
    source_df.write.parquet(f"{tmp_path}/{table}.parquet")
    job(spark, str(tmp_path), output_dir)

    saved_df = Run(spark, str(tmp_path), output_dir).table(output).latest()
    hex_exprs = as_hex("sheet", *BASE_COLUMNS)
    assert saved_df.dtypes[:-2] == source_df.dtypes
    assert as_multiset(saved_df.selectExpr("source_row_no", *hex_exprs)) == as_multiset(
        source_df.selectExpr("row_no", *hex_exprs)
    )
    source_row_numbers = sorted(row["row_no"] for row in rows + rows[:3])
    assert as_multiset(saved_df.select("row_no", "source_row_no")) == as_multiset(
        enumerate(source_row_numbers, start=2)
    )


def test_snapshot_cell_changes_reduces_shuffle_size(large_spark, sample_dir):
    intake_df, archive_df = Run(large_spark, sample_dir).read_all(
        "claim_intake", "claim_archive"
    )
    combined_df = union_by_name(
        intake_df, archive_df.filter("book = 'intake_2024_11'")
    ).dropna(subset=list(RECORD_KEY))
    baseline_df = combined_df.select("row_no", *BASE_COLUMNS).repartition(*RECORD_KEY)
    assert shuffled_bytes(
        snapshot_cell_changes(large_spark, sample_dir)
    ) < 0.6 * shuffled_bytes(baseline_df)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_find_changed_cells_handles_edge_case_values_null_keys_and_duplicate_row_numbers(
    request, session
):
    rng = random.Random(6)

    def generate_rows():
        return [
            (
                rng.choice([None, *range(600)]),
                rng.randrange(2),
                *rng.choices(EDGE_CASE_TEXTS + [None] * 8, k=3),
            )
            for _ in range(2000)
        ]

    def get_latest_by_key(rows):
        """Return the highest-numbered row per key. Ties go to the greater cell values, with nulls sorting lowest."""
        latest = {}
        for key, row_no, *texts in rows:
            cells = [() if text is None else (corrupted_hex(text),) for text in texts]
            latest[key] = max(latest.get(key, ()), (row_no, cells))
        return latest

    def to_dataframe(rows):
        schema = "key int, row_no long, a string, b string, c string"
        return inject_invalid_utf8(
            literal_rows(request.getfixturevalue(session), rows, schema), *"abc"
        )

    unchanged_rows = [
        (600 + index, 2, text, None, text) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    new_rows = generate_rows() + unchanged_rows
    old_rows = generate_rows() + unchanged_rows
    latest_new = get_latest_by_key(new_rows)
    latest_old = get_latest_by_key(old_rows)
    expected = [
        (
            latest_new[key][0],
            latest_old[key][0],
            position,
            *(old_cell or [None]),
            *(new_cell or [None]),
        )
        for key in (latest_new.keys() & latest_old.keys()) - {None}
        for position, (old_cell, new_cell) in enumerate(
            zip(latest_old[key][1], latest_new[key][1])
        )
        if old_cell != new_cell
    ]
    changes_df = find_changed_cells(
        to_dataframe(new_rows), to_dataframe(old_rows), ["key"], list("abc")
    )
    assert as_multiset(
        changes_df.selectExpr(
            "row_no", "old_row_no", "position", *as_hex("old_text", "new_text")
        )
    ) == as_multiset(expected)
