"""Tests that table, report and export sinks handle failed writes, retries and edge-case data."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from claimdesk.session import literal_rows, run_concurrently
from claimdesk.sinks.delimited import read_delimited, write_delimited
from claimdesk.sinks.keyed import KeyedTable
from claimdesk.sinks.report import Report, drop_null_columns
from claimdesk.sinks.saved import SavedTable
from claimdesk.sinks.scratch import shared_folder, checkpoint_to_scratch, tidying_up
from tests.awkward import QUOTING_EDGE_CASES
from tests.tables import as_multiset, read_all_files


def make_failing_df(spark):
    """Return a DataFrame that raises an error in its last partition when written."""
    failing_id = when(col("id") < 99, col("id")).otherwise(raise_error("stopped"))
    return spark.range(0, 100, numPartitions=2).select(failing_id.alias("id"))


def test_failed_write_preserves_table_and_retry_is_idempotent(spark, output_dir):
    table = SavedTable(spark, output_dir)
    table.write(spark.range(3), "first")
    with pytest.raises(Exception, match="stopped"):
        table.write(make_failing_df(spark), "second")
    assert table.latest().count() == table.read().count() == 3

    table.write(spark.range(5), "second")
    assert table.write(spark.range(7), "second").count() == 5
    assert (table.latest().count(), table.read().count()) == (5, 8)


def test_write_rejects_path_traversal_in_batch_label(spark, output_dir):
    with pytest.raises(ValueError):
        SavedTable(spark, output_dir).write(spark.range(1), "../elsewhere")


def test_report_append_aligns_columns_by_name_and_preserves_existing_files(
    spark, output_dir
):
    report = Report(spark, f"{output_dir}/report")
    report.append(
        literal_rows(
            spark,
            [("A", 1, None), ("B", 2, "b")],
            "rule string, row_no int, note string",
        ),
        "one",
    )
    files_before = read_all_files(report.table.path)
    appended_df = report.append(
        literal_rows(spark, [("x", 3, "A")], "extra string, row_no int, rule string"),
        "two",
    )

    assert appended_df.count() == 1
    assert files_before.items() <= read_all_files(report.table.path).items()
    section_df = report.section("A")
    assert as_multiset(section_df.select("row_no", "note", "extra")) == as_multiset(
        [(1, None, None), (3, None, "x")]
    )
    assert sorted(drop_null_columns(section_df).columns) == ["extra", "row_no", "rule"]
    assert as_multiset(report.overview().select("rule", "findings")) == as_multiset(
        [("A", 2), ("B", 1)]
    )
    assert report.section("C").count() == 0


def test_empty_findings_do_not_create_report(spark, output_dir):
    report = Report(spark, f"{output_dir}/report")
    empty_df = report.append(literal_rows(spark, [], "rule string, row_no int"), "one")
    assert (empty_df.columns, empty_df.count()) == (["rule", "row_no"], 0)
    assert not Path(report.table.path).exists()


def test_report_accepts_arbitrary_section_names(spark, output_dir):
    names = ["a/b", "a b", "..", "", "Ñandú", "x" * 400, "1"]
    report = Report(spark, f"{output_dir}/report")
    report.append(
        literal_rows(spark, [(name,) for name in names], "rule string"), "one"
    )
    assert [as_multiset(report.section(name)) for name in names] == [
        as_multiset([(name,)]) for name in names
    ]


def test_upserts_match_reference_dict(spark, output_dir):
    rng = random.Random(7)
    table = KeyedTable(SavedTable(spark, output_dir), ["key"], fold_after=3)
    expected = {}
    for update_no in range(6):
        changes = [
            (key, update_no, rng.random() < 0.3) for key in rng.sample(range(12), 5)
        ]
        expected.update(
            {key: None if removed else value for key, value, removed in changes}
        )
        for batch in (changes, [(99, 99, False)]):
            table.upsert(
                literal_rows(spark, batch, "key int, value int, removed boolean"),
                update_no,
            )
        assert as_multiset(table.read()) == as_multiset(
            item for item in expected.items() if item[1] is not None
        )


def test_delimited_text_round_trip(spark, output_dir):
    rng = random.Random(8)
    random_strings = (
        "".join(rng.choices('a|"\\\r\n \t\0#,ñ\ufeff', k=rng.randrange(6)))
        for _ in range(3000)
    )
    rows = [
        (row_no, text, text)
        for row_no, text in enumerate(
            [*QUOTING_EDGE_CASES, *random_strings, "ñ" * 40_000, None]
        )
    ]
    export_df = literal_rows(spark, rows, "row_no long, middle string, last string")
    write_delimited(export_df, output_dir, "|")
    expected = [(row_no, text or None, text or None) for row_no, text, _ in rows]
    assert as_multiset(
        read_delimited(spark, output_dir, export_df.schema, "|")
    ) == as_multiset(expected)


def test_scratch_tables_are_written_to_shared_directory(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    shared_dir = shared_folder(spark)
    assert shared_dir == spark.conf.get("spark.checkpoint.dir", shared_dir).rstrip("/")
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in checkpoint_to_scratch(spark.range(3)).inputFiles()
    )


def test_cleanup_removes_only_scratch_tables_created_in_context(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    existing_df = checkpoint_to_scratch(spark.range(3))
    with tidying_up(spark):
        scoped_dfs = [
            checkpoint_to_scratch(existing_df),
            *run_concurrently(spark, [lambda: checkpoint_to_scratch(existing_df)]),
        ]
        assert all(map(exists, scoped_dfs))
    assert exists(existing_df) and not any(map(exists, scoped_dfs))


def test_findings_from_large_input_are_rebalanced_by_section(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr("claimdesk.sinks.report.REBALANCE_ABOVE_BYTES", 0)
    findings_df = spark.range(0, 1000, numPartitions=10).select(
        (col("id") % 3).cast("string").alias("rule")
    )
    assert (
        Report(spark, f"{output_dir}/report").append(findings_df, "one").count() == 1000
    )
    assert len(list(Path(output_dir).rglob("*.parquet"))) == 3
