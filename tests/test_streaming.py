"""Streams give the batch result, whatever the order and size of their batches and wherever they stop."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimdesk.plain_sql import load_statement
from claimdesk.sinks.saved import SavedTable
from claimdesk.sources.tables import InputError
from claimdesk.streaming.network import stream_network_repeats
from claimdesk.streaming.payments import (
    stream_ledger_matching,
    stream_month_totals,
    stream_payment_findings,
)
from tests.tables import add_file, as_multiset, read_rows, sheet, connect_duckdb

# Each job with the tables that it streams and those that it reads whole.
STREAMS = [
    (stream_payment_findings, ["claim_payments"], ["rule_lists"]),
    (stream_month_totals, ["claim_payments"], []),
    (stream_ledger_matching, ["claim_payments", "payment_ledger"], []),
    (stream_network_repeats, ["network_proposals"], ["network_history"]),
]


@pytest.mark.parametrize("job, streamed, static", STREAMS)
def test_stream(
    large_spark, sample_dir, tmp_path, output_dir, monkeypatch, job, streamed, static
):
    folder = str(tmp_path / "input")
    rows = {name: read_rows(sample_dir, name) for name in streamed}
    for table in rows.values():
        random.Random(9).shuffle(table)
    for name in static:
        add_file(folder, name, read_rows(sample_dir, name))

    def arrive(third):
        for name, table in rows.items():
            add_file(folder, name, table[third::3])

    commit = SavedTable.commit

    def stop_after_saving_the_second_batch(table, label, write):
        batch = commit(table, label, write)
        if label.endswith("-1"):
            raise RuntimeError("stopped before Spark learned that the batch was saved")
        return batch

    arrive(0)
    arrive(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(SavedTable, "commit", stop_after_saving_the_second_batch)
        job(large_spark, folder, output_dir, files_per_batch=1)
    arrive(2)
    for late_file in Path(folder).glob("*/part-002.parquet"):
        os.utime(late_file, (0, 0))

    expected = as_multiset(
        connect_duckdb(sample_dir).sql(load_statement(job.__name__)).fetchall()
    )
    assert as_multiset(job(large_spark, folder, output_dir)) == expected
    assert as_multiset(job(large_spark, folder, output_dir)) == expected
    assert (
        large_spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
        is None
    )


def test_with_an_interval_a_stream_keeps_following_its_folder(
    spark, tmp_path, output_dir
):
    folder = tmp_path / "input"
    (folder / "claim_payments.parquet").mkdir(parents=True)
    add_file(
        tmp_path,
        "claim_payments",
        sheet({"line_name": "VIDA", "finance_date": "2024-01-05"}),
    )
    with ThreadPoolExecutor(1) as pool:
        totals = pool.submit(
            stream_month_totals,
            spark,
            str(folder),
            output_dir,
            interval="200 milliseconds",
        )
        while not (spark.streams.active or totals.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            (folder / "claim_payments.parquet/new.parquet").hardlink_to(
                next(tmp_path.glob("*/part-000.parquet"))
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert as_multiset(
        totals.result().select("line_name", "finance_month", "row_count")
    ) == as_multiset([("VIDA", "2024-01", 1)])


def test_a_stream_does_not_start_on_files_that_lack_a_column(
    spark, tmp_path, output_dir
):
    spark.range(1).toDF("row_no").write.parquet(
        str(tmp_path / "claim_payments.parquet")
    )
    with pytest.raises(InputError, match="lacks the columns"):
        stream_month_totals(spark, str(tmp_path), output_dir)
    assert not Path(output_dir).exists()
