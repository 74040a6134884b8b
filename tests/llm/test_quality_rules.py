"""Tests that quality counts match a reference implementation and calibrated cutoffs bound the false rejection rate."""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import duckdb
from pyspark.sql.functions import col, lit

from claimdesk.llm.jobs import quality_rules
from claimdesk.llm.plain_sql import QUALITY_COUNTS_SQL
from claimdesk.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_cutoffs,
    binomial_critical_value,
    calibrate,
    calibrate_and_apply_cutoffs,
    add_quality_signals,
)
from claimdesk.session import literal_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    prose,
    uses_python_worker,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)
from tests.tables import as_multiset, read_rows

LABELS_SCHEMA = "doc_id long, quality int"


def expected_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * num_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def labelled_signals(spark, groups):
    """Build signal and label DataFrames for 100-word documents from ``(source, quality, num_symbols, num_docs)``."""
    rows = list(enumerate(row[:3] for row in groups for _ in range(row[3])))
    schema = f"doc_id long, source string, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}, base_failed boolean"
    signals = [
        (doc_id, source, 100, 500, num_symbols, 0, 0, False)
        for doc_id, (source, _, num_symbols) in rows
    ]
    return literal_rows(spark, signals, schema), literal_rows(
        spark, [(doc_id, row[1]) for doc_id, row in rows], LABELS_SCHEMA
    )


def test_counts_match_reference_and_other_columns_pass_through(any_spark):
    half_repeated = f"{prose(1, 50)} {prose(2, 25)} {prose(2, 25)}"
    rows = with_edge_case_rows(
        [
            prose(0, 49),
            prose(0, 50),
            half_repeated,
            prose(3, 30_000, 60),
            "a b c a b c",
            "a a a a",
        ]
    )
    docs_df = with_clashing_columns(documents(any_spark, rows)).withColumn(
        "Kept", lit("stale")
    )
    labels_df = literal_rows(
        any_spark, [(1, 1), (1, 0), (None, 1), (2, None)], LABELS_SCHEMA
    )
    assert not uses_python_worker(add_quality_signals(docs_df))
    actual_df = calibrate_and_apply_cutoffs(add_quality_signals(docs_df), labels_df)
    assert (
        set(CLASHING_COLUMNS) < set(actual_df.columns)
        and "Kept" not in actual_df.columns
    )
    expected = [
        (doc_id, *expected_counts(text), not expected_counts(text)[-1])
        for doc_id, text in rows
    ]
    assert as_multiset(
        actual_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
    ) == as_multiset(expected)


def test_critical_value_matches_exact_binomial_quantile(spark):
    def compute_exact_quantile(trials):
        terms = (
            math.comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1)
        )
        return (
            sum(
                Fraction(total, 20**trials) <= Fraction(1, 1000)
                for total in accumulate(terms)
            )
            - 1
        )

    trials_df = literal_rows(
        spark, [(count,) for count in (0, 1, 134, 135, 500, 3000, 10**6)], "n long"
    )
    actual = dict(
        trials_df.select("n", binomial_critical_value(col("n"), 0.05, 0.001)).collect()
    )
    assert abs(actual.pop(10**6) - (50_000 - 3.09 * math.sqrt(47_500))) < 3
    assert actual == {count: compute_exact_quantile(count) for count in actual}
    assert (actual[134], actual[135]) == (-1, 0)


def test_cutoffs_limit_false_rejections_per_stratum(any_spark):
    groups = [
        ("prose", 1, 0, 400),
        ("prose", 0, 50, 40),
        # Rejecting all 50-symbol documents would reduce total errors here, but drop 10% of the high-quality ones.
        ("code", 1, 0, 360),
        ("code", 1, 50, 40),
        ("code", 0, 50, 200),
        ("code", 0, 300, 30),
        ("small", 1, 0, 150),
        (None, 1, 0, 150),
        (None, 0, 15, 5),
        ("unlabelled", None, 15, 1),
    ]
    signals_df, labels_df = labelled_signals(any_spark, groups)
    cutoffs_df = calibrate(signals_df, labels_df)
    actual = {
        row.stratum: (row.cutoffs, row.n_good, row.bad_rejected)
        for row in cutoffs_df.collect()
    }
    disabled = [None] * 4
    assert actual == {
        "=prose": ([0.2, *disabled], 400, 40),
        "=code": ([1.0, *disabled], 400, 30),
        "pool": ([0.1, *disabled], 300, 5),
    }
    rejected_df = (
        apply_cutoffs(signals_df, cutoffs_df)
        .filter("NOT kept")
        .select("source", "n_symbols")
    )
    assert set(as_multiset(rejected_df)) == {
        ("prose", 50),
        ("code", 300),
        (None, 15),
        ("unlabelled", 15),
    }


def test_duplicate_rows_do_not_inflate_calibration_sample_size(spark):
    signals_df, labels_df = labelled_signals(
        spark, [("a", 1, 0, 150), ("a", 0, 300, 50)]
    )
    assert calibrate(signals_df.union(signals_df), labels_df.union(labels_df)).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert calibrate_and_apply_cutoffs(
        add_quality_signals(documents(spark, [])),
        literal_rows(spark, [], LABELS_SCHEMA),
    ).isEmpty()


def test_job_matches_reference_sql_and_agrees_with_labels(spark, sample_dir):
    rows = quality_rules(spark, sample_dir).collect()
    expected = (
        duckdb.read_parquet(f"{sample_dir}/documents.parquet")
        .query("documents", QUALITY_COUNTS_SQL)
        .fetchall()
    )
    assert as_multiset([row[:7] for row in rows]) == as_multiset(expected)
    kept_by_id = {row.doc_id: row.kept for row in rows}
    confusion_matrix = Counter(
        (label["quality"], kept_by_id[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    )
    assert (
        confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
        and confusion_matrix[1, False] <= 0.1 * confusion_matrix[1, True]
    )
