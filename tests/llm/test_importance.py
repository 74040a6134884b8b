"""Tests that importance weights match a reference implementation and sampling is proportional to them."""

import math
import random
import string
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest

from claimdesk.llm.importance import hash_features, kth_largest, resample_by_importance
from claimdesk.llm.jobs import importance_resampling
from claimdesk.session import literal_rows
from tests.llm.corpus import (
    documents,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)
from tests.tables import read_rows


def ids(spark, values):
    return literal_rows(spark, [(value,) for value in values], "doc_id long")


def test_weights_match_reference_and_top_fraction_is_kept(any_spark):
    rows = with_edge_case_rows(
        [prose(1, 80, 20), prose(2, 80, 20), prose(3, 30_000), "p q", "q p"]
    )
    features = [
        Counter(hash_features(pa.array([text or ""]), 64)[0].tolist())
        for _, text in rows
    ]
    raw_counts = sum(features, Counter())
    target_counts = sum(
        (doc_counts for doc_counts, row in zip(features, rows) if row[0] in (0, 1)),
        Counter(),
    )
    raw_probs = {
        bucket: (raw_counts[bucket] + 1) / (raw_counts.total() + 64)
        for bucket in raw_counts
    }
    log_ratios = {
        bucket: math.log(
            (target_counts[bucket] + 64 * p) / (target_counts.total() + 64) / p
        )
        for bucket, p in raw_probs.items()
    }

    docs_df = with_clashing_columns(documents(any_spark, rows))
    actual = resample_by_importance(
        docs_df, ids(any_spark, [0, 1, 1, None, 999]), 0.5, buckets=64
    ).collect()
    expected = [
        sum(log_ratios[bucket] * count for bucket, count in doc_counts.items())
        for doc_counts in features
    ]
    assert sorted(row.log_weight for row in actual) == pytest.approx(sorted(expected))
    token_counts = [
        sum(
            len(list(groupby(word, string.punctuation.count)))
            for word in split_words(text)
        )
        for _, text in rows
    ]
    assert sorted(row.n_features for row in actual) == sorted(
        max(2 * count - 1, 0) for count in token_counts
    )
    assert [row.kept for row in sorted(actual, key=lambda row: -row.sampling_key)] == [
        True
    ] * 10 + [False] * 10


def test_sampling_is_proportional_to_weights(spark):
    docs_df = documents(spark, [(doc_id, "ab"[doc_id % 2]) for doc_id in range(40_000)])
    targets_df = ids(
        spark,
        [doc_id for doc_id in range(40_000) if doc_id % 2 == 0 or doc_id % 6 == 1],
    )
    actual_df = resample_by_importance(
        docs_df, targets_df, 0.03, buckets=100, max_target_documents=20_000
    )
    sample_counts = Counter(
        row.doc_id % 2 for row in actual_df.filter("kept").collect()
    )
    assert sample_counts.total() == 1200 and sample_counts[0] / sample_counts[
        1
    ] == pytest.approx(3, rel=0.2)


def test_kth_largest_is_exact_with_ties_and_outliers(spark):
    rng = random.Random(1)
    values = sorted(
        [1e12, -1e12, *[0.5] * 200, *(rng.random() for _ in range(400))], reverse=True
    )
    df = literal_rows(spark, [(value,) for value in values], "value double")
    for k in (1, 2, 300, len(values)):
        assert kth_largest(df, "value", k) == values[k - 1]


def test_handles_empty_targets_or_documents(spark):
    assert resample_by_importance(documents(spark, []), ids(spark, [1]), 0.5).isEmpty()
    actual = resample_by_importance(
        documents(spark, [(1, "a b"), (2, "c")]), ids(spark, []), 0
    ).collect()
    assert [(row.log_weight, row.kept) for row in actual] == [
        (pytest.approx(0), False)
    ] * 2


def test_job_selection_agrees_with_quality_labels(spark, sample_dir):
    kept_by_id = dict(
        importance_resampling(spark, sample_dir).select("doc_id", "kept").collect()
    )
    # The target set excludes toxic documents, so the high-quality toxic ones serve as held-out positives.
    held_out = [
        label
        for label in read_rows(sample_dir, "labels")
        if label["toxic"] or not label["quality"]
    ]
    assert sum(
        kept_by_id[label["doc_id"]] == label["quality"] for label in held_out
    ) >= 0.9 * len(held_out)
