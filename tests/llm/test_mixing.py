"""Tests that copy counts are Poisson-distributed and sources reach their target proportions."""

import math
from collections import Counter
from itertools import count, pairwise

import pytest
from pyspark.sql.functions import col

from claimdesk.llm.mixing import mix_sources, poisson_quantile
from claimdesk.session import literal_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    prose,
    uses_python_worker,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.tables import as_multiset


def quantile(rate, probability):
    cdf = 0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1
        if cdf >= probability:
            return k


def sources(spark, source_sizes):
    names = [name for name, size in source_sizes.items() for _ in range(size)]
    return documents(
        spark, [(doc_id, "same text", "en", name) for doc_id, name in enumerate(names)]
    )


def test_poisson_quantile_is_exact_for_extreme_rates(spark):
    cases = [
        (rate, p)
        for rate in (0.0, 1e-9, 0.3, 1.0, 7.5, 99.0, 800.0, 5e4)
        for p in (1e-9, 0.2, 0.5, 0.999999)
    ]
    actual_df = literal_rows(spark, cases, "rate double, p double").select(
        "*", poisson_quantile(col("rate"), col("p"))
    )
    assert as_multiset(actual_df) == as_multiset(
        [(*case, quantile(*case)) for case in cases]
    )


def test_output_matches_source_weights_and_is_shuffled(any_spark):
    docs_df = sources(any_spark, {"hot": 3000, "rare": 500, None: 400, "unwanted": 100})
    mixed_df = mix_sources(
        docs_df, {"hot": 1, "rare": 2, None: 1, "absent": 9}, epochs=2
    )
    assert not uses_python_worker(mixed_df)
    rows = mixed_df.collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"hot": 2000, "rare": 4000, None: 2000}, rel=0.08
    )
    copy_counts = {row.doc_id: row.copies for row in rows}
    assert as_multiset([(row.doc_id, row.copy) for row in rows]) == as_multiset(
        [(doc_id, n) for doc_id in copy_counts for n in range(copy_counts[doc_id])]
    )
    assert sum(doc_id < 3000 for doc_id in copy_counts) == pytest.approx(
        3000 * (1 - math.exp(-2 / 3)), rel=0.08
    )
    assert sum(
        first.doc_id < second.doc_id for first, second in pairwise(rows)
    ) == pytest.approx(4000, rel=0.08)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = sources(spark, {"large": 900, "small": 100})
    mixed_rows = as_multiset(mix_sources(docs_df))
    assert (
        mixed_rows
        == as_multiset(mix_sources(docs_df.repartition(5)))
        != as_multiset(mix_sources(docs_df, seed=1))
    )
    assert {row[3]: row[-2] for row in mixed_rows} == pytest.approx(
        {"large": 750 / 900, "small": 2.5}
    )


def test_small_source_with_large_weight_is_fully_upsampled(spark):
    mixed_df = mix_sources(
        sources(spark, {"tiny": 1, "other": 9}), {"tiny": 1}, epochs=3000
    )
    assert mixed_df.select("copy").distinct().count() == pytest.approx(30_000, rel=0.03)


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    docs_df = with_clashing_columns(
        documents(spark, with_edge_case_rows([prose(1, 30_000), "b"]))
    )
    mixed_df = mix_sources(docs_df, epochs=20)
    assert mixed_df.columns[: 5 + len(CLASHING_COLUMNS)] == docs_df.columns
    assert {row[: len(docs_df.columns)] for row in as_multiset(mixed_df)} == set(
        as_multiset(docs_df)
    )


def test_empty_input_or_zero_weights_return_no_rows_and_negative_weights_raise(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
    assert mix_sources(sources(spark, {"a": 5}), {"a": 0}).isEmpty()
    with pytest.raises(ValueError):
        mix_sources(sources(spark, {"a": 5}), {"a": -1})
