"""Tests for the FM-index and sharded substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimdesk.llm.batches import lengths_to_offsets
from claimdesk.llm.fm_index import FMIndex
from claimdesk.llm.jobs import substring_dedup
from claimdesk.llm.plain_sql import SUBSTRING_DEDUP_SQL
from claimdesk.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)
from tests.tables import as_multiset


def sequences_strategy(alphabet_size):
    return st.lists(
        st.lists(st.integers(0, alphabet_size - 1), min_size=1, max_size=30),
        min_size=1,
        max_size=6,
    )


def flatten_with_bounds(sequences):
    return np.concatenate(sequences), lengths_to_offsets(
        [len(seq) for seq in sequences]
    )


def expected_kept_words(texts, window):
    tokenized = [split_words(text) for text in texts]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for words, ngrams in zip(tokenized, doc_ngrams):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield " ".join(word for i, word in enumerate(words) if i not in removed), len(
            removed
        )


def assert_matches_brute_force(spark, rows, window, shard_excerpts):
    docs_df = with_clashing_columns(documents(spark, rows))
    cleaned = remove_repeated_passages(
        docs_df.withColumn("original", docs_df["text"]), window, shard_excerpts
    ).collect()
    expected = [
        (row[0], *result)
        for row, result in zip(
            rows, expected_kept_words([row[1] for row in rows], window)
        )
    ]
    assert as_multiset(
        [
            (row.doc_id, " ".join(split_words(row.text)), row.n_removed)
            for row in cleaned
        ]
    ) == as_multiset(expected)
    for row in cleaned:
        assert row.n_removed or row.text == row.original
        for span in row.removed:
            removed_text = row.original.encode()[
                span.first_byte : span.end_byte
            ].decode()
            assert (
                split_words(removed_text)
                == split_words(row.original)[span.first_word : span.end_word]
            )


@settings(deadline=None, max_examples=80)
@given(
    sequences_strategy(3), sequences_strategy(5), st.integers(1, 3), st.integers(1, 5)
)
def test_long_matches_agree_with_brute_force(indexed, queries, min_count, min_length):
    queries = queries + indexed
    counts = Counter(
        tuple(seq[start:end])
        for seq in indexed
        for end in range(len(seq) + 1)
        for start in range(end)
    )
    flat_queries, bounds = flatten_with_bounds(queries)
    expected = set()
    for i, seq in enumerate(queries):
        spans = {
            (start, end)
            for end in range(len(seq) + 1)
            for start in range(end)
            if counts[tuple(seq[start:end])] >= min_count
        }
        maximal = (
            span
            for span in spans
            if not {(span[0] - 1, span[1]), (span[0], span[1] + 1)} & spans
        )
        expected |= {
            (i, bounds[i] + start, bounds[i] + end)
            for start, end in maximal
            if end - start >= min_length
        }
    matches = FMIndex(*flatten_with_bounds(indexed)).long_matches(
        flat_queries, bounds, np.full(len(queries), min_count), min_length
    )
    assert set(zip(*matches)) == expected


@pytest.mark.parametrize(
    ("session", "shard_excerpts"), [("spark", 10_000), ("large_spark", 3)]
)
def test_removes_only_duplicate_passages(request, session, shard_excerpts):
    passage = prose("passage", 60)
    below_threshold = prose("almost", 34)
    at_threshold = prose("exact", 35)
    edited = prose("base", 300).split()
    edited[100] = edited[130] = edited[200] = "ñandú"
    texts = [
        *(
            f"{prose(i, i)} {passage} {prose(-i - 1, 9)} {below_threshold} end{i}"
            for i in range(40)
        ),
        prose("base", 300),
        " \n\t".join(edited),
        f"{at_threshold} between {at_threshold}",
        prose("cycle", 7).join([" "] * 30),
        f"{prose('long', 30_000)}\n{passage}",
    ]
    assert_matches_brute_force(
        request.getfixturevalue(session), with_edge_case_rows(texts), 35, shard_excerpts
    )


@pytest.mark.parametrize("window", [1, 7])
def test_small_vocabulary_matches_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, prose(doc_id, rng.randrange(60), 3) + f" own{doc_id}")
        for doc_id in range(50)
    ]
    assert_matches_brute_force(spark, rows, window, 20)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", SUBSTRING_DEDUP_SQL
    )
    assert as_multiset(substring_dedup(spark, sample_dir)) == as_multiset(
        expected.fetchall()
    )
