"""Tests that each corpus pipeline stage handles injected defects and leaves clean documents unchanged."""

import pyarrow as pa

import corpus_pipeline
from claimdesk.llm.tables import materialise, read_corpus
from tests.llm.corpus import (
    documents,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
    write_table,
)
from tests.plans import collect_shuffle_stats
from tests.tables import as_multiset

LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
DOCUMENTS_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def test_each_stage_produces_expected_output(spark, tmp_path):
    passage = prose("passage", 60)
    long_text = prose("long", 20_000, 10**6)
    clean_texts = [prose(seed, 60) for seed in range(260)]
    injected_docs = {
        1000: " ".join(f"{word}###" for word in prose("junk", 80).split()),
        1001: clean_texts[5],
        1002: long_text,
        1003: f"{long_text} more",
        1004: f"{prose('before', 70)}\n{passage}",
        1005: passage,
    }
    write_table(
        tmp_path,
        "labels",
        LABELS_SCHEMA,
        [*((doc_id, 1, 0) for doc_id in range(260)), (1000, 0, None)],
    )
    rows = [*with_edge_case_rows(clean_texts), *injected_docs.items()]
    docs_df = with_clashing_columns(documents(spark, rows))
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, packed = stage_outputs

    unchanged = [
        *enumerate(clean_texts),
        (None, prose("null id", 70)),
        (0, prose("same id", 70)),
        (1002, long_text),
    ]
    with_passage = [(1004, injected_docs[1004]), (1005, passage)]
    duplicates = [
        (1, clean_texts[1]),
        (1001, clean_texts[5]),
        (1003, injected_docs[1003]),
    ]
    assert as_multiset([row[:2] for row in filtered]) == as_multiset(
        unchanged + with_passage + duplicates
    )
    assert as_multiset([row[:2] for row in deduplicated]) == as_multiset(
        unchanged + with_passage
    )
    assert as_multiset([row[:2] for row in trimmed]) == as_multiset(
        [*unchanged, (1004, prose("before", 70) + "\n")]
    )
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert set(mixed) < set(trimmed) and max(as_multiset(mixed).values()) > 1
    assert as_multiset([row[:1] for row in packed if row.piece == 0]) == as_multiset(
        [row[:1] for row in mixed]
    )
    assert sum(row.length for row in packed) > sum(
        len(split_words(row.text)) for row in mixed
    )


def test_passage_deduplication_shuffles_documents_once(large_spark, sample_dir):
    docs_df = read_corpus(large_spark, sample_dir, "documents")
    shuffles = collect_shuffle_stats(
        corpus_pipeline.cut_repeated_passages(large_spark, docs_df, sample_dir)
    )
    assert [row_count for _, row_count in shuffles].count(docs_df.count()) == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.isEmpty()
