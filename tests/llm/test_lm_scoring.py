"""Tests lattice marginals against exhaustive segmentation, and document scores against a reference implementation."""

import math
import struct
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from claimdesk.llm.jobs import SCORING_VOCABULARY, lm_scoring
from claimdesk.llm.lattice import Lattice, PieceTrie, read_vocabulary
from claimdesk.llm.lm_scoring import score_documents
from tests.llm.corpus import (
    documents,
    lower_ascii,
    prose,
    tokenizer_file,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)
from tests.tables import read_rows

PIECES = [
    b" ",
    b"a",
    b"b",
    b"\xc3",
    b"\xb1",
    b"\xff",
    b" a",
    b"ab",
    b"bab",
    "añ".encode(),
    b"aa",
]
WEIGHTS = np.log(np.arange(1, len(PIECES) + 1) / 66)


def encode_word(word):
    return b" " + word.encode() if word else b"\xff"


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def log10_marginal(word, weights):
    data, log_alpha = encode_word(word), [0.0]
    for end in range(1, len(data) + 1):
        log_probs = [
            log_alpha[start] + weights[data[start:end]]
            for start in range(max(end - 48, 0), end)
            if data[start:end] in weights
        ]
        log_alpha.append(np.logaddexp.reduce(log_probs))
    return log_alpha[-1] / math.log(10)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text("abñ", max_size=7), min_size=1, max_size=5))
def test_lattice_sums_over_all_segmentations(words):
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for count, word in enumerate(words, start=1):
        paths = [
            (path, math.exp(WEIGHTS[path].sum()))
            for path in segmentations(encode_word(word))
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(expected_counts, path, count * probability / likelihoods[-1])
    lattice = Lattice(pa.array(["skipped", *words]).slice(1), PieceTrie(PIECES))
    assert lattice.log_likelihoods(WEIGHTS) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_uses(
        WEIGHTS, np.arange(1, len(words) + 1)
    ) == pytest.approx(expected_counts)


def test_segmentations_are_weighted_by_unigram_scores(spark, tmp_path):
    def serialize_piece(piece, score, piece_type=1):
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    # A synthetic SentencePiece model, serialized as protobuf. Type 2 is the unknown piece.
    piece_probs = {"▁": 0.1, "a": 0.2, "b": 0.15, "▁a": 0.25, "ab": 0.3, "z": 1e-9}
    path = tmp_path / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(
            serialize_piece(piece, math.log(p)) for piece, p in piece_probs.items()
        )
    )
    actual = score_documents(
        documents(spark, [(1, "AB")]), str(path), adaptation_steps=0
    ).first()
    word_prob = 0.1 * 0.2 * 0.15 + 0.25 * 0.15 + 0.1 * 0.3
    eos_prob = 1e-9
    assert actual.score == pytest.approx(math.log10(word_prob * eos_prob))


@pytest.mark.parametrize(
    ("session", "broadcast_bytes"), [("spark", 1 << 20), ("large_spark", 300)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    request, session, broadcast_bytes
):
    spark = request.getfixturevalue(session)
    path = tokenizer_file(SCORING_VOCABULARY)
    rows = with_edge_case_rows(
        [prose(1, 40, 30), prose(2, 40, 60), prose(3, 30_000, 90)]
    )
    tokenized_docs = [[*split_words(lower_ascii(text)), ""] for _, text in rows]
    held_out = [doc_id is not None and doc_id % 3 == 2 for doc_id, _ in rows]
    train_counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    weights = dict(zip(*read_vocabulary(path)))
    log_marginals = {
        token: log10_marginal(token, weights) for token in set().union(*tokenized_docs)
    }

    def build_expected_row(doc_id, is_held_out, tokens):
        baseline_score = sum(
            math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token in tokens
        )
        num_known = sum(token in train_counts for token in tokens)
        return (
            doc_id,
            is_held_out,
            len(tokens),
            num_known,
            train_counts.total(),
            baseline_score,
            sum(map(log_marginals.get, tokens)),
        )

    docs_df = with_clashing_columns(documents(spark, rows))
    actual_df = score_documents(
        docs_df,
        path,
        col("doc_id") % 3 == 2,
        adaptation_steps=0,
        broadcast_bytes=broadcast_bytes,
    )
    expected = map(
        build_expected_row, (row[0] for row in rows), held_out, tokenized_docs
    )
    sorted_results = (
        sorted(result, key=lambda row: (str(row[0]), row[2]))
        for result in (actual_df.collect(), expected)
    )
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:]
        )


def test_adaptation_uses_only_training_documents(spark):
    def score_training_doc(held_out_text, steps):
        docs_df = documents(spark, [(1, prose(1, 20_000, 50)), (2, held_out_text)])
        scores_df = score_documents(
            docs_df,
            tokenizer_file(SCORING_VOCABULARY),
            col("doc_id") == 2,
            adaptation_steps=steps,
        )
        return scores_df.filter("doc_id = 1").first().score

    adapted_score = score_training_doc("short", 1)
    assert adapted_score == pytest.approx(
        score_training_doc("other words " * 5000, 1)
    ) and adapted_score > score_training_doc("short", 0)


def test_handles_empty_corpus_or_training_set(spark):
    path = tokenizer_file(SCORING_VOCABULARY)
    assert score_documents(documents(spark, []), path).isEmpty()
    row = score_documents(documents(spark, [(1, "two words")]), path, lit(True)).first()
    assert row[:6] == (1, True, 3, 0, 0, 0) and -100 < row.score < 0


def test_high_quality_held_out_documents_score_higher(spark, sample_dir):
    rows_by_id = {row.doc_id: row for row in lm_scoring(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
        for row in rows_by_id.values()
    )
    labelled = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in read_rows(sample_dir, "labels")
    ]
    low_quality_score, high_quality_score = (
        mean(
            row.score / row.n_tokens
            for label, row in labelled
            if row.held_out and label == quality
        )
        for quality in (0, 1)
    )
    assert high_quality_score > low_quality_score
