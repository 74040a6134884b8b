"""Tests that chunks match the tokenizer's ids and each is packed exactly once into a nearly full sequence."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimdesk.llm.jobs import PACKING_TOKENIZER, sequence_packing
from claimdesk.llm.packing import assemble_sequences, pack_pieces
from claimdesk.llm.packing_patterns import (
    pack_best_fit,
    fit_repeats,
    generate_full_patterns,
    plan_patterns,
    round_repeats,
)
from claimdesk.llm.tokens import Encoder, tokenize_into_chunks
from claimdesk.session import literal_rows
from tests.llm.corpus import (
    documents,
    prose,
    tokenizer_file,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.tables import as_multiset, read_rows


@cache
def tokenizer_and_encoder(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def expected_chunks(text, capacity, name=PACKING_TOKENIZER):
    ids = [
        *tokenizer_and_encoder(name)[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]
    for chunk_index, start in enumerate(range(0, len(ids), capacity)):
        chunk = ids[start : start + capacity]
        yield chunk_index, start, len(chunk), np.array(chunk, "<u4").tobytes()


def count_filled_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def count_planned_sequences(plan):
    return sum(repeats for _, repeats in plan)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(
            st.sampled_from("aAÉßÿΣİ's1.!\x01\u0301\xa0\x1c \n\x0b")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    tokenizer, encoder = tokenizer_and_encoder(PACKING_TOKENIZER)
    (_, ids, offsets), *extra_batches = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        not extra_batches
        and [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        == expected
    )


@settings(deadline=None, max_examples=15)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=30))
def test_plan_assigns_every_chunk_exactly_once(counts):
    planned_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and sum(length * count for length, count in pattern) <= len(
            counts
        )
        for length, count in pattern:
            planned_counts[length] += count * repeats
    assert planned_counts == Counter(dict(enumerate(counts, start=1)))


def test_fitted_patterns_outperform_best_fit_on_adversarial_input():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    assert count_planned_sequences(pack_best_fit(histogram.tolist())) == 11_000
    assert 9000 <= count_planned_sequences(plan_patterns(histogram)) <= 9010


def test_fitted_patterns_cover_most_chunks_of_large_corpus():
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 1, 2_000_000).astype(int).clip(1, 4096)
    )
    histogram = np.bincount(lengths)
    patterns = generate_full_patterns(histogram)
    fitted, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    assert sum(residual) < 0.1 * len(lengths)
    assert (
        count_planned_sequences(fitted + pack_best_fit(residual))
        <= 1.001 * lengths.sum() / 4096
    )


@pytest.mark.parametrize(
    ("session", "name"),
    [("spark", "byte_bpe_50k.json"), ("large_spark", PACKING_TOKENIZER)],
)
def test_packed_sequences_preserve_all_document_tokens(request, session, name):
    spark = request.getfixturevalue(session)
    rows = with_edge_case_rows(
        [prose(1, 30_000), "a " * 63, "a " * 64, *(prose(i, i) for i in range(40))]
    )
    chunks_df = tokenize_into_chunks(
        with_clashing_columns(documents(spark, rows)), tokenizer_file(name), 64, 1
    )
    packed_df = pack_pieces(
        chunks_df.withColumns(
            {"number": chunks_df["piece"], "offset": chunks_df["piece"]}
        ),
        64,
    )
    actual = packed_df.collect()
    assert as_multiset([row[:5] for row in actual]) == as_multiset(
        [
            (doc_id, *chunk)
            for doc_id, text in rows
            for chunk in expected_chunks(text, 64, name)
        ]
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_filled_sequences(actual, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    assert pack_pieces(
        tokenize_into_chunks(
            documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 8, 1
        ),
        8,
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(literal_rows(spark, [(0,), (9,), (None,), (8,)], "length long"), 8)


def test_job_packs_sample_near_optimally(spark, sample_dir):
    rows = sequence_packing(spark, sample_dir).collect()
    expected = [
        (document["doc_id"], *chunk[:3], zlib.crc32(chunk[3]))
        for document in read_rows(sample_dir, "documents")
        for chunk in expected_chunks(document["text"], 4096)
    ]
    assert as_multiset([row[:5] for row in rows]) == as_multiset(expected)
    assert (
        count_filled_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )
