"""Tests for SimHash fingerprints and clustering against a brute-force reference."""

import random
from itertools import combinations_with_replacement

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from claimdesk.llm.simhash import build_band_masks, cluster_by_simhash
from tests.brute_force import min_connected_members
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    lower_ascii,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
    split_words,
)
from tests.tables import as_multiset


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous by one word, so the first and last match only transitively."""
    rng = random.Random(seed)
    words = prose(seed, 300).split()
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


@given(st.integers(0, 10**12), st.integers(0, 8), st.data())
def test_fingerprints_within_hamming_radius_share_a_band(num_docs, radius, data):
    diff_bits = sum(
        1 << bit for bit in data.draw(st.sets(st.integers(0, 63), max_size=radius))
    )
    masks = build_band_masks(num_docs, radius, 1000)
    assert max(masks) < 2**64 and any(diff_bits & mask == 0 for mask in masks)


def test_band_masks_scale_to_tens_of_billions_of_documents():
    masks = build_band_masks(30 * 10**9, 4, 16_384)
    assert len(masks) <= 35 and min(mask.bit_count() for mask in masks) >= 21


@pytest.mark.parametrize(
    ("session", "tile_size", "band_size"),
    [("spark", 4096, 16_384), ("large_spark", 2, 40)],
)
def test_clusters_match_brute_force(request, session, tile_size, band_size):
    texts = [
        *make_near_duplicate_chain(1, 70),
        *make_near_duplicate_chain(2, 40),
        *["Same THING again"] * 60,
        "same thing\nagain",
    ]
    rows = with_edge_case_rows(
        [
            *texts,
            "a b c d e",
            prose(3, 20_000),
            *(prose(seed, 30) for seed in range(10, 40)),
        ]
    )
    fingerprints = [fingerprint(text) for _, text in rows]
    pairs = combinations_with_replacement(set(fingerprints), 2)
    roots = min_connected_members(
        pair for pair in pairs if (pair[0] ^ pair[1]).bit_count() <= 4
    )
    assert any((fp ^ root).bit_count() > 4 for fp, root in roots.items())

    def min_doc_id(fp):
        return min(
            (
                doc_id
                for (doc_id, _), other in zip(rows, fingerprints)
                if roots[other] == roots[fp] and doc_id is not None
            ),
            default=None,
        )

    docs_df = with_clashing_columns(documents(request.getfixturevalue(session), rows))
    clusters_df = cluster_by_simhash(docs_df, tile_size=tile_size, band_size=band_size)
    assert set(CLASHING_COLUMNS) < set(clusters_df.columns)
    expected = [
        (row[0], f"{fp:016x}", min_doc_id(fp)) for row, fp in zip(rows, fingerprints)
    ]
    assert as_multiset(
        clusters_df.select("doc_id", "fingerprint", "component_id")
    ) == as_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
