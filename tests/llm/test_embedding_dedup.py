"""Tests that the quantised prefilter has no false negatives and clusters match a brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from claimdesk.llm import embedding_dedup as module
from claimdesk.llm.embedding_dedup import (
    cluster_embeddings,
    quantise,
    find_candidate_blocks,
    build_spanning_edges,
    l2_normalize,
)
from claimdesk.llm.jobs import embedding_dedup
from claimdesk.llm.tiles import tile_pairs
from claimdesk.session import literal_rows
from tests.brute_force import min_connected_members
from tests.tables import as_multiset, read_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_near_threshold_vectors(seed, count, dim):
    """Generate vectors with pairwise cosine similarities around 0.95."""
    rng = np.random.default_rng(seed)
    return l2_normalize(rng.normal(size=(1, dim))) + rng.normal(
        size=(count, dim)
    ) * math.sqrt(0.06 / dim)


def brute_force_groups(rows):
    def normalize(vector):
        is_valid = (
            vector
            and None not in vector
            and all(map(math.isfinite, vector))
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else np.empty(0)

    unit_vectors = [normalize(vector) for _, vector in rows]
    neighbors = [
        {
            i,
            *(
                j
                for j, right in enumerate(unit_vectors)
                if len(left) == len(right) and left @ right >= 0.95
            ),
        }
        for i, left in enumerate(unit_vectors)
    ]
    roots = min_connected_members(neighbors)
    for i, (vec_id, _) in enumerate(rows):
        ids = [
            row[0]
            for j, row in enumerate(rows)
            if roots[j] == roots[i] and row[0] is not None
        ]
        yield vec_id, len(neighbors[i]) - 1, min(ids, default=None), vec_id == min(
            ids, default=None
        )


@pytest.mark.parametrize("size", [2, 64, 1500])
def test_prefilter_keeps_all_matches_and_prunes_dissimilar_pairs(size):
    unit_vectors = l2_normalize(
        np.vstack([make_near_threshold_vectors(seed, 100, size) for seed in range(3)])
    )
    cosines, (possible, certain) = unit_vectors @ unit_vectors.T, np.zeros(
        (2, 300, 300), bool
    )
    for block in find_candidate_blocks(
        quantise(unit_vectors), quantise(unit_vectors), 0.95, same=True
    ):
        possible[block.lines], certain[block.lines] = block.possible, block.certain
    assert possible[np.triu(cosines >= 0.95, 1)].all() and not np.tril(possible).any()
    assert cosines[possible].min() > 0.9
    assert (cosines[certain] >= 0.95).all() and certain[
        np.triu(cosines > 0.98, 1)
    ].all()


@pytest.mark.parametrize("density", [0, 0.002, 0.01, 1])
def test_spanning_edges_are_sparse_and_preserve_connected_components(density):
    def find_components(edges):
        return min_connected_members([set(map(int, edge)) for edge in edges])

    adjacency = np.random.default_rng(1).random((30, 400)) < density
    actual = build_spanning_edges(adjacency, np.arange(30), np.arange(30, 430))
    assert len(actual) <= 400 + math.comb(30, 2)
    assert find_components(zip(*actual.to_pydict().values())) == find_components(
        np.argwhere(adjacency) + [0, 30]
    )


def test_each_tile_pair_occurs_once_and_load_is_balanced(spark):
    counts_df = literal_rows(
        spark,
        [(num_tiles, num_tiles) for num_tiles in (1, 2, 7, 8)],
        "cell int, tiles long",
    )
    pairs = tile_pairs(
        counts_df.selectExpr("cell", "cell AS other"), counts_df
    ).collect()
    for num_tiles in (1, 2, 7, 8):
        cell_pairs = [
            (left.tile, right.tile) for left, right in pairs if left.cell == num_tiles
        ]
        assert sorted(map(tuple, map(sorted, cell_pairs))) == list(
            combinations_with_replacement(range(num_tiles), 2)
        )
        assert all(
            max(Counter(side).values()) <= num_tiles // 2 + 1
            for side in zip(*cell_pairs)
        )


def test_high_dimensional_vectors_use_smaller_tiles_and_dense_cluster_keeps_all_edges(
    spark, monkeypatch
):
    tile_counts = []
    monkeypatch.setattr(module, "_TILE_NUMBERS", 200 * 32)
    monkeypatch.setattr(
        module,
        "tile_pairs",
        lambda cells, counts: tile_counts.append(counts) or tile_pairs(cells, counts),
    )
    rng = np.random.default_rng(2)
    vectors = [
        *(1 + rng.normal(size=(400, 32)) / 7),
        *rng.normal(size=(50, 32)),
        *rng.normal(size=(250, 4)),
    ]
    rows = [(vec_id, vector.tolist()) for vec_id, vector in enumerate(vectors)]
    assert as_multiset(
        cluster_embeddings(literal_rows(spark, rows, VECTORS_SCHEMA))
    ) == as_multiset(list(brute_force_groups(rows)))
    assert dict(tile_counts[0].collect()) == {32: 3, 4: 1}


@pytest.mark.parametrize(
    ("session", "tile_size"), [("spark", 4096), ("large_spark", 16)]
)
def test_clusters_match_brute_force(request, session, tile_size):
    near_threshold = [
        vector
        for seed in range(12)
        for vector in make_near_threshold_vectors(seed, 1 + seed, 16).tolist()
    ]
    arc = [[math.cos(step / 4), math.sin(step / 4)] for step in range(8)]
    boundary_cases = [
        [1, 0, 0],
        *(
            [cosine, sign * math.sqrt(1 - cosine**2), 0]
            for sign, cosine in ((1, 0.95 + 1e-12), (-1, 0.95 - 1e-12))
        ),
    ]
    edge_cases = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e300, 0.0],
        [1e-300, 0.0],
    ]
    rows = list(
        enumerate(
            [
                *near_threshold,
                *[near_threshold[-1]] * 40,
                *arc,
                *boundary_cases,
                *edge_cases,
            ]
        )
    )
    rows += [rows[0], (1, [5.0]), (None, [-5.0]), (None, arc[0]), (None, None)]
    vectors_df = literal_rows(request.getfixturevalue(session), rows, VECTORS_SCHEMA)
    actual_df = cluster_embeddings(
        vectors_df.withColumn("node", vectors_df["vec_id"]), tile_size=tile_size
    )
    assert as_multiset(actual_df) == as_multiset(list(brute_force_groups(rows)))


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(literal_rows(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_job_matches_brute_force(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(sample_dir, "embeddings")
    ]
    assert as_multiset(embedding_dedup(spark, sample_dir)) == as_multiset(
        list(brute_force_groups(rows))
    )
