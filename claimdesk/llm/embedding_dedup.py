"""Near-duplicate clustering of embeddings by exact cosine similarity, computed mostly on 8-bit codes.

Each unit vector ``u`` is quantised to integer codes times a step size, and the norm ``e`` of the
quantisation error is stored. By Cauchy-Schwarz, the dot product of two quantised vectors is within
``e1 + e2 + e1 * e2`` of their cosine similarity. Tiles of codes are multiplied pairwise, and only vectors
that this bound cannot prune are fetched at full precision. Pairs for which the bound is inconclusive
are then recomputed in double precision.

Identical vectors are deduplicated before comparison. Each task reduces a boolean adjacency matrix to
neighbour counts and a spanning forest, so the pairs in a large cluster are never enumerated. Full
recall has a cost: the number of tile products is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    least,
    lit,
    size,
    transform,
)

from claimdesk.llm.tables import materialise, materialise_with_row_ids
from claimdesk.llm.tiles import (
    EDGES_PER_BATCH,
    tile_counts,
    tile_pairs,
    build_tiles,
    with_components,
    with_tile,
)
from claimdesk.operators.components import make_contraction_task
from claimdesk.operators.joins import lookup

THRESHOLD = 0.95
TILE_SIZE = 4096

_QUANTISATION_LEVELS = 127
_ROWS_PER_BLOCK = 128
# Each tile is stored in one row, so high-dimensional vectors get smaller tiles: about 16 MB in double precision.
_TILE_NUMBERS = 1 << 21
# Allows for single-precision rounding error in the bound itself, which is under 2e-7.
_TOLERANCE = 1e-6
_SIDES = ("left", "right")
_FULL_PRECISION_COLUMNS = ["node", "copies", "embedding"]


class QuantisedVectors(NamedTuple):
    """Quantised unit vectors, where vector ``i`` is within ``errors[i]`` of ``steps[i] * codes[i]``."""

    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray


class CandidateBlock(NamedTuple):
    """Left row indices (``lines``) with masks of the right rows that possibly or certainly meet the threshold."""

    lines: np.ndarray
    possible: np.ndarray
    certain: np.ndarray


def cluster_embeddings(
    vectors: DataFrame, threshold: float = THRESHOLD, *, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Cluster rows by linking ``embedding`` values with a cosine similarity of at least ``threshold``.

    Returns ``vec_id, n_links, component_id, kept`` for every row. ``component_id`` is the minimum id in
    the connected component, and rows with that id are kept. Vectors that are null, empty or zero, or
    contain a null or non-finite value, are never linked. Vectors of different dimensions are never
    linked to each other. Duplicate rows count as separate, linked vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    embeddings = vectors.select("vec_id", "embedding")
    is_valid = _is_valid_vector(col("embedding"))
    by_embedding = embeddings.filter(is_valid).groupBy("embedding")
    nodes = materialise_with_row_ids(
        by_embedding.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id")),
        "node",
    )

    edges_and_counts = materialise(_build_similarity_edges(nodes, threshold, tile_size))
    neighbour_counts = edges_and_counts.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    star_edges = edges_and_counts.filter(col("parent").isNotNull()).select(
        "node", "parent"
    )
    components = with_components(
        nodes.select("node", "first_id").join(neighbour_counts, "node", "left"),
        star_edges,
    )
    components = nodes.drop("first_id").join(components, "node")

    clustered = lookup(
        embeddings.filter(is_valid),
        components,
        "embedding",
        spread_by="vec_id",
        measure=False,
    ).select(
        "vec_id",
        (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        "component_id",
    )
    result = clustered.union(
        embeddings.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    steps = np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS
    codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, steps, np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
    )


def find_candidate_blocks(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float, same: bool
) -> Iterator[CandidateBlock]:
    """Yield candidate pairs between two quantised tiles, in blocks of left rows.

    Set ``same`` when comparing a tile with itself, to consider only pairs above the diagonal.
    """
    # Dot products of codes are integers that these float types represent exactly, and floats allow fast BLAS calls.
    dtype = (
        np.float32
        if left.codes.shape[1] * _QUANTISATION_LEVELS**2 < 1 << 24
        else np.float64
    )
    right_codes_t = right.codes.T.astype(dtype)
    right_steps = right.steps.astype(dtype)
    for start in range(0, len(left.codes), _ROWS_PER_BLOCK):
        block = slice(start, start + _ROWS_PER_BLOCK)
        products = left.codes[block].astype(dtype) @ right_codes_t
        products *= right_steps
        if same:
            products[np.tri(*products.shape, start, dtype=bool)] = -np.inf
        upper_bounds = products.max(axis=1) * left.steps[block] + _error_bound(
            left.errors[block], right.errors.max()
        )
        if len(row_indices := start + np.flatnonzero(upper_bounds >= threshold)):
            excess = (
                products[row_indices - start] * left.steps[row_indices, None]
                - threshold
            )
            margin = _error_bound(left.errors[row_indices, None], right.errors)
            yield CandidateBlock(row_indices, excess >= -margin, excess >= margin)


def build_spanning_edges(
    adjacency: np.ndarray, lines: np.ndarray, columns: np.ndarray
) -> pa.RecordBatch:
    """Reduce an adjacency matrix to a small edge list with the same connected components.

    ``lines`` and ``columns`` are the node ids of the matrix rows and columns. Each linked column gets
    an edge to one of its rows, and rows that share a column get an edge between them.
    """
    has_edge = adjacency.any(axis=0)
    weights = adjacency.astype(np.float32)
    src_rows, dst_rows = np.nonzero(np.triu(weights @ weights.T, 1))
    parents = np.concatenate((adjacency.argmax(axis=0)[has_edge], src_rows))
    return pa.record_batch(
        {
            "node": np.concatenate((columns[has_edge], lines[dst_rows])),
            "parent": lines[parents],
        }
    )


def _error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error * (1 + right_error) + (right_error + _TOLERANCE)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda x: x != 0), lit(False))


def _build_similarity_edges(
    nodes: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return ``node`` rows with either a ``parent`` in the same component or a partial neighbour count (``partners``)."""
    nodes_with_dim = nodes.withColumn("cell", size("embedding"))
    counts = tile_counts(
        nodes_with_dim, least(lit(tile_size), ceil(_TILE_NUMBERS / col("cell")))
    )
    tiles = build_tiles(nodes_with_dim, counts, _FULL_PRECISION_COLUMNS)
    quantised_schema = "codes binary, steps array<double>, errors array<double>"
    tiles = materialise(
        tiles.mapInArrow(
            _quantise_batches, f"{tiles.schema.toDDL()}, {quantised_schema}"
        )
    )

    pairs = tile_pairs(counts.select("cell", col("cell").alias("other")), counts)
    for side in _SIDES:
        pairs = with_tile(pairs, tiles, side, QuantisedVectors._fields)
    schema = f"{pairs.select(*_SIDES).schema.toDDL()}, left_rows array<long>, right_rows array<long>"
    pairs = pairs.mapInArrow(
        lambda batches: (
            _filter_candidate_tiles(batch, threshold) for batch in batches
        ),
        schema,
    )

    for side in _SIDES:
        candidate_cols = {
            f"{side}_{name}": _take_elements(f"{side}_{name}", f"{side}_rows")
            for name in _FULL_PRECISION_COLUMNS
        }
        pairs = with_tile(pairs, tiles, side, _FULL_PRECISION_COLUMNS).withColumns(
            candidate_cols
        )
    contract_edges = make_contraction_task(EDGES_PER_BATCH)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_struct_array():
                ids = [pair[f"{side}_node"].values.to_numpy() for side in _SIDES]
                neighbour_counts = [np.zeros_like(side) for side in ids]
                for star_edges in contract_edges(
                    _verify_candidates(pair, ids, neighbour_counts, threshold)
                ):
                    yield star_edges.append_column(
                        "partners", pa.nulls(len(star_edges), pa.int64())
                    )
                node_ids = np.concatenate(ids)
                parents = pa.nulls(len(node_ids), pa.int64())
                yield pa.record_batch(
                    {
                        "node": node_ids,
                        "parent": parents,
                        "partners": np.concatenate(neighbour_counts),
                    }
                )

    return pairs.mapInArrow(verify_batches, "node long, parent long, partners long")


def _take_elements(values_col: str, indices_col: str) -> Column:
    return transform(indices_col, lambda index: col(values_col)[index])


def _matrix(vectors: pa.ListScalar) -> np.ndarray:
    return l2_normalize(vectors.values.flatten().to_numpy().reshape(len(vectors), -1))


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes, steps, errors = zip(
            *(quantise(_matrix(vectors)) for vectors in batch["embedding"])
        )
        batch = batch.append_column(
            "codes", pa.array([tile.tobytes() for tile in codes])
        )
        yield batch.append_column("steps", pa.array(steps)).append_column(
            "errors", pa.array(errors)
        )


def _filter_candidate_tiles(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return the tile pairs that may contain a match, with the candidate row indices on each side."""

    def decode_tile(pair: pa.StructScalar, side: str) -> QuantisedVectors:
        steps, errors = (
            pair[f"{side}_{name}"].values.to_numpy() for name in ("steps", "errors")
        )
        codes = np.frombuffer(pair[f"{side}_codes"].as_buffer(), np.int8)
        return QuantisedVectors(codes.reshape(len(steps), -1), steps, errors)

    candidate_rows = {side: [] for side in _SIDES}
    for pair in batch.to_struct_array():
        left = decode_tile(pair, "left")
        right = decode_tile(pair, "right")
        same_tile = pair["left"].as_py() == pair["right"].as_py()
        left_mask = np.zeros(len(left.steps), bool)
        right_mask = left_mask if same_tile else np.zeros(len(right.steps), bool)
        for row_indices, possible, _ in find_candidate_blocks(
            left, right, threshold, same_tile
        ):
            left_mask[row_indices] |= possible.any(axis=1)
            right_mask |= possible.any(axis=0)
        candidate_rows["left"].append(np.flatnonzero(left_mask))
        candidate_rows["right"].append(np.flatnonzero(right_mask))
    pairs = batch.select(_SIDES)
    for side in _SIDES:
        pairs = pairs.append_column(
            f"{side}_rows", pa.array(candidate_rows[side], pa.list_(pa.int64()))
        )
    return pairs.filter([len(indices) > 0 for indices in candidate_rows["left"]])


def _verify_candidates(
    pair: pa.StructScalar,
    ids: list[np.ndarray],
    partners: list[np.ndarray],
    threshold: float,
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for the verified matches between two tiles.

    Adds each vector's neighbour count, including duplicate rows, to ``partners`` in place.
    """
    left, right = (_matrix(pair[f"{side}_embedding"]) for side in _SIDES)
    left_copies, right_copies = (
        pair[f"{side}_copies"].values.to_numpy() for side in _SIDES
    )
    same_tile = pair["left"].as_py() == pair["right"].as_py()
    for row_indices, possible, adjacency in find_candidate_blocks(
        quantise(left), quantise(right), threshold, same_tile
    ):
        undecided = possible & ~adjacency
        for i in np.flatnonzero(undecided.any(axis=1)):
            adjacency[i, undecided[i]] = (
                right[undecided[i]] @ left[row_indices[i]] >= threshold
            )
        partners[0][row_indices] += np.einsum("ij,j->i", adjacency, right_copies)
        partners[1] += np.einsum("ij,i->j", adjacency, left_copies[row_indices])
        yield build_spanning_edges(adjacency, ids[0][row_indices], ids[1])
