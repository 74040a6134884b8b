"""Near-duplicate clustering with SimHash (Charikar, 2002), using an exact, tiled fingerprint comparison.

Distinct fingerprints are grouped into tiles by popcount. Tiles are compared pairwise by Hamming
distance (XOR and popcount). Pairs of tiles whose popcounts differ by more than the radius cannot
contain a match and are never generated.

This pruning saves only a constant factor, so a large corpus is first partitioned into bands of bounded
expected size. Given ``radius + k`` disjoint bit blocks, two fingerprints within the radius match on at
least ``k`` of them. They therefore share a band for some combination of ``k`` blocks, and no edge is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    format_string,
    lit,
    struct,
)

from claimdesk.functions.text import quoted
from claimdesk.llm.batches import rebatch_by_bytes, concat_ranges, split_words, xxh64
from claimdesk.llm.expressions import text_or_empty
from claimdesk.llm.tables import materialise, repartition_small_input, unpack_struct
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

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TILE_SIZE = 4096
BAND_SIZE = 16_384

_BATCH_BYTES = 2 << 20
_COMPARISONS_PER_BLOCK = 1 << 16
_MAX_BAND_MASKS = 128


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    *,
    tile_size: int = TILE_SIZE,
    band_size: int = BAND_SIZE,
) -> DataFrame:
    """Cluster documents, replacing ``text`` with ``fingerprint``, ``component_id`` and ``group_fingerprint``.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the minimum
    ``doc_id`` in the connected component, or null if all its ids are null. ``group_fingerprint``
    identifies the cluster even when ids are null or duplicated. A text shorter than ``shingle_words``
    is treated as one shingle; a text with no words has fingerprint zero and is clustered as usual.
    ``tile_size`` and ``band_size`` affect performance only, not the result.
    """
    if shingle_words < 1 or not 0 <= radius < 64:
        raise ValueError(
            "a shingle needs a word, and the radius must lie between 0 and 63"
        )
    passthrough = struct(*map(quoted, docs.drop("text").columns)).alias("row")
    texts = repartition_small_input(
        docs.select(passthrough, "doc_id", text_or_empty().alias("text"))
    )
    fingerprinted = materialise(_with_fingerprints(texts, shingle_words))
    nodes = materialise(
        fingerprinted.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components = with_components(
        nodes,
        _build_similarity_edges(nodes.select("node"), radius, tile_size, band_size),
    )
    return unpack_struct(
        lookup(fingerprinted, components, "node", spread_by="doc_id", measure=False),
        "row",
        fingerprint=format_string("%016x", "node"),
        component_id=col("component_id"),
        group_fingerprint=format_string("%016x", "root"),
    )


def build_band_masks(num_fingerprints: int, radius: int, band_size: int) -> list[int]:
    """Build bit masks for bands of about ``band_size``; fingerprints within ``radius`` match under at least one."""
    band_bits = math.ceil(math.log2(max(num_fingerprints / band_size, 1)))
    k = 1
    while (
        k * (64 // (radius + k)) < band_bits
        and math.comb(radius + k + 1, radius) <= _MAX_BAND_MASKS
    ):
        k += 1
    block_bits = min(math.ceil(band_bits / k), 64 // (radius + k))
    block_masks = [(1 << block_bits) - 1 << block_bits * i for i in range(radius + k)]
    return sorted({sum(combination) for combination in combinations(block_masks, k)})


def _with_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its SimHash fingerprint, stored as the signed integer column ``node``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            fingerprints = _majority_bits(
                *_hash_shingles(batch["text"], shingle_words), len(batch)
            )
            yield batch.drop_columns("text").append_column(
                "node", pa.array(fingerprints)
            )

    return texts.mapInArrow(
        fingerprint_batches, texts.drop("text").schema.add("node", "long")
    )


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each shingle and the index of its source text."""
    words = split_words(pc.ascii_lower(texts))
    separator = pa.scalar(" ", texts.type)
    starts = concat_ranges(words.bounds[:-1], np.maximum(words.counts - size + 1, 0))
    shingles = pc.binary_join_element_wise(
        *(words.values.take(starts + offset) for offset in range(size)), separator
    )
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < size))
    short_texts = pc.binary_join(
        pa.ListArray.from_arrays(words.bounds, words.values).take(short_rows), separator
    )
    return xxh64(pa.concat_arrays([shingles, short_texts]), SEED), np.concatenate(
        (words.owners[starts], short_rows)
    )


def _majority_bits(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Compute the bitwise majority of each text's shingle hashes, using a histogram per byte position."""
    bit_weights = (
        2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    )
    fingerprints = np.zeros((num_texts, 8), np.uint8)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            text_indices * 256 + byte_values, minlength=num_texts * 256
        ).reshape(num_texts, 256)
        fingerprints[:, byte_index] = np.packbits(histogram @ bit_weights > 0)
    return fingerprints.view(np.int64).ravel()


def _build_similarity_edges(
    nodes: DataFrame, radius: int, tile_size: int, band_size: int
) -> DataFrame:
    """Return ``(node, parent)`` edges with the same connected components as the full similarity graph."""
    masks = (
        np.array(build_band_masks(nodes.count(), radius, band_size), np.uint64)
        .view(np.int64)
        .tolist()
    )
    banded = nodes.withColumn("mask", explode(lit(masks).cast("array<long>")))
    cell = struct(
        "mask",
        col("node").bitwiseAND(col("mask")).alias("band"),
        bit_count("node").alias("ones"),
    )
    node_cells = banded.select("node", cell.alias("cell"))
    counts = tile_counts(node_cells, tile_size)
    candidate_cells = [
        col("cell").withField("ones", col("cell.ones") + delta)
        for delta in range(radius + 1)
    ]
    pairs = tile_pairs(
        counts.select("cell", explode(array(*candidate_cells)).alias("other")), counts
    )
    tiles = materialise(build_tiles(node_cells, counts, ["node"]))
    pairs = with_tile(
        with_tile(pairs, tiles, "left", ["node"]), tiles, "right", ["node"]
    )
    contract_edges = make_contraction_task(EDGES_PER_BATCH)
    return pairs.select("left_node", "right_node").mapInArrow(
        lambda batches: contract_edges(_find_close_pairs(batches, radius)),
        "node long, parent long",
    )


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(*map(_iter_tile_arrays, batch.columns)):
            block_size = max(_COMPARISONS_PER_BLOCK // len(right), 1)
            for start in range(0, len(left), block_size):
                distances = np.bitwise_count(
                    left[start : start + block_size, None] ^ right
                )
                if distances.min() <= radius:
                    left_indices, right_indices = np.divmod(
                        np.flatnonzero(distances <= radius), len(right)
                    )
                    endpoints = left[start + left_indices].view(np.int64), right[
                        right_indices
                    ].view(np.int64)
                    yield pa.record_batch(list(endpoints), ["node", "parent"])


def _iter_tile_arrays(tiles: pa.ListArray) -> Iterator[np.ndarray]:
    values = tiles.values.to_numpy().view(np.uint64)
    return (values[start:end] for start, end in pairwise(tiles.offsets.to_numpy()))
