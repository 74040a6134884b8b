"""Shared helpers for tiled near-duplicate search: bounded-size tiles, tile pairs and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimdesk.llm.tables import materialise
from claimdesk.operators.components import component_roots
from claimdesk.operators.joins import lookup
from claimdesk.session import shuffle_partitions

# A task contracts its edges into star graphs whenever it has buffered this many, so raw pairs are never shuffled.
EDGES_PER_BATCH = 500_000


def tile_counts(df: DataFrame, tile_size: int | Column) -> DataFrame:
    """Compute the number of ``tiles`` of about ``tile_size`` rows needed for each ``cell``."""
    return materialise(
        df.groupBy("cell").agg(ceil(count("*") / tile_size).alias("tiles"))
    )


def build_tiles(df: DataFrame, counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash rows into tiles by ``node`` and return one row per ``cell`` and ``tile``, with an array per column."""
    with_counts = lookup(df, counts, "cell", "inner", spread_by="node", measure=False)
    grouped = with_counts.groupBy("cell", pmod(xxhash64("node"), "tiles").alias("tile"))
    tiles = grouped.agg(collect_list(struct(*columns)).alias("members"))
    return tiles.select(
        "cell", "tile", *(col("members")[name].alias(name) for name in columns)
    )


def tile_pairs(cell_pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Generate each tile pair between ``cell`` and ``other`` once, as ``left`` and ``right`` (cell, tile) structs."""
    other_counts = counts.select(
        col("cell").alias("other"), col("tiles").alias("other_tiles")
    )
    left_tiles = cell_pairs.join(counts, "cell").join(other_counts, "other")
    left_tiles = left_tiles.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    # Set the partition count explicitly: these rows are tiny but drive all the work, and AQE would coalesce them.
    left_tiles = left_tiles.repartition(
        shuffle_partitions(counts), "cell", "tile", "other"
    )
    # Within a cell, pair each tile with the next half of the tiles, wrapping around, to balance the load.
    half_count = floor(
        (col("tiles") - (2 * col("tile") >= col("tiles")).cast("int")) / 2
    )
    max_offset = when(col("cell") == col("other"), half_count).otherwise(
        col("other_tiles") - 1
    )
    pairs = left_tiles.withColumn(
        "ahead", explode(sequence("tile", col("tile") + max_offset))
    )
    right = struct(
        col("other").alias("cell"), (col("ahead") % col("other_tiles")).alias("tile")
    )
    return pairs.select(struct("cell", "tile").alias("left"), right.alias("right"))


def with_tile(
    pairs: DataFrame, tiles: DataFrame, side: str, columns: Sequence[str]
) -> DataFrame:
    """Join the tile's columns onto one side of each pair, named ``<side>_<column>``."""
    prefixed_columns = [col(name).alias(f"{side}_{name}") for name in columns]
    # Force a sort-merge join: each row is a whole tile, so Spark's size estimates could wrongly trigger a broadcast.
    return pairs.join(
        tiles.select(struct("cell", "tile").alias(side), *prefixed_columns).hint(
            "merge"
        ),
        side,
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``: the minimum ``node`` and minimum ``first_id`` of each connected component."""
    with_roots = nodes.join(component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = materialise(with_roots)
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(
        with_roots, component_ids, "root", spread_by="node", measure=False
    ).drop("first_id")
