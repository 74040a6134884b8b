"""Pack document pieces into training sequences without splitting them further.

Only the length histogram is collected to the driver. The packing patterns planned from it define an
ordered list of slots for each length, and each piece is assigned a slot by its rank within that length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimdesk.llm.batches import lengths_to_offsets
from claimdesk.llm.packing_patterns import Pattern, plan_patterns
from claimdesk.llm.tables import materialise_with_row_ids, unpack_struct
from claimdesk.session import shuffle_partitions

_MIN_PIECES_PER_SHARD = 256


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    Sequence IDs start at 0, and each sequence is filled contiguously from offset 0. Every piece gets
    its own slot, including duplicate rows. Raises ``ValueError`` if any length is null or out of range.
    """
    rows = materialise_with_row_ids(
        pieces.select(struct("*").alias("row"), "length"), "number"
    )
    histogram = _compute_length_histogram(rows, capacity)
    broadcast_slots = rows.sparkSession.sparkContext.broadcast(
        _build_slots(plan_patterns(histogram))
    )
    rank_offsets = lengths_to_offsets(histogram)

    @arrow_udf("sequence_id long, offset long")
    def assign_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        start_ranks, run_sizes, start_sequence_ids, offsets = broadcast_slots.value
        lengths = lengths.to_numpy()
        global_ranks = rank_offsets[lengths] + ranks.to_numpy()
        run_index = np.searchsorted(start_ranks, global_ranks, "right") - 1
        repeat_index, position_in_run = np.divmod(
            global_ranks - start_ranks[run_index], run_sizes[run_index]
        )
        slot_arrays = [
            start_sequence_ids[run_index] + repeat_index,
            offsets[run_index] + position_in_run * lengths,
        ]
        return pa.StructArray.from_arrays(slot_arrays, ["sequence_id", "offset"])

    num_shards = min(
        shuffle_partitions(rows),
        math.ceil(histogram.max() / _MIN_PIECES_PER_SHARD) or 1,
    )
    assigned = _rank_within_length(rows, num_shards).withColumn(
        "place", assign_slots("length", "rank")
    )
    return unpack_struct(
        assigned,
        "row",
        sequence_id=col("place.sequence_id"),
        offset=col("place.offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token IDs in offset order, returning ``sequence_id, ids, doc_ids, offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _compute_length_histogram(rows: DataFrame, capacity: int) -> np.ndarray:
    length_bucket = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in rows.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_slots(plan: list[tuple[Pattern, int]]) -> tuple[np.ndarray, ...]:
    """Return the start rank, piece count, first sequence ID and offset of every pattern run, sorted by length."""
    runs, sequence_id = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length, run_size in pattern:
            runs.append((length, sequence_id, offset, run_size, repeats))
            offset += length * run_size
        sequence_id += repeats
    _, start_sequence_ids, offsets, run_size, repeats = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return lengths_to_offsets(run_size * repeats), run_size, start_sequence_ids, offsets


def _rank_within_length(rows: DataFrame, num_shards: int) -> DataFrame:
    """Add each piece's ``rank`` within its length. To avoid skew, rank per shard and then add the shard's offset."""
    sharded = rows.withColumn("shard", pmod(xxhash64("number"), lit(num_shards)))
    shard_sizes = sharded.groupBy("length", "shard").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("number")) - 1
    )
    shard_offsets = shard_sizes.select(
        "length", "shard", preceding_count.alias("before")
    )
    # Ranking already shuffles by length and shard, so the join shares that shuffle.
    return sharded.join(shard_offsets, ["length", "shard"], "left").withColumn(
        "rank", col("before") + local_rank
    )
