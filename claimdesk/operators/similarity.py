"""An exact similarity join for edit distances up to 2 that avoids a cross join.

Each known string is split into segments. Two edits affect at most two segments, so the text before,
between and after them is unchanged in a misspelling, with the middle shifted by at most one position.
Each pair of segments yields a signature (a blocking key), and only strings that share one are compared.
This extends the partition filter of Li et al., "Pass-Join" (2011), from one matching segment to all
but two, so that a common prefix such as BANCO does not produce a large block.

Strings that differ only in a serial number can still produce an oversized block. Instead of being
compared, such a block is split recursively on the two segments excluded from its signature, until it
is small enough or its strings differ in at most two characters.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    length,
    levenshtein,
    lit,
    substring,
    when,
    xxhash64,
)

from claimdesk.operators.combine import union_by_name
from claimdesk.operators.joins import lookup
from claimdesk.session import shuffle_partitions
from claimdesk.sinks.scratch import checkpoint_to_scratch

MAX_DISTANCE = 2

# Splitting a block costs about as much as this many comparisons per probe.
MAX_BLOCK_SIZE = 200

_SEGMENTS = 8
_ALL_LENGTH_DELTAS = list(product((-1, 0, 1), repeat=2))


def fuzzy_join(
    probes: DataFrame, known: DataFrame, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Join the distinct strings in the ``probe`` and ``known`` columns that are within `MAX_DISTANCE` edits.

    Returns the columns of both tables plus ``distance``. The result may contain duplicate pairs.
    """
    probes = probes.withColumns({"open": col("probe"), "signature": lit(0)})
    known = known.withColumns({"open": col("known"), "signature": lit(0)})
    candidates = []
    while True:
        probes = _refine_signatures(probes, _ALL_LENGTH_DELTAS)
        known = _refine_signatures(known, [(0, 0)])
        block_sizes = (
            known.filter(length("open") > MAX_DISTANCE).groupBy("signature").count()
        )
        oversized = checkpoint_to_scratch(
            block_sizes.filter(col("count") > max_block_size).select("signature")
        )
        comparable = lookup(
            known, oversized, "signature", "anti", spread_by="known", measure=False
        )
        probe_side = probes.drop("open")
        known_side = comparable.drop("open")
        candidates.append(
            lookup(
                probe_side,
                known_side,
                "signature",
                "inner",
                spread_by="probe",
                may_broadcast=False,
            )
        )
        if oversized.isEmpty():
            break
        probes = checkpoint_to_scratch(
            lookup(
                probes, oversized, "signature", "semi", spread_by="probe", measure=False
            )
        )
        known = checkpoint_to_scratch(
            lookup(
                known, oversized, "signature", "semi", spread_by="known", measure=False
            )
        )
    distance = levenshtein("probe", "known", MAX_DISTANCE)
    return (
        union_by_name(*candidates)
        .drop("signature")
        .withColumn("distance", distance)
        .filter(col("distance") >= 0)
    )


def _refine_signatures(
    df: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Refine each row's ``signature`` for every pair of segments in ``open`` and every pair of length deltas.

    The text of those two segments becomes the new value of ``open``.
    """
    variant_structs = ", ".join(
        f"struct({first}, {second}, {first_delta}, {second_delta})"
        for first, second in combinations(range(_SEGMENTS), 2)
        for first_delta, second_delta in length_deltas
        # Adjacent segments have no text between them, so only the sum of their length deltas matters.
        if second > first + 1 or 0 <= first_delta - second_delta <= 1
    )
    variants = (
        df.repartition(shuffle_partitions(df), "signature", "open")
        .withColumn("size", length("open"))
        .select(
            "*",
            expr(f"inline(array({variant_structs}))").alias(
                "first", "second", "first_growth", "second_growth"
            ),
        )
    )
    first = col("first")
    second = col("second")
    shift = col("first_growth")
    total_delta = shift + col("second_growth")
    original_size = col("size") - total_delta

    def get_offset(segment: Column) -> Column:
        return floor(original_size * segment / _SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substring("open", start + 1, end - start)

    first_start = get_offset(first)
    first_end = get_offset(first + 1) + shift
    second_start = get_offset(second) + shift
    second_end = get_offset(second + 1) + total_delta
    unchanged = [
        slice_text(lit(0), first_start),
        slice_text(first_end, second_start),
        slice_text(second_end, col("size")),
    ]
    both_segments = concat(
        slice_text(first_start, first_end), slice_text(second_start, second_end)
    )
    refined_columns = {
        "signature": xxhash64("signature", original_size, first, second, *unchanged),
        "open": when(
            second == first + 1, slice_text(first_start, second_end)
        ).otherwise(both_segments),
    }
    return (
        variants.filter(original_size >= 0)
        .withColumns(refined_columns)
        .select(*df.columns)
    )
