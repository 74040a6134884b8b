"""Mix sources to target weights by Poisson resampling, using only native Spark expressions.

A source's sampling rate is its target size divided by its actual size. Each document's copy count is
drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of the
document. Draws are deterministic and independent of other rows, so a large source never has to be
collected in one place and a retried task produces the same result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from claimdesk.llm.expressions import let, text_or_empty, deterministic_uniform
from claimdesk.llm.tables import materialise, unpack_struct
from claimdesk.operators.joins import lookup
from claimdesk.operators.numbering import expand_range

# Beyond this many standard deviations, the Poisson tail mass is negligible at double precision.
_TAIL_STDDEVS = 10
# Above this rate, copies are generated across many tasks instead of in the task that read the document.
_REPARTITION_RATE_THRESHOLD = 100


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled copies in random order, with ``copy`` (0-based), ``copies``, ``rate`` and ``shuffle_key``.

    The expected output size is ``epochs`` times the input's total ``size`` (by default, text bytes
    plus one per document), split across sources by ``weights``. Sources missing from ``weights`` are
    dropped, and weights are renormalized over the sources present in the data. Without ``weights``,
    each source is weighted by its size to the power ``1 / temperature``. Null is treated as a regular
    source. Rows with the same ID and text get the same random draw, and zero-size sources yield no rows.
    """
    if not (
        temperature > 0
        and 0 <= epochs < math.inf
        and all(0 <= w < math.inf for w in (weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    rows = docs.select(
        struct("*").alias("row"),
        col("source").cast("string"),
        (octet_length(text_or_empty()) + 1 if size is None else size)
        .cast("double")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    rates, max_rate = _compute_sampling_rates(rows, weights, temperature, epochs)
    with_rates = lookup(
        rows, rates, "source", "inner", spread_by="draw", null_safe=True, measure=False
    )
    sampled = with_rates.withColumn(
        "copies", poisson_quantile(col("rate"), deterministic_uniform("draw"))
    )
    sampled = sampled.withColumns({"first": lit(0), "last": col("copies") - 1})
    if max_rate > _REPARTITION_RATE_THRESHOLD:
        copies = expand_range(sampled, "first", "last", "copy")
    else:
        copies = sampled.withColumn(
            "copy", explode(when(col("copies") > 0, sequence("first", "last")))
        )
    keyed = copies.select(
        "row", "copy", "copies", "rate", xxhash64("draw", "copy").alias("shuffle_key")
    )
    # Hash partitioning distributes the copies randomly without the extra scan that range partitioning needs.
    shuffled = keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    return unpack_struct(
        shuffled, "row", **{name: col(name) for name in keyed.columns[1:]}
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest ``k`` with ``P(Poisson(rate) <= k) >= probability``.

    PMF terms are computed relative to the lowest non-negligible count to avoid underflow at any rate.
    """
    half_width = _TAIL_STDDEVS * sqrt(rate)
    lower_bound = greatest(floor(rate - half_width), lit(0))
    support = sequence(lower_bound, ceil(rate + half_width) + _TAIL_STDDEVS)

    def make_state(term: Column, total: Column, count: Column) -> Column:
        return struct(term.alias("term"), total.alias("total"), count.alias("count"))

    def sum_until(target_mass: Column) -> Column:
        def add_term(acc: Column, k: Column) -> Column:
            next_state = make_state(
                acc["term"] * rate / (k + 1), acc["total"] + acc["term"], k
            )
            return when(acc["total"] < target_mass, next_state).otherwise(acc)

        return aggregate(support, make_state(lit(1.0), lit(0.0), lower_bound), add_term)

    return let(probability * sum_until(lit(math.inf))["total"], sum_until)["count"]


def _compute_sampling_rates(
    rows: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> tuple[DataFrame, float]:
    """Return the sampling ``rate`` of each source with positive size and weight, and the maximum rate."""
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    source_sizes = (
        rows.groupBy("source").agg(F.sum("size").alias("size")).filter(col("size") > 0)
    )
    sources = materialise(source_sizes.withColumn("weight", weight))
    density = col("weight") / col("size")
    total_size, total_weight, max_density = sources.agg(
        F.sum("size"), F.sum("weight"), F.max(density)
    ).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    return sources.filter(col("weight") > 0).select(
        "source", (density * scale).alias("rate")
    ), scale * (max_density or 0)
