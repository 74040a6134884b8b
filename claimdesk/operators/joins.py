"""Joins that handle skewed keys.

The lookup table is broadcast only after its size has been checked against
``spark.sql.autoBroadcastJoinThreshold``. Larger tables use a shuffle join in which hot keys are
salted across many partitions and only the rows matching those keys are replicated.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from claimdesk.session import shuffle_partitions
from claimdesk.sinks.scratch import checkpoint_to_scratch

# Session config for the approximate row count at which a key is salted across several tasks.
HOT_KEY_ROWS_CONF = "spark.claimdesk.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Any key outside the 1,000 most frequent has under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 100
_SALTS_PER_PARTITION = 8
_SALTS_AT_HOT_THRESHOLD = 4
_MAX_COPIES_PER_ROW = 10_000
_MAX_BROADCAST_ROWS = 5_000_000


def input_bytes(frame: DataFrame) -> int:
    """Return the total size in bytes of the DataFrame's inputs, before filtering or column pruning."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(frame: DataFrame) -> bool:
    """Return whether the DataFrame's inputs are within the broadcast threshold.

    Spark's own estimate is not used: it sizes three columns of a 113-column sheet at under 3% of
    the total even though most other columns are empty, and so would broadcast far too much data.
    """
    return (
        input_bytes(frame)
        <= frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame if its inputs are large, so that `is_small` sees its actual size."""
    return df if is_small(df) else checkpoint_to_scratch(df)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str = "row_no",
    null_safe: bool = False,
    measure: bool = True,
    may_broadcast: bool = True,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``spread_by`` names the column hashed for the
    salt, which should vary within a key; a deterministic salt keeps task retries safe. With
    ``null_safe``, null keys match each other. Pass ``measure=False`` if the lookup table has already been
    through `materialise_if_large`, and ``may_broadcast=False`` if it is far larger than its inputs. If
    ``df`` is expensive to compute, ``skewed_like`` can supply a cheaper DataFrame with the same hot keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df = (
        materialise_if_large(lookup_df) if measure and may_broadcast else lookup_df
    )
    if may_broadcast and _fits_broadcast(lookup_df):
        return _join_on_keys(df, broadcast(lookup_df), join_keys, how, null_safe)
    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in join_keys}
    )
    key_hash = xxhash64(*join_keys)
    hot_keys = (
        {}
        if spread_by in join_keys
        else _find_hot_keys(df if skewed_like is None else skewed_like, key_hash)
    )
    if hot_keys:
        num_salts = _salt_count(key_hash, hot_keys)
        df = df.withColumn("_salt", _hash_salt(num_salts, [spread_by]))
        lookup_df = lookup_df.withColumn("_salt", explode(_all_salts(num_salts)))
    return _join_on_keys(
        df, lookup_df, [*join_keys, "_salt"] if hot_keys else join_keys, how, null_safe
    ).drop("_salt")


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, on: str, *, null_safe: bool = False
) -> DataFrame:
    """Left join on a string key that may be skewed on either side.

    Duplicate right rows are collapsed before the join, with their count in ``copies``. Callers should
    filter the result first and then call `expand_copies` on the remaining rows.
    """
    right_df = right_df if null_safe else right_df.filter(col(on).isNotNull())
    deduped_df = materialise_if_large(_collapse_duplicates(right_df))
    if _fits_broadcast(deduped_df):
        joined_df = _join_on_keys(
            left_df, broadcast(deduped_df), [on], "left", null_safe
        )
    else:
        key = coalesce(concat(lit("="), on), lit(""))
        left_hot_keys = _find_hot_keys(left_df, key)
        right_hot_keys = {
            value: count
            for value, count in _find_hot_keys(deduped_df, key).items()
            if value not in left_hot_keys
        }
        is_right_hot = key.isin(list(right_hot_keys))
        num_salts = _salt_count(key, left_hot_keys | right_hot_keys)
        left_salts = when(is_right_hot, _all_salts(num_salts)).otherwise(
            array(_hash_salt(num_salts, ["row_no"]))
        )
        right_salts = when(
            is_right_hot, array(_hash_salt(num_salts, deduped_df.columns))
        ).otherwise(_all_salts(num_salts))
        left_df = left_df.withColumn("_salt", explode(left_salts))
        deduped_df = deduped_df.withColumn("_salt", explode(right_salts))
        joined_df = _join_on_keys(left_df, deduped_df, [on, "_salt"], "left", null_safe)
        # A key that is hot on the right always has a match, so unmatched left replicas are salting artefacts.
        joined_df = joined_df.filter(~is_right_hot | col("copies").isNotNull())
    return joined_df.drop("_salt", "_skipped").withColumn(
        "copies", coalesce("copies", lit(1))
    )


def expand_copies(joined_df: DataFrame) -> DataFrame:
    """Restore duplicates by repeating each row of a `skew_safe_left_join` result ``copies`` times."""
    return joined_df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the broadcast size and row limits.

    Keys can compress to about a byte each, so rows are counted if the byte size exceeds the row limit.
    """
    return is_small(df) and (
        input_bytes(df) <= _MAX_BROADCAST_ROWS or df.count() <= _MAX_BROADCAST_ROWS
    )


def _collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count them in ``copies``. Very large counts are split across several rows."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    offsets = sequence(lit(0), col("copies") - 1, lit(_MAX_COPIES_PER_ROW))
    chunks_df = counts_df.withColumn("_skipped", explode(offsets))
    return chunks_df.withColumn(
        "copies", least(col("copies") - col("_skipped"), lit(_MAX_COPIES_PER_ROW))
    )


def _find_hot_keys(frame: DataFrame, key: Column) -> dict[object, int]:
    """Map each value of ``key`` with too many rows for one task to the number of salt buckets it needs.

    The result affects only partitioning, not join correctness, so a sampled estimate is enough.
    """
    hot_threshold = int(
        frame.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_threshold)
    sample_counts_df = (
        frame.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    hot_key_counts = dict(
        sample_counts_df.filter(col("count") >= hot_threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    balanced_size = sum(hot_key_counts.values()) / (
        _SALTS_PER_PARTITION * shuffle_partitions(frame)
    )
    # Each salt bucket replicates the key's matching rows, so enforce a minimum size that justifies a task.
    bucket_size = max(balanced_size, hot_threshold * fraction / _SALTS_AT_HOT_THRESHOLD)
    return {
        value: math.ceil(count / bucket_size)
        for value, count in hot_key_counts.items()
        if count > bucket_size
    }


def _salt_count(key: Column, hot_keys: Mapping[object, int]) -> Column:
    """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
    if not hot_keys:
        return lit(1)
    salt_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(key.isin(list(hot_keys)), salt_counts[key]).otherwise(1)


def _hash_salt(num_salts: Column, hash_cols: Sequence[str]) -> Column:
    return pmod(xxhash64(*hash_cols), num_salts).cast("int")


def _all_salts(num_salts: Column) -> Column:
    return sequence(lit(0), num_salts - 1)


def _join_on_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    right_aliases = {key: f"_their_{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in right_aliases.items()
    ]
    # Stop Spark from auto-broadcasting the left side; a broadcast hint on the right still takes precedence.
    hinted_df = left_df.hint("merge") if how == "inner" else left_df
    return hinted_df.join(
        right_df.withColumnsRenamed(right_aliases),
        reduce(operator.and_, conditions),
        how,
    ).drop(*right_aliases.values())
