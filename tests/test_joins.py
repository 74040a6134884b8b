"""Tests that skew-safe joins match standard joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from claimdesk.operators.joins import (
    HOT_KEY_ROWS_CONF,
    is_small,
    lookup,
    materialise_if_large,
    skew_safe_left_join,
    expand_copies,
)
from claimdesk.session import literal_rows
from claimdesk.sinks.scratch import checkpoint_to_scratch
from tests.plans import shuffled_rows
from tests.tables import as_multiset


def make_skewed_rows(num_rows, seed):
    rng = random.Random(seed)
    return [
        (row_no, rng.choice(["hot", None, str(rng.randrange(40))]))
        for row_no in range(num_rows)
    ]


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with 16 shuffle partitions and with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(HOT_KEY_ROWS_CONF, "1000")
    return session


def make_hot_key_df(session, num_rows):
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return session.range(num_rows).select(col("id").alias("row_no"), key.alias("key"))


@pytest.mark.parametrize("session", ["spark", "large_spark"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_matches_nested_loop_join(request, session, null_safe):
    spark = request.getfixturevalue(session)
    rows = make_skewed_rows(150, seed=1)
    value_by_key = {"hot": 1, None: 2, "3": 3, "4": None, "unused": 5}
    matched = [
        row
        for row in rows
        if row[1] in value_by_key and (null_safe or row[1] is not None)
    ]
    unmatched = [row for row in rows if row not in matched]
    inner = [(*row, value_by_key[row[1]]) for row in matched]
    expected = {
        "semi": matched,
        "anti": unmatched,
        "inner": inner,
        "left": inner + [(*row, None) for row in unmatched],
    }
    left_df = literal_rows(spark, rows, "row_no long, key string")
    right_df = literal_rows(spark, list(value_by_key.items()), "key string, value int")
    for how, expected_rows in expected.items():
        assert as_multiset(
            lookup(left_df, right_df, "key", how, null_safe=null_safe)
        ) == as_multiset(expected_rows)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_skew_safe_left_join_matches_nested_loop_join(request, session, null_safe):
    spark = request.getfixturevalue(session)
    left_rows = [
        *make_skewed_rows(100, seed=2),
        (100, "crowded"),
        (101, "crowded"),
        (102, ""),
    ]
    right_rows = [
        ("hot", 1),
        ("hot", 1),
        ("hot", 2),
        *((None, 3),) * 12,
        *(("crowded", value % 20) for value in range(30)),
    ]
    expected = [
        (row_no, key, value)
        for row_no, key in left_rows
        for value in [
            value
            for right_key, value in right_rows
            if right_key == key and (null_safe or key is not None)
        ]
        or [None]
    ]
    left_df = literal_rows(spark, left_rows, "row_no long, key string")
    right_df = literal_rows(spark, right_rows, "key string, v int")
    assert as_multiset(
        expand_copies(
            skew_safe_left_join(left_df, right_df, "key", null_safe=null_safe)
        )
    ) == as_multiset(expected)


def test_left_hot_key_is_spread_across_partitions(cluster):
    left_df = make_hot_key_df(cluster, 30_000)
    right_df = left_df.select("key", lit(1).alias("value")).distinct()
    assert max_partition_fraction(left_df.join(right_df, "key")) > 0.33
    assert max_partition_fraction(lookup(left_df, right_df, "key", "inner")) < 0.12


def test_right_hot_key_is_spread_across_partitions(cluster):
    right_df = make_hot_key_df(cluster, 30_000).withColumnRenamed("row_no", "value")
    left_df = right_df.groupBy("key").agg(F.min("value").alias("row_no"))
    assert max_partition_fraction(skew_safe_left_join(left_df, right_df, "key")) < 0.12


def test_hot_key_splitting_scales_with_row_count_not_partition_count(cluster):
    session = cluster.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    left_df = session.range(2_000).select(
        col("id").alias("row_no"), lit("hot").alias("key")
    )
    for value, max_shuffled in ((lit(0), 3_000), (col("id"), 40_000)):
        right_df = session.range(15_000).select(
            lit("hot").alias("key"), value.alias("value")
        )
        assert (
            shuffled_rows(
                skew_safe_left_join(left_df, right_df, "key").filter(
                    col("value") + col("row_no") < 0
                )
            )
            < max_shuffled
        )


def test_expand_copies_restores_all_duplicate_rows(cluster):
    right_df = cluster.range(25_001).select(lit("hot").alias("key"))
    joined_df = skew_safe_left_join(make_hot_key_df(cluster, 2), right_df, "key")
    assert joined_df.count() == 4
    assert expand_copies(joined_df).count() == 25_002


def test_broadcast_decision_uses_materialised_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    large_df = checkpoint_to_scratch(
        session.range(100_000).select(xxhash64("id").alias("key"))
    )
    small_df = large_df.select((col("key") % 3).alias("key")).distinct()
    assert not is_small(materialise_if_large(large_df))
    assert not is_small(small_df)
    assert is_small(materialise_if_large(small_df))
