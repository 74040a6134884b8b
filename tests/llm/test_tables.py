"""Tests that top-N per group avoids shuffling an entire group to one task."""

import pytest

from claimdesk.llm.tables import top_n_per_group
from tests.plans import collect_shuffle_stats
from tests.tables import as_multiset


@pytest.mark.parametrize("count", [1, 1000, 1001])
def test_top_n_prunes_skewed_group_before_final_shuffle(large_spark, count):
    df = large_spark.range(0, 30_000, 1, 3).selectExpr(
        "id < 0 AS kind", "id % 7 AS value", "id"
    )
    top_df = top_n_per_group(df, "kind", "value", count, "id")
    expected = sorted(range(30_000), key=lambda row_id: -(row_id % 7))[:count]
    assert as_multiset(top_df.select("rank", "id")) == as_multiset(
        list(enumerate(expected, 1))
    )
    (_, shuffled_rows), *_ = collect_shuffle_stats(top_df)
    assert shuffled_rows <= 3 * count
