"""Tests for row numbering, connected components, fuzzy joins and Bloom filters against brute-force references."""

import random

import pytest
from pyspark.sql.functions import col, concat, count_if, lit

from claimdesk.operators.bloom import build_filter, might_contain
from claimdesk.operators.combine import fingerprint
from claimdesk.operators.components import component_roots
from claimdesk.operators.numbering import expand_range, with_position
from claimdesk.operators.similarity import fuzzy_join
from claimdesk.session import literal_rows
from tests.brute_force import edit_distance, min_connected_members
from tests.tables import as_multiset


def test_positions_are_gapless_across_blocks(large_spark):
    rng = random.Random(3)
    row_nos = {
        *range(-50, 9000, 3),
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
        2**63 - 1,
    }
    rows = [(rng.choice("ab"), row_no) for row_no in row_nos]
    expected = [
        (*row, pos)
        for group in "ab"
        for pos, row in enumerate(sorted(row for row in rows if row[0] == group))
    ]
    assert as_multiset(
        with_position(
            literal_rows(large_spark, rows, "part string, row_no long"), ["part"]
        )
    ) == as_multiset(expected)


def test_expand_range_returns_full_inclusive_range(spark):
    ranges = [(5, 5), (7, 6), (0, 25_000), (-3, 9_996)]
    expanded_df = expand_range(
        literal_rows(spark, ranges, "low long, high long"), "low", "high", "number"
    )
    assert as_multiset(expanded_df) == as_multiset(
        [(low, high, number) for low, high in ranges for number in range(low, high + 1)]
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_connected_components_handle_long_chains_and_large_stars(request, session):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000 + i, 1001 + i) for i in range(300)),
        *((2500, 2000 + leaf) for leaf in range(400)),
        *(rng.sample(range(3000, 3300), 2) for _ in range(150)),
        (-(2**63), 2**63 - 1),
    ]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    roots_df = component_roots(
        literal_rows(
            request.getfixturevalue(session), directed_edges, "node long, parent long"
        )
    )
    assert as_multiset(roots_df) == as_multiset(
        [
            (node, root)
            for node, root in min_connected_members(edges).items()
            if node != root
        ]
    )


def test_connected_components_clean_up_checkpoints_when_node_degree_exceeds_task_limit(
    large_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "claimdesk.sinks.scratch.shared_folder", lambda spark: str(tmp_path)
    )
    roots_df = component_roots(
        large_spark.range(700).selectExpr("700L AS node", "id AS parent")
    )
    assert as_multiset(roots_df) == as_multiset([(node, 0) for node in range(1, 701)])
    assert len(list(tmp_path.glob("claimdesk/scratch-*"))) == 1


@pytest.mark.parametrize("crowded_above", [200, 2])
def test_fuzzy_join_matches_brute_force(spark, crowded_above):
    rng = random.Random(5)
    alphabet = "ABÑ \N{GRINNING FACE}"

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    known = {
        "".join(
            rng.choices(alphabet, k=rng.choice([rng.randrange(8), rng.randrange(30)]))
        )
        for _ in range(120)
    }
    known |= {
        f"BANCO {rng.randrange(30):02d} DEL SUR {rng.randrange(99):02d}"
        for _ in range(30)
    }
    probes = {add_typos(text) for text in sorted(known) * 8}
    matches_df = fuzzy_join(
        literal_rows(spark, [(text,) for text in probes], "probe string"),
        literal_rows(spark, [(text,) for text in known], "known string"),
        crowded_above,
    ).distinct()
    distances = (
        (a, b, edit_distance(a, b))
        for a in probes
        for b in known
        if abs(len(a) - len(b)) <= 2
    )
    assert set(as_multiset(matches_df)) == {pair for pair in distances if pair[2] <= 2}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    cases_df = spark.range(120_000).select(
        "id", concat(lit("case "), "id").alias("case_no")
    )
    bloom_df = build_filter(cases_df.filter("id < 20000"), "case_no")
    result_df = might_contain(bloom_df, cases_df, "case_no", "maybe")
    hits = dict(result_df.groupBy(col("id") < 20_000).agg(count_if("maybe")).collect())
    assert hits[True] == 20_000
    assert hits[False] < 300
    assert bloom_df.count() < 800


def test_fingerprint_depends_on_content_not_row_order(spark):
    def hash_rows(*rows):
        return fingerprint(literal_rows(spark, rows, "a string, b string"))

    assert hash_rows(("x", "y"), ("z", None)) == hash_rows(("z", None), ("x", "y"))
    assert (
        len(
            {
                hash_rows(("z", None)),
                hash_rows((None, "z")),
                hash_rows(("z", None), ("z", None)),
                hash_rows(),
            }
        )
        == 4
    )
