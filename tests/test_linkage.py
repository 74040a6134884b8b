"""Tests for duplicate clustering, spelling suggestions and identity linkage. All personal data is synthetic."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from claimdesk.jobs.audit.dates import date_repair_suggestions, free_form_date_check
from claimdesk.jobs.audit.identity import CLAIM_TABLES, insured_identity_linkage
from claimdesk.jobs.audit.linkage import (
    duplicate_claim_clusters,
    holder_spelling_suggestions,
)
from tests.brute_force import edit_distance, min_connected_members, parse_date_or_none
from tests.tables import as_multiset, read_rows, sheet, write_tables

INPUTS = [
    ("spark", "sample_dir"),
    ("large_spark", "awkward_dir"),
    ("spark", "empty_dir"),
]


@pytest.mark.parametrize("session, folder", INPUTS)
def test_clusters_match_brute_force(request, session, folder):
    spark = request.getfixturevalue(session)
    folder = request.getfixturevalue(folder)
    rows = read_rows(folder, "claim_intake")
    row_nos_by_key = defaultdict(list)
    for row in rows:
        loss_key = ("loss", row["insured_doc"], parse_date_or_none(row["loss_date"]))
        for key in filter(
            all, [("claim", row["claim_no"]), ("case", row["case_no"]), loss_key]
        ):
            row_nos_by_key[key].append(row["row_no"])
    roots = min_connected_members(row_nos_by_key.values())
    clusters = defaultdict(list)
    for row in rows:
        clusters[roots.get(row["row_no"], row["row_no"])].append(row)
    expected = [
        (
            row["row_no"],
            root,
            len(members),
            len({member["claim_no"] for member in members} - {None, ""}),
        )
        for root, members in clusters.items()
        for row in members
    ]
    assert as_multiset(duplicate_claim_clusters(spark, folder)) == as_multiset(expected)


@pytest.mark.parametrize("session, folder", INPUTS)
def test_spelling_suggestions_match_brute_force(request, session, folder):
    def normalize(name):
        return re.sub("[a-zñ]", lambda match: match[0].upper(), " ".join(name.split()))

    spark, folder = request.getfixturevalue(session), request.getfixturevalue(folder)
    known_holders = {row["holder"] for row in read_rows(folder, "policy_master")} - {
        None
    }
    holder_counts = Counter(row["holder"] for row in read_rows(folder, "claim_intake"))
    expected = []
    for holder in set(holder_counts) - known_holders - {None}:
        distance, nearest = min(
            (edit_distance(normalize(holder), normalize(name)), name)
            for name in known_holders
        )
        expected.append(
            (
                holder,
                holder_counts[holder],
                *((nearest, distance) if distance <= 2 else (None, None)),
            )
        )
    assert as_multiset(holder_spelling_suggestions(spark, folder)) == as_multiset(
        expected
    )


def test_identity_matching_rules(spark, tmp_path):
    persons = [
        [
            ("7001234567", "ANA MARÍA PEÑA", "1"),
            ("7001234567", "ANA MARIA PEÑA", "2"),
            ("CC 7.001.234.567-1", " ana  maria peña (h)", "3"),
            ("7001234576", "ANA MARIA PEÑA.", "4"),
            ("7001234567", "PEÑA ANA MARAI", "5"),
            (None, "ANA MARIA PEÑA", "2"),
            ("7001234567", None, "3"),
        ],
        [("7009999000", "ANA MARIA PEÑA", "6")],
        [
            ("7001234567", "LUIS PAZ SOTO", "7"),
            ("7001234567", "LUISPAZ SOTO", None),
            ("7001234567", "LUIS PAZ", None),
        ],
        [("7005555555", "EVA RUIZ", "1"), ("7005555555", "EVA RUIS", None)],
        [("7005555555", "ZAIR VUE", None)],
        [("1234567", "JUAN GIL", None)],
        [("2345678", "JUAN GIL", None)],
        [("4321", "JUAN GIL", None), ("4312", "JUAN GIL", None)],
        [(None, "ANA MARIA PEÑA", "8")],
        [(None, None, "1")],
        [("0", "...", None)],
    ]
    records = [
        dict(zip(("insured_doc", "insured_name", "claim_no"), row))
        for person in persons
        for row in person
    ]
    linked = sorted(
        insured_identity_linkage(
            spark, write_tables(tmp_path, claim_intake=sheet(*records))
        ).collect()
    )
    assert list(Counter(row.person_id for row in linked).values()) == [
        len(person) for person in persons
    ]
    assert {
        (row.person_document, row.person_name, row.person_rows) for row in linked[:7]
    } == {("7001234567", "ANA MARIA PEÑA", 7)}
    assert [row.differs for row in linked[:3]] == [True, False, True]


def test_identity_linkage_pairwise_precision_and_recall(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices(string.ascii_uppercase, k=6)) for _ in range(12)]
    persons = [
        (str(rng.randrange(10**9, 10**10)), " ".join(rng.sample(words, 3)))
        for _ in range(300)
    ]

    def maybe_add_typo(text, alphabet):
        pos = rng.randrange(len(text))
        return (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + 1 :]
            if rng.random() < 0.1
            else text
        )

    ground_truth = {
        table_name: rng.choices(range(len(persons)), k=600)
        for table_name in CLAIM_TABLES
    }
    tables = {
        table_name: sheet(
            *(
                {
                    "insured_doc": maybe_add_typo(persons[index][0], string.digits),
                    "insured_name": maybe_add_typo(
                        persons[index][1], string.ascii_uppercase
                    ),
                }
                for index in indexes
            )
        )
        for table_name, indexes in ground_truth.items()
    }
    linked = insured_identity_linkage(spark, write_tables(tmp_path, **tables)).collect()
    labels = [(row.person_id, ground_truth[row.base][row.row_no - 2]) for row in linked]

    def count_pairs(group_ids):
        return sum(size * (size - 1) for size in Counter(group_ids).values())

    assert len(labels) == 1800
    assert (
        count_pairs(labels) / count_pairs(predicted_id for predicted_id, _ in labels)
        > 0.999
    )
    assert count_pairs(labels) / count_pairs(true_id for _, true_id in labels) > 0.94


def test_reports_unparseable_dates_and_suggests_repairs_for_nonstandard_formats(
    spark, tmp_path
):
    valid_dates = dict.fromkeys(
        ["notice_date", "filed_date", "assigned_date", "movement_date"], "2024-01-01"
    )
    texts = ["01/01/2024", "5 de marzo de 2024", "2024-02-30", "PENDIENTE", " ", None]
    input_dir = write_tables(
        tmp_path,
        claim_objections=sheet(*({"loss_date": text} for text in texts), **valid_dates),
        network_proposals=sheet(
            {},
            {"case_no": "1", "loss_date": "45356", "finance_date": "12345-6"},
            {"movement_date": "2025-01-07 aprox"},
            file_name="P1",
        ),
    )
    assert as_multiset(
        free_form_date_check(spark, input_dir).select("base", "cell", "reason")
    ) == as_multiset(
        [
            ("claim_objections", "AB4", "impossible_day"),
            ("claim_objections", "AB5", "not_a_date"),
            ("claim_objections", "AB6", "missing"),
            ("claim_objections", "AB7", "missing"),
            ("network_proposals", "AS3", "missing"),
            ("network_proposals", "BU3", "not_a_date"),
            ("network_proposals", "AS4", "not_a_date"),
        ]
    )
    repairs_df = date_repair_suggestions(spark, input_dir).selectExpr(
        "base", "cell", "string(suggestion)"
    )
    assert as_multiset(repairs_df) == as_multiset(
        [
            ("claim_objections", "AB3", "2024-03-05"),
            ("network_proposals", "AB3", "2024-03-05"),
        ]
    )
