"""Tests that language predictions match a reference out-of-place distance and are accurate on held-out documents."""

from collections import Counter

import pytest
import regex

from claimdesk.llm import language_id as module
from claimdesk.llm.jobs import language_id
from claimdesk.llm.language_id import identify_languages, learn_profiles
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    documents,
    prose,
    with_clashing_columns,
    with_edge_case_rows,
)
from tests.tables import read_rows

# Synthetic data. Two languages share a text, so their profiles tie.
TRAINING_DOCS = [
    (1, "the weather and the other thing", "en"),
    (2, "with the brother that they have", "en"),
    (3, "der schöne Bach und die Schule", "de"),
    (4, "der schöne Bach und die Schule", "at"),
    (5, "यह हिन्दी में लिखा है", "hi"),
    (6, "nothing is learned from this", None),
    (7, None, "xx"),
]


def build_ngram_profile(texts, size):
    ngram_counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts).lower()):
        padded = f" {word} "
        ngram_counts.update(
            [
                *word,
                *(
                    padded[i : i + n]
                    for n in (2, 3)
                    for i in range(len(padded) - n + 1)
                ),
            ]
        )
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def nearest(text, profiles):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0
    doc_profile = build_ngram_profile([text], 20)
    distance, lang = min(
        (
            sum(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 50
                for rank, ngram in enumerate(doc_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (50 * len(doc_profile)))


def test_predictions_match_reference(spark, monkeypatch):
    monkeypatch.setattr(module, "_CHARACTERS_AT_ONCE", 1000)
    profiles = {
        lang: build_ngram_profile(
            [row[1] for row in TRAINING_DOCS if row[2] == lang], 50
        )
        for lang in ("en", "de", "at", "hi")
    }
    rows = with_edge_case_rows(
        [
            "another THING",
            "die Schule",
            "हिन्दी",
            prose(1, 500) + " die Schule" * 20_000,
        ]
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    actual = identify_languages(
        docs_df, learn_profiles(documents(spark, TRAINING_DOCS), 50), 20
    ).collect()
    assert len(actual) == len(rows) and set(CLASHING_COLUMNS) < set(actual[0].asDict())
    assert [(row.lang_pred, row.score) for row in actual] == [
        nearest(row.text, profiles) for row in actual
    ]
    assert [row.lang_pred for row in actual[:4]] == ["en", "at", "hi", "at"]


def test_language_is_undetermined_without_profiles(spark):
    empty_profiles = learn_profiles(documents(spark, []))
    assert {
        row[-2:]
        for row in identify_languages(
            documents(spark, TRAINING_DOCS), empty_profiles
        ).collect()
    } == {("und", 0)}
    assert identify_languages(documents(spark, []), empty_profiles).isEmpty()


def test_rejects_profiles_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(module, "MAX_RANK_CELLS", 10)
    with pytest.raises(ValueError, match="too large"):
        identify_languages(
            documents(spark, TRAINING_DOCS),
            learn_profiles(documents(spark, TRAINING_DOCS)),
        )


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = language_id(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(expected_langs) and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > len(rows) / 4 and sum(is_correct) >= 0.95 * len(is_correct)
