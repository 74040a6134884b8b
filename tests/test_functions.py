"""Tests for cell parsers against Python reference implementations, using generated and hand-picked inputs."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import month, struct

from claimdesk.functions import dates, numbers, text
from claimdesk.functions.cells import to_column_letters, resolve_column
from claimdesk.functions.dates import Period
from claimdesk.functions.free_dates import normalize_date_text, parse_lenient_date
from tests.awkward import DATES, JUNK, MONEY, NBSP
from tests.brute_force import pesos, parse_date_or_none
from tests.tables import evaluate


def mutations(texts, alphabet, count=3000):
    """Return the texts, ``JUNK`` and random variants with up to one character replaced, inserted or deleted."""
    rng = random.Random(0)
    variants = [*texts, *JUNK]
    for original in rng.choices(texts, k=count):
        pos = rng.randrange(len(original) + 1)
        variants.append(
            original[:pos]
            + rng.choice(["", *alphabet])
            + original[pos + rng.randrange(2) :]
        )
    return variants


def test_day_parses_only_valid_dates_in_supported_formats(spark):
    texts = mutations(DATES, "0123-/ T+\n")
    assert evaluate(spark, dates.day("text"), texts) == [
        parse_date_or_none(cell) for cell in texts
    ]


def test_money_parses_only_plain_decimals(spark):
    texts = mutations(MONEY, "09.,-+e \n")
    assert evaluate(spark, numbers.money("text"), texts) == [
        pesos(cell) for cell in texts
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(f"añ9 \t\n\x85{NBSP}\u3000\u200b"), min_size=40, max_size=40))
def test_whitespace_handling_matches_python(spark, texts):
    expression = struct(
        text.trim_whitespace("text"),
        text.normalize_whitespace("text"),
        text.remove_whitespace("text"),
    )
    expected = [
        (cell.strip(), " ".join(cell.split()), "".join(cell.split())) for cell in texts
    ]
    assert evaluate(spark, expression, texts) == expected


@pytest.mark.parametrize(
    "reader, examples",
    [
        (
            numbers.combined_share,
            {
                "35%;15%": Decimal("0.5"),
                "20% ; 10%;5%": Decimal("0.3"),
                "0.35": Decimal("0.35"),
            },
        ),
        (numbers.combined_share, {"35%": 35, "x": 0, "a%;b": 0, "": 0, None: None}),
        (
            numbers.whole_pesos,
            {"1.250,000": 1250000, "-07": -7, "$ 5": 0, "1" * 16: 0, None: 0},
        ),
        (
            numbers.integer_text,
            {"007": "7", "000": "0", "1" * 30: "1" * 30, "7 ": None, "": None},
        ),
        (
            numbers.leading_year,
            {"2023 01": 2023, "0001": 1, "202": None, " 2023": None},
        ),
        (
            text.bracketed,
            {"a (b) (c)": "b", "()": "", ") (x)": "x", "((x))": "(x", "(open": None},
        ),
        (text.keep_digits, {"0-1²3": "013", "abc": "", None: None}),
        (text.clean_code, {f" {NBSP}9\t ": "9", "9\n": "9\n"}),
        (dates.month_number, {"ENERO": 1, "DICIEMBRE": 12, "enero": None, None: None}),
    ],
)
def test_parsers_return_expected_values(spark, reader, examples):
    assert evaluate(spark, reader("text"), examples) == list(examples.values())


def test_is_in_values_handles_arbitrary_strings(spark):
    entries = [
        "",
        "it's",
        "a\\",
        "${env:HOME}",
        "Ñ\N{GRINNING FACE}",
        *map(str, range(20)),
    ]
    non_members = [None, " ", "a", "020"]
    assert (
        evaluate(spark, text.is_in_values("text", entries), entries + non_members)
        == [True] * 25 + [False] * 4
    )
    assert evaluate(spark, text.is_in_values("text", []), non_members) == [False] * 4


def test_month_name_is_null_for_unparseable_date(spark):
    month_name = dates.month_name(month(dates.day("text")))
    assert evaluate(spark, month_name, ["2024-09-01", "PENDIENTE", None]) == [
        "SEPTIEMBRE",
        None,
        None,
    ]


def test_money_is_rounded_half_even_for_checks_and_half_up_for_display(spark):
    rounded_half = numbers.round_to_cents(numbers.money("text") * Decimal("0.5"))
    assert evaluate(spark, rounded_half, ["0.05", "0.15", "-0.25"]) == [
        Decimal("0.02"),
        Decimal("0.08"),
        Decimal("-0.12"),
    ]
    assert evaluate(
        spark, numbers.formatted("text", 0), ["2.5", "-2.5", "-0.4", "1000"]
    ) == ["3", "-3", "0", "1000"]
    localized = numbers.formatted("text", 2, ",", ".")
    assert evaluate(spark, localized, ["-1234567.5", "-0", "1.000"]) == [
        "-1.234.567,50",
        "0,00",
        "1.000",
    ]


def test_lenient_date_parsing(spark):
    fifth_of_march = [
        *(
            "2024-03-05",
            "2024/3/5",
            "5/3/2024",
            "05.03.24",
            "5-3-2024",
            "20240305",
            "05032024",
            "45356",
            "45356.75",
        ),
        *(
            "5 de marzo de 2024",
            "05-Mar-24",
            "March 5th, 2024",
            "5MAR2024",
            "marzo 5 del 2024",
            "5 mar. 2024",
        ),
        *(
            " 2024-03-05 ",
            "2024-03-05T10:30:00Z",
            "2024-03-05 00:00:00",
            "5/3/2024 1:05 p. m.",
        ),
    ]
    unparseable = [
        *(
            "2024-02-30",
            "31/04/2024",
            "00/00/0000",
            "01/01/0000",
            "13/13/2024",
            "2024-03-1?",
            "2024-03-05 aprox",
        ),
        *("PENDIENTE", "MARZO", "2024", "-45356", "2024-03-05 25:00", " ", None),
    ]
    parsed = evaluate(
        spark,
        parse_lenient_date(normalize_date_text("text")),
        [*fifth_of_march, "3/25/2024", "1/1/99", *unparseable],
    )
    expected = [dt.date(2024, 3, 5)] * len(fifth_of_march) + [
        dt.date(2024, 3, 25),
        dt.date(1999, 1, 1),
    ]
    assert parsed == expected + [None] * len(unparseable)


def test_parses_long_dates_with_weekdays_ordinals_and_times(spark):
    fifth_of_march = [
        "martes, 5 de marzo de 2024",
        "Tuesday, March 5, 2024",
        "Tue, 05 Mar 2024",
        "Tue, 05 Mar 2024 10:30:00 GMT",
        "Tue Mar 5 10:30:00 2024",
        "mar., 5 mar. 2024",
        "Mar 5, 2024",
        "mar 05/03/2024",
        "05/03/2024, 10:30",
        "20240305T103000",
        "5to de marzo del 2024 a las 10:30 a. m.",
        "45356,4375",
    ]
    first_of_march = [
        "1ro de marzo de 2024",
        "1.º de marzo de 2024",
        "viernes primero de marzo de 2024",
    ]
    unparseable = [
        "12345-6",
        "45356 1",
        "45356/2",
        "serial 45356",
        "martes",
        "miércoles 5",
        "20240305T256000",
    ]
    parsed = evaluate(
        spark,
        parse_lenient_date(normalize_date_text("text")),
        [*fifth_of_march, *first_of_march, *unparseable],
    )
    assert parsed == [dt.date(2024, 3, 5)] * len(fifth_of_march) + [
        dt.date(2024, 3, 1)
    ] * 3 + [None] * len(unparseable)


@given(st.integers(0, 20_000))
def test_column_letters_follow_spreadsheet_notation(position):
    letters = to_column_letters(position)
    assert (
        sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(letters))
        )
        == position + 1
    )


def test_resolves_column_by_name_or_position():
    assert [resolve_column(["a", "b"], column) for column in ("b", 1, "1")] == [
        "b",
        "b",
        "b",
    ]
    for column in ("c", 2, -1):
        with pytest.raises(LookupError):
            resolve_column(["a", "b"], column)


def test_period_cutoffs_and_months():
    assert Period.parse("01/01/2024", "31/03/2024").previous_cutoff == dt.date(
        2024, 2, 29
    )
    assert Period.parse("01/01/2024", "15/01/2024").previous_cutoff == dt.date(
        2023, 12, 15
    )
    assert Period.of_months("2024-11", "2025-01").months == [
        "2024-11",
        "2024-12",
        "2025-01",
    ]
    assert Period.of_months("2024-02").cutoff == dt.date(2024, 2, 29)


@pytest.mark.parametrize(
    "start, cutoff",
    [(None, "31/12/2024"), ("01/01/2024", ""), ("02/01/2024", "01/01/2024")],
)
def test_invalid_periods_are_rejected(start, cutoff):
    with pytest.raises(ValueError):
        Period.parse(start, cutoff)
