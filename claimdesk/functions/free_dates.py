"""Lenient date parsing, used to distinguish nonstandard formats from values that are not dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

from claimdesk.functions.dates import MONTH_NAMES
from claimdesk.functions.text import ColumnOrName, as_column, normalize_whitespace

ENGLISH_MONTHS = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)

# Spreadsheets count days from this date; five-digit serial numbers cover 1927 to 2173.
SERIAL_EPOCH = "1899-12-30"

# Days of the week in Spanish and English, starting with Monday.
WEEKDAYS = (
    *("LUNES", "MARTES", "MIERCOLES", "JUEVES", "VIERNES", "SABADO", "DOMINGO"),
    *("MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY", "SUNDAY"),
)

_HOUR = "(?:[01]?[0-9]|2[0-3])"
_SIXTY = "[0-5][0-9]"
_TIME_OF_DAY = (
    rf"(?:(?:,? (?:- |A LAS? |AT )?|T){_HOUR}(?::{_SIXTY}){{1,2}}|(?<=[0-9]{{8}})[T ]{_HOUR}(?:{_SIXTY}){{1,2}})"
    r"(?:[.,][0-9]+)?(?: ?[AP]\.? ?M\.?)?(?: ?(?:Z|UTC|GMT))?(?: ?[+-][0-9]{2}(?::?[0-9]{2})?)?(?= [0-9]{4}\z|\z)"
)
# A full date must follow, since MAR abbreviates both a weekday and a month.
_WEEKDAY = (
    rf"\A(?:{'|'.join(name[:length] for length in (9, 5, 4, 3) for name in WEEKDAYS)})\.?(?:, ?| )"
    r"(?=\w+[ ,./-]+\w+[ ,./-]+[0-9])"
)

# Patterns in priority order, each with its year-month-day replacement. They apply to the
# output of `normalize_date_text`, where month names become month numbers prefixed with M.
_DATE_FORMATS = (
    (r"([0-9]{4}) M?([0-9]{1,2}) ([0-9]{1,2})", "$1-$2-$3"),
    (r"([0-9]{1,2}) M?([0-9]{1,2}) ([0-9]{4})", "$3-$2-$1"),
    (r"M?([0-9]{1,2}) ([0-9]{1,2}) ([0-9]{4})", "$3-$1-$2"),
    (r"([0-9]{1,2}) M?([0-9]{1,2}) ([0-6][0-9])", "20$3-$2-$1"),
    (r"([0-9]{1,2}) M?([0-9]{1,2}) ([7-9][0-9])", "19$3-$2-$1"),
    (r"M?([0-9]{1,2}) ([0-9]{1,2}) ([0-6][0-9])", "20$3-$1-$2"),
    (r"M?([0-9]{1,2}) ([0-9]{1,2}) ([7-9][0-9])", "19$3-$1-$2"),
    (r"((?:19|20)[0-9]{2})([0-9]{2})([0-9]{2})", "$1-$2-$3"),
    (r"([0-9]{2})([0-9]{2})((?:19|20)[0-9]{2})", "$3-$2-$1"),
)
_SERIAL = r"\A([1-9][0-9]{4})(?:[.,][0-9]+)?\z"
# Lowercase, so it cannot collide with any other output of `normalize_date_text`.
_SERIAL_PREFIX = "serial "
_FILLERS = (
    r"(?<=[0-9])(?:(?:ST|ND|RD|TH|E?RO|ER|DO|TO|MO|VO|NO)\b|\.?[º°])| (?:DEL?|OF)(?= )"
)


def normalize_date_text(cell: ColumnOrName) -> Column:
    """The cell reduced to blank-separated parts: ``martes, 5 de marzo de 2024 10:30`` is ``5 M3 2024``."""
    text = translate(upper(normalize_whitespace(cell)), "ÁÉ", "AE")
    text = regexp_replace(text, _SERIAL, f"{_SERIAL_PREFIX}$1")
    for noise_pattern in (_TIME_OF_DAY, _FILLERS, _WEEKDAY):
        text = regexp_replace(text, noise_pattern, "")
    text = regexp_replace(text, r"\APRIMERO\b", "1")
    text = regexp_replace(text, r"\bSE(?:PT|TIEMBRE)\b", "SEP")
    for number, names in enumerate(zip(MONTH_NAMES, ENGLISH_MONTHS), start=1):
        month_pattern = "|".join([*names, *(name[:3] for name in names)])
        text = regexp_replace(
            text, rf"(?<![A-Z])(?:{month_pattern})(?![A-Z])", f" M{number} "
        )
    return trim(regexp_replace(text, r"(?<=[0-9])[ ,./-]+(?=[0-9M])", " "))


def parse_lenient_date(text: ColumnOrName) -> Column:
    """Parse the output of `normalize_date_text` as a date, preferring day-first when ambiguous."""
    candidates = []
    for pattern, replacement in _DATE_FORMATS:
        anchored = rf"\A(?!0000|.* 0000){pattern}\z"
        candidates.append(
            when(
                as_column(text).rlike(anchored),
                regexp_replace(text, anchored, replacement).try_cast("date"),
            )
        )
    serial = regexp_extract(text, rf"\A{_SERIAL_PREFIX}([0-9]+)\z", 1).try_cast("int")
    return coalesce(*candidates, date_add(lit(SERIAL_EPOCH).cast("date"), serial))


def looks_like_date(text: ColumnOrName) -> Column:
    """Check whether the output of `normalize_date_text` matches a date format, even if the date is invalid."""
    return as_column(text).rlike(
        r"\A(?:" + "|".join(pattern for pattern, _ in _DATE_FORMATS) + r")\z"
    )
