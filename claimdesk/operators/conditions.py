"""Column predicates used to build validation rules.

The rule catalog passes cells as positional arguments and parameters as keyword arguments.
Unless documented otherwise, a check fails on an empty or unparseable cell.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    month,
    regexp_replace,
    right,
    substring,
)

from claimdesk.functions import dates, numbers
from claimdesk.functions.free_dates import normalize_date_text, parse_lenient_date
from claimdesk.functions.text import (
    SPACE,
    ColumnOrName,
    as_column,
    is_true,
    has_extra_whitespace,
    matches,
    remove_substrings,
)

# Cell formats of the claim sheets.
CASE_NUMBER = SPACE.join(["[0-9]{4}", "[0-9]{2}", "[0-9]{3}", "[0-9]{6}"])
PERCENTAGE = r"[0-9]+\.[0-9]{1,2}|[0-9]{2}%;[0-9]{2}%"
EXPIRY = "[0-9]{2}/[0-9]{2}/[0-9]{4};[0-9]{1,12}"
YES_NO = ("SI", "NO")

_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def filled(cell: ColumnOrName) -> Column:
    """Check that the cell is not null. An empty string passes."""
    return isnotnull(cell)


def empty(cell: ColumnOrName) -> Column:
    """Check that the cell is null."""
    return isnull(cell)


def equals(cell: ColumnOrName, *, text: str) -> Column:
    """Check that the cell exactly matches ``text``."""
    return as_column(cell) == text


def one_of(cell: ColumnOrName, *, options: Sequence[str]) -> Column:
    """Check that the cell exactly matches one of the options."""
    return as_column(cell).isin(*options)


def starts_with(cell: ColumnOrName, *, prefixes: Sequence[str]) -> Column:
    """Check that the cell starts with one of the prefixes."""
    return reduce(
        operator.or_, (as_column(cell).startswith(prefix) for prefix in prefixes)
    )


def pattern(cell: ColumnOrName, *, regex: str) -> Column:
    """Check that the entire cell matches a Java regular expression."""
    return matches(cell, regex)


def digits(cell: ColumnOrName, *, ignoring: str = "") -> Column:
    """Check that the cell is one or more ASCII digits after removing the characters in ``ignoring``."""
    return matches(remove_substrings(cell, ignoring), "[0-9]+")


def integer(cell: ColumnOrName, *, ignoring: str = "") -> Column:
    """Check that the cell is an integer of any length, allowing a sign and surrounding whitespace."""
    return matches(remove_substrings(cell, ignoring), f"{SPACE}*[+-]?[0-9]+{SPACE}*")


def in_range(cell: ColumnOrName, *, low: Decimal, high: Decimal) -> Column:
    """Check that the cell is an unsigned decimal between ``low`` and ``high``, inclusive."""
    return numbers.read_as(cell, r"[0-9]{1,9}(\.[0-9]{1,9})?", "decimal(18,9)").between(
        low, high
    )


def length(cell: ColumnOrName, *, size: int) -> Column:
    """Check that the cell has exactly ``size`` code points."""
    return F.length(cell) == size


def integer_length(cell: ColumnOrName, *, size: int) -> Column:
    """Check that the cell consists of exactly ``size`` digits, excluding leading zeros."""
    return F.length(numbers.integer_text(cell)) == size


def alphanumeric(cell: ColumnOrName) -> Column:
    """Check that the cell contains no characters other than ASCII letters and digits."""
    return matches(cell, "[a-zA-Z0-9]*")


def clean_name(cell: ColumnOrName) -> Column:
    """Check that the cell contains only ASCII letters, digits, ñ, Ñ and whitespace.

    Leading, trailing and consecutive spaces are not allowed.
    """
    name = as_column(cell)
    has_extra_spaces = name.startswith(" ") | name.endswith(" ") | name.contains("  ")
    return matches(name, f"[a-zA-Z0-9ñÑ{SPACE}]*") & ~has_extra_spaces


def no_space(cell: ColumnOrName) -> Column:
    """Check that the cell contains no whitespace."""
    return ~as_column(cell).rlike(SPACE)


def single_spaced(cell: ColumnOrName) -> Column:
    """Check that the cell has no consecutive whitespace characters."""
    return ~as_column(cell).rlike(SPACE + SPACE)


def tidy(cell: ColumnOrName) -> Column:
    """Check that the cell has no leading, trailing or consecutive whitespace."""
    return ~has_extra_whitespace(cell)


def case_number(cell: ColumnOrName) -> Column:
    """A case number such as ``2024 01 003 007030``."""
    return matches(cell, CASE_NUMBER)


def percentage(cell: ColumnOrName, *, allow_whole: bool = False) -> Column:
    """Check for a share such as ``0.35`` or ``35%;15%``, ignoring spaces. ``allow_whole`` also accepts ``1``."""
    return matches(
        remove_substrings(cell, " "), PERCENTAGE + ("|1" if allow_whole else "")
    )


def expiry(cell: ColumnOrName) -> Column:
    """A due date and instalment such as ``01/03/2024;12``."""
    return matches(cell, EXPIRY)


def iso_date(cell: ColumnOrName) -> Column:
    """Check that the cell is a valid date in ``yyyy-MM-dd`` format."""
    return dates.parse_iso_date(cell).isNotNull()


def date(cell: ColumnOrName) -> Column:
    """Check that the cell is a valid date in ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format."""
    return dates.day(cell).isNotNull()


def any_date(cell: ColumnOrName) -> Column:
    """Check that the cell is a valid date in any common format."""
    return date(cell) | exists(
        array(normalize_date_text(cell)),
        lambda parts: parse_lenient_date(parts).isNotNull(),
    )


def date_order(first: ColumnOrName, second: ColumnOrName, *, order: str) -> Column:
    """Compare the first date to the second using the ``order`` operator: ``<``, ``<=``, ``>`` or ``>=``."""
    if order not in _COMPARISON_OPERATORS:
        raise ValueError(
            f"order must be one of {', '.join(_COMPARISON_OPERATORS)}, not {order!r}"
        )
    return _COMPARISON_OPERATORS[order](dates.day(first), dates.day(second))


def month_of_date(name: ColumnOrName, date_cell: ColumnOrName) -> Column:
    """Check that ``name`` is the month name of the date in ``date_cell``."""
    return as_column(name) == dates.month_name(month(dates.day(date_cell)))


def at_most_years(
    start_date: ColumnOrName, end_date: ColumnOrName, *, years: float
) -> Column:
    """Check that the interval between two dates is at most ``years``. An unparseable date passes."""
    return ~is_true(dates.years_between(start_date, end_date) > years)


def at_least_years(
    start_date: ColumnOrName, end_date: ColumnOrName, *, years: float
) -> Column:
    """Check that the interval between two dates is at least ``years``. An unparseable date passes."""
    return ~is_true(dates.years_between(start_date, end_date) < years)


def same(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Check that two cells are equal or both null."""
    return as_column(first).eqNullSafe(as_column(second))


def code_prefixes(
    claim: ColumnOrName,
    policy: ColumnOrName,
    line_code: ColumnOrName,
    document: ColumnOrName,
) -> Column:
    """Check that claim and policy start with the line code's last two characters, or that claim equals document."""
    prefix = right(line_code, lit(2))
    return (
        (substring(claim, 1, 2) == prefix) & (substring(policy, 1, 2) == prefix)
    ) | same(claim, document)


def composed_claim(
    claim: ColumnOrName, document: ColumnOrName, loss_date: ColumnOrName
) -> Column:
    """Check that the claim is the document number without leading zeros, followed by the ``ddMMyyyy`` loss date."""
    date_suffix = regexp_replace(
        dates.day(loss_date).cast("string"), "(.{4})-(..)-(..)", "$3$2$1"
    )
    return as_column(claim) == concat(numbers.integer_text(document), date_suffix)


def whole_share(cell: ColumnOrName) -> Column:
    """Check that the share is 1, meaning there is no co-insurance."""
    return matches(cell, r"0*1(\.0+)?")


def shares_add_up(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Check that two ratios sum to exactly 1."""
    return numbers.ratio(first) + numbers.ratio(second) == 1


def share_of_amount(
    amount: ColumnOrName, share: ColumnOrName, value: ColumnOrName
) -> Column:
    """Check that ``amount * share``, rounded half-even to cents, equals ``value``."""
    return numbers.round_to_cents(
        numbers.money(amount) * numbers.ratio(share)
    ) == numbers.money(value)


def positive_share(amount: ColumnOrName, share: ColumnOrName) -> Column:
    """Check that ``amount * share`` is greater than zero."""
    return numbers.money(amount) * numbers.ratio(share) > 0
