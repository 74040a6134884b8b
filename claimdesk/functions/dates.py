"""Time-zone-independent parsing of date cells, month names and reporting periods."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat_ws,
    datediff,
    lit,
    nullif,
    substring,
    try_element_at,
    when,
)

from claimdesk.functions.text import ColumnOrName, as_column, matches

# Month names as the sheets spell them, in calendar order.
MONTH_NAMES = (
    "ENERO",
    "FEBRERO",
    "MARZO",
    "ABRIL",
    "MAYO",
    "JUNIO",
    "JULIO",
    "AGOSTO",
    "SEPTIEMBRE",
    "OCTUBRE",
    "NOVIEMBRE",
    "DICIEMBRE",
)

DAYS_PER_YEAR = 365.25

_YEAR = "(?!0000)[0-9]{4}"


def parse_iso_date(cell: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    return when(
        matches(cell, _YEAR + "-[0-9]{2}-[0-9]{2}"), as_column(cell).try_cast("date")
    )


def parse_day_first_date(cell: ColumnOrName, separator: str = "/") -> Column:
    """Parse a strict ``dd/MM/yyyy`` date with a configurable separator, returning null if invalid."""
    iso_text = concat_ws(
        "-", substring(cell, 7, 4), substring(cell, 4, 2), substring(cell, 1, 2)
    )
    return when(
        matches(cell, f"[{separator}]".join(["[0-9]{2}", "[0-9]{2}", _YEAR])),
        iso_text.try_cast("date"),
    )


def day(cell: ColumnOrName) -> Column:
    """Parse a date in either accepted format (``yyyy-MM-dd`` or ``dd/MM/yyyy``), returning null if invalid."""
    return coalesce(parse_iso_date(cell), parse_day_first_date(cell))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, or null if either cannot be parsed."""
    return datediff(day(end), day(start))


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return days_between(start, end) / DAYS_PER_YEAR


def year_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(as_column(date).cast("string"), 1, 7)


def month_name(number: ColumnOrName) -> Column:
    """Return the Spanish name for a month number (1 to 12)."""
    return try_element_at(lit(list(MONTH_NAMES)), as_column(number))


def month_number(name: ColumnOrName) -> Column:
    """Return the number for a month name, or null if there is no exact match."""
    return nullif(array_position(lit(list(MONTH_NAMES)), as_column(name)), lit(0)).cast(
        "int"
    )


def parse_date_param(name: str, text: str) -> dt.date:
    """Parse a ``dd/MM/yyyy`` parameter. ``name`` identifies it in error messages."""
    return _parse_param(name, text, "%d/%m/%Y", "dd/MM/yyyy")


def parse_month_param(text: str) -> dt.date:
    """Parse a ``yyyy-MM`` parameter as the first day of that month."""
    return _parse_param("month", text, "%Y-%m", "yyyy-MM")


def next_month(date: dt.date) -> dt.date:
    """Return the first day of the following month."""
    return (date.replace(day=1) + dt.timedelta(days=31)).replace(day=1)


def _parse_param(
    name: str, text: str, date_format: str, display_format: str
) -> dt.date:
    try:
        return dt.datetime.strptime(text, date_format).date()
    except (TypeError, ValueError):
        raise ValueError(
            f"{name} must be given as {display_format}, not {text!r}"
        ) from None


@dataclass(frozen=True)
class Period:
    """A reporting period. Its filters are simple ranges, which allows predicate pushdown on date columns."""

    start: dt.date
    cutoff: dt.date

    def __post_init__(self) -> None:
        if self.cutoff < self.start:
            raise ValueError(
                f"the cutoff {self.cutoff} lies before the start {self.start}"
            )

    @classmethod
    def parse(cls, start: str, cutoff: str) -> Period:
        """Create a period from two ``dd/MM/yyyy`` parameters."""
        return cls(parse_date_param("start", start), parse_date_param("cutoff", cutoff))

    @classmethod
    def of_months(cls, first: str, last: str | None = None) -> Period:
        """Create a period spanning full calendar months, given as ``yyyy-MM``."""
        return cls(
            parse_month_param(first),
            next_month(parse_month_param(last or first)) - dt.timedelta(days=1),
        )

    @property
    def label(self) -> str:
        return f"{self.start:%Y%m%d}-{self.cutoff:%Y%m%d}"

    @property
    def months(self) -> list[str]:
        """All months that overlap the period, as ``yyyy-MM``."""
        first, last = (
            date.year * 12 + date.month - 1 for date in (self.start, self.cutoff)
        )
        return [
            f"{index // 12:04d}-{index % 12 + 1:02d}"
            for index in range(first, last + 1)
        ]

    @property
    def previous_cutoff(self) -> dt.date:
        """The cutoff minus one month, clamped to the last day of that month."""
        month_end = self.cutoff.replace(day=1) - dt.timedelta(days=1)
        return month_end.replace(day=min(self.cutoff.day, month_end.day))

    def includes(self, date: ColumnOrName) -> Column:
        """Check whether ``start <= date <= cutoff``."""
        return as_column(date).between(
            _date_literal(self.start), _date_literal(self.cutoff)
        )

    def includes_after_start(self, date: ColumnOrName) -> Column:
        """Check whether ``start < date <= cutoff``."""
        return (as_column(date) > _date_literal(self.start)) & (
            as_column(date) <= _date_literal(self.cutoff)
        )

    def already_closed(self, date: ColumnOrName) -> Column:
        """Check whether ``start < date < previous_cutoff``. Data in this range must no longer change."""
        return (as_column(date) > _date_literal(self.start)) & (
            as_column(date) < _date_literal(self.previous_cutoff)
        )


def _date_literal(date: dt.date) -> Column:
    return lit(date.isoformat()).cast("date")
