"""Sampling date helpers: supported formats, the ``yyyyMMdd`` key and reporting windows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60
_NANOS_PER_DAY = SECONDS_PER_DAY * 10**9

YEAR = r"\d{4}"
MONTH = r"(?:0?[1-9]|1[0-2])"
DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_CLOCK_12 = r"(?:1[0-2]|0?[1-9]):[0-5]\d:[0-5]\d [AaPp][Mm]"
_CLOCK_24 = r"(?:2[0-3]|[01]?\d):[0-5]\d:[0-5]\d"

# A regex capturing a string's first three numbers, and replacements that reorder them as year-month-day.
_THREE_NUMBERS = r"(?s)\A\D*+(\d++).(\d++).(\d++).*+"
_MONTH_FIRST = "$3-$1-$2"
_YEAR_FIRST = "$1-$2-$3"
_DAY_FIRST = "$3-$2-$1"

# Supported formats, numbered from 1. The last overlaps with the second and is only a fallback for
# when that one fails to parse. All other formats are mutually exclusive.
_DATE_FORMATS = {
    f"{MONTH}-{DAY}-{YEAR}": _MONTH_FIRST,
    f"{MONTH}/{DAY}/{YEAR}": _MONTH_FIRST,
    f"{YEAR}-{MONTH}-{DAY}": _YEAR_FIRST,
    f"{MONTH}/{DAY}/{YEAR} {_CLOCK_12}": _MONTH_FIRST,
    f"{YEAR}-{MONTH}-{DAY} {_CLOCK_24}": _YEAR_FIRST,
    f"{DAY}/{MONTH}/{YEAR}": _DAY_FIRST,
}


def full_match_pattern(*patterns: str) -> str:
    """Build a regex that matches a whole string against any of the patterns, ignoring surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+(?:{'|'.join(patterns)})\p{{IsWhite_Space}}*+\z"


def parse_bounded_date(iso_text: Column) -> Column:
    """Parse a ``year-month-day`` string, returning null unless it is a valid date from 1677-09-22 to 2262-04-11.

    This is the range of nanosecond timestamps; dates outside it are treated as typos.
    """
    # Comparing against both bounds would evaluate the input three times. An overflow check evaluates it once.
    nanos = F.try_multiply(
        F.unix_date(iso_text.try_cast("date")), F.lit(_NANOS_PER_DAY)
    )
    return F.date_from_unix_date((nanos / _NANOS_PER_DAY).cast("int"))


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return F.lit(day.isoformat()).cast("date")


def _matches_field_order(text: Column, order: str) -> Column:
    return text.rlike(
        full_match_pattern(
            *[pattern for pattern in _DATE_FORMATS if _DATE_FORMATS[pattern] == order]
        )
    )


def _parse_month_or_year_first(text: Column) -> Column:
    order = F.when(_matches_field_order(text, _YEAR_FIRST), _YEAR_FIRST).when(
        _matches_field_order(text, _MONTH_FIRST), _MONTH_FIRST
    )
    # Most values use the first format with no padding. Moving the year is cheaper than a regex replacement.
    year_first = F.concat_ws(
        "-", F.substring_index(text, "-", -1), F.substring_index(text, "-", 2)
    )
    fast_path = F.when(text.rlike(r"\A\d\d?-\d\d?-\d{4}\z"), year_first)
    return parse_bounded_date(
        fast_path.otherwise(F.regexp_replace(text, _THREE_NUMBERS, order))
    )


def _parse_day_first(text: Column) -> Column:
    return parse_bounded_date(
        F.when(
            _matches_field_order(text, _DAY_FIRST),
            F.regexp_replace(text, _THREE_NUMBERS, _DAY_FIRST),
        )
    )


def parse_date(text: Column) -> Column:
    """Parse a date in any supported format, returning null on failure. The time component is dropped."""
    return F.coalesce(_parse_month_or_year_first(text), _parse_day_first(text))


def date_form(text: Column) -> Column:
    """Return the number (1 to 6) of the format that :func:`parse_date` uses, or null if unparseable."""
    first_match = F.coalesce(
        *[
            F.when(text.rlike(full_match_pattern(pattern)), number)
            for number, pattern in enumerate(_DATE_FORMATS, 1)
        ]
    )
    return F.when(_parse_month_or_year_first(text).isNotNull(), first_match).when(
        _parse_day_first(text).isNotNull(), len(_DATE_FORMATS)
    )


def date_key(day: Column) -> Column:
    """Return the integer key ``yyyyMMdd``. It preserves date order, so facts can be filtered without a join."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def date_from_key(key: Column) -> Column:
    """Convert a :func:`date_key` back to a date."""
    return F.make_date(F.floor(key / 10000), F.floor(key / 100) % 100, key % 100)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


@dataclass(frozen=True)
class DateWindow:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive). Both bounds are optional.

    Rows with a null date are included only when neither bound is set.
    """

    start: date | None = None
    end: date | None = None

    def contains(
        self, day: Column, stored_as: Callable[[Column], Column] = lambda bound: bound
    ) -> Column:
        """Return whether ``day`` is in the window. ``stored_as`` converts the bounds if ``day`` is a date key."""
        in_window = F.lit(True)
        if self.start is not None:
            in_window &= day >= stored_as(date_literal(self.start))
        if self.end is not None:
            in_window &= day < stored_as(date_literal(self.end))
        return in_window

    def touches(self, year: Column) -> Column:
        """Return whether ``year`` overlaps the window."""
        overlaps = F.lit(True)
        if self.start is not None:
            overlaps &= year >= self.start.year
        if self.end is not None:
            overlaps &= year <= self.end.year - (
                (self.end.month, self.end.day) == (1, 1)
            )
        return overlaps


ALL_DATES = DateWindow()
