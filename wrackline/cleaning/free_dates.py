"""Best-effort parsing of dates that match none of the accepted formats.

Inferred dates are for review only and are never applied to the cleaned samples automatically.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.functions.dates import DAY, MONTH, YEAR, parse_date, parse_bounded_date
from wrackline.functions.literals import typed_literal
from wrackline.sources.scratch import materialize

_MONTH_NAMES = "january february march april may june july august september october november december".split()
# Map each month name, and every prefix of at least three letters, to the month number.
_MONTH_NUMBERS = {
    name[:length]: number
    for number, name in enumerate(_MONTH_NAMES, 1)
    for length in range(3, len(name) + 1)
}

_DAY = f"(?<day>{DAY})"
_MONTH = f"(?<month>{MONTH})"
_NAME = f"(?<month>{'|'.join(_MONTH_NUMBERS)})"
_YEAR = f"(?<year>{YEAR})"
_ANY_YEAR = rf"(?<year>{YEAR}|\d\d)"

# Tokens to strip before parsing: times of day, weekdays, ordinal suffixes and "of".
_NOISE = (
    r"[t\s]\d\d?:\d\d(?::\d\d(?:\.\d+)?)?\s*(?:[ap]m)?\s*(?:z|utc|gmt|[+-]\d\d(?::?\d\d)?)?"
    r"|\b(?:mon|tues?|wed(?:nes)?|thu(?:rs)?|fri|sat(?:ur)?|sun)(?:day)?\b"
    r"|(?<=\d)(?:st|nd|rd|th)\b|\bof\b"
)
_SEPARATORS = r"[\p{IsWhite_Space},./'-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"

# Date layouts in priority order. As in the accepted formats, month-first takes precedence when ambiguous.
_LAYOUTS = {
    "day name year": f"{_DAY} {_NAME} {_ANY_YEAR}",
    "name day year": f"{_NAME} {_DAY} {_ANY_YEAR}",
    "year name day": f"{_YEAR} {_NAME} {_DAY}",
    "year month day": f"{_YEAR} {_MONTH} {_DAY}",
    "month day year": f"{_MONTH} {_DAY} {_ANY_YEAR}",
    "day month year": f"{_DAY} {_MONTH} {_ANY_YEAR}",
    "eight digits": rf"{_YEAR}(?<month>\d\d)(?<day>\d\d)",
    "name year": f"{_NAME} {_YEAR}",
    "year name": f"{_YEAR} {_NAME}",
    "month year": f"{_MONTH} {_YEAR}",
    "year month": f"{_YEAR} {_MONTH}",
    "year": _YEAR,
}

# Cutoff for two-digit years when no date can be parsed, following the POSIX convention.
_DEFAULT_LAST_YEAR = 2068


def infer_dates(samples_df: DataFrame) -> DataFrame:
    """Return one row per distinct unparseable ``full_date`` string, with a ``guessed_date`` where possible.

    ``date_precision`` is ``day``, ``month`` or ``year``; partial dates default to the first day of
    the period. ``is_ambiguous`` flags dates whose day and month could be swapped. Two-digit years
    resolve to the 100-year window ending at the estimated last sampling year. ``guessed_date`` is
    null for invalid dates and unrecognized strings.
    """
    counts_df = (
        samples_df.groupBy(F.col("full_date").alias("raw_date"))
        .agg(F.count("*").alias("n_rows"))
        .dropna()
    )
    dates_df = materialize(counts_df.withColumn("known", parse_date(F.col("raw_date"))))
    last_year = _estimate_last_sampling_year(dates_df)

    normalized_text = F.regexp_replace(
        F.regexp_replace(F.lower("raw_date"), _NOISE, " "), _SEPARATORS, " "
    )
    unparsed_df = dates_df.filter("known IS NULL").withColumn(
        "words", F.trim(normalized_text)
    )
    parts_df = unparsed_df.withColumn("parts", _extract_date_parts(F.col("words")))
    layout, precision, year_text, month, day = (
        F.col("parts")[index] for index in range(5)
    )
    year = year_text.cast("int")
    year = F.when(
        F.length(year_text) == 2, last_year - F.pmod(last_year - year, F.lit(100))
    ).otherwise(year)
    month = F.coalesce(
        F.try_element_at(typed_literal(_MONTH_NUMBERS, "map<string,int>"), month),
        month.try_cast("int"),
    )
    is_ambiguous = (
        (layout == "month day year")
        & (day.cast("int") <= 12)
        & (day.cast("int") != month)
    )

    inferred_df = parts_df.withColumn(
        "guessed_date",
        parse_bounded_date(F.concat(year, F.lit("-"), month, F.lit("-"), day)),
    )
    metadata = {
        "date_precision": precision,
        "layout": layout,
        "is_ambiguous": is_ambiguous,
    }
    metadata_cols = [
        F.when(F.col("guessed_date").isNotNull(), expr).alias(name)
        for name, expr in metadata.items()
    ]
    return inferred_df.select("raw_date", "guessed_date", *metadata_cols, "n_rows")


def _extract_date_parts(text: Column) -> Column:
    """Return a string array of layout, precision, year, month and day for the first matching layout."""
    candidates = []
    for layout, pattern in _LAYOUTS.items():
        group_names = [
            part for part in ("year", "month", "day") if f"<{part}>" in pattern
        ]
        date_parts = [f"${{{part}}}" for part in group_names] + ["1"] * (
            3 - len(group_names)
        )
        anchored_pattern = rf"\A{pattern}\z"
        replacement = ";".join([layout, group_names[-1], *date_parts])
        candidates.append(
            F.when(
                text.rlike(anchored_pattern),
                F.regexp_replace(text, anchored_pattern, replacement),
            )
        )
    return F.split(F.coalesce(*candidates), ";")


def _estimate_last_sampling_year(dates_df: DataFrame) -> int:
    """Return the 99th percentile sample year plus one, since the maximum may be a data entry error."""
    year_counts = sorted(
        dates_df.dropna().groupBy(F.year("known")).sum("n_rows").collect()
    )
    cumulative = list(accumulate(n_rows for _, n_rows in year_counts))
    return next(
        (
            year + 1
            for (year, _), n in zip(year_counts, cumulative)
            if n >= 0.99 * cumulative[-1]
        ),
        _DEFAULT_LAST_YEAR,
    )
