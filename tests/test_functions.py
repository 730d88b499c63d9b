"""Test column expressions on hand-picked values and against Python's string and date handling."""

from __future__ import annotations

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import evaluate, create_df, collect_sorted
from wrackline.cleaning.labels import canonical_spelling
from wrackline.cleaning.rules import depth_band, filter_valid_coordinates
from wrackline.functions import dates, geo, numbers, text

property_test_settings = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)

texts = st.lists(
    st.text("abzABZéÉяЯ3_-'/(!~🌊 \t\n\xa0 ", max_size=10), min_size=60, max_size=60
)


def assert_evaluates_to(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


@property_test_settings
@given(values=texts)
def test_strip_matches_python(spark, values):
    assert evaluate(spark, text.strip, values) == [value.strip() for value in values]


@property_test_settings
@given(values=texts)
def test_title_case_matches_python(spark, values):
    assert evaluate(spark, text.title_case, values) == [
        value.title() for value in values
    ]


def test_title_case_treats_non_letters_as_word_boundaries(spark):
    cases = {
        "o'neil net": "O'Neil Net",
        "3d NET": "3D Net",
        "grab/core (x)": "Grab/Core (X)",
        "海a": "海a",
        None: None,
    }
    assert_evaluates_to(spark, text.title_case, cases)


def test_long_strings_are_not_truncated(spark):
    long_text = "ab-" * 20_000
    result = evaluate(
        spark,
        lambda value: text.title_case(text.strip(value)),
        [" " * 5_000 + long_text + "\t"],
    )
    assert result == [long_text.title()]


def test_canonical_spelling_ignores_only_case_and_accents(spark):
    spellings = [
        "Río",
        "rio",
        "RIO",
        "Río",
        "rio ",
        "rio\xa0",
        "r-io",
        "r'io",
        "r’io",
        "",
        None,
    ]
    result = evaluate(spark, lambda _: canonical_spelling("value"), spellings)
    assert result == ["RIO"] * 4 + spellings[4:]


def test_parse_date_uses_first_format_that_yields_valid_date(spark):
    cases = {
        "7-3-1989": (date(1989, 7, 3), 1),
        "\xa007-03-1989 ": (date(1989, 7, 3), 1),
        "03/04/2001": (date(2001, 3, 4), 2),
        "1989-7-3": (date(1989, 7, 3), 3),
        "7/13/1989 12:00:00 pM": (date(1989, 7, 13), 4),
        "2020-02-29 23:59:59": (date(2020, 2, 29), 5),
        "13/04/2001": (date(2001, 4, 13), 6),
        "09-22-1677": (date(1677, 9, 22), 1),
        "04-11-2262": (date(2262, 4, 11), 1),
        "05/04/2262": (date(2262, 4, 5), 6),
    }
    assert_evaluates_to(
        spark,
        lambda value: F.struct(dates.parse_date(value), dates.date_form(value)),
        cases,
    )


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    invalid_dates = [
        *(
            "02-30-2020",
            "13-04-2001",
            "0-1-2000",
            "09-21-1677",
            "04-12-2262",
            "1-1-0000",
            "6/5/98",
            "Mar 2001",
        ),
        *(
            "2001",
            "2001-03",
            "3-4/2001",
            "7/13/1989 0:00:00 AM",
            "2021-08-31 24:00:00",
            "2021-08-31T10:00:00",
        ),
        *("1-1-2000 x", "1-1-2000\nx", "", None),
    ]
    assert set(evaluate(spark, dates.parse_date, invalid_dates)) == {None}
    assert set(evaluate(spark, dates.date_form, invalid_dates)) == {None}


@property_test_settings
@given(
    days=st.lists(
        st.dates(date(1677, 9, 22), date(2262, 4, 11)), min_size=40, max_size=40
    )
)
def test_dates_round_trip_through_strings_and_date_keys(spark, days):
    formats = ("{0:%m-%d-%Y}", "{0.month}/{0.day}/{0.year}", " {0} 7:05:00")
    date_strings = [fmt.format(day) for fmt in formats for day in days]
    parsed = evaluate(spark, dates.parse_date, date_strings)
    assert parsed == days * len(formats)
    assert (
        evaluate(
            spark, lambda day: dates.date_from_key(dates.date_key(day)), days, "date"
        )
        == days
    )


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, [True, True, True, True]),
        (date(2010, 1, 1), None, [False, True, True, False]),
        (None, date(2011, 1, 1), [True, True, False, False]),
        (date(2010, 1, 1), date(2011, 1, 1), [False, True, False, False]),
    ],
)
def test_date_window_includes_start_and_excludes_end(spark, start, end, expected):
    days = [date(2009, 12, 31), date(2010, 1, 1), date(2011, 1, 1), None]
    assert (
        list(
            map(
                bool,
                evaluate(spark, dates.DateWindow(start, end).contains, days, "date"),
            )
        )
        == expected
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {" 1.2E3 ": 1200.0, "+.5": 0.5, "5.": 5.0, "-0": 0.0}
    cases |= dict.fromkeys(
        ["3,5", "<0.01", "1d", "0x10", "NaN", "inf", "1e999", "\t4", "٣", ".", "", None]
    )
    assert_evaluates_to(spark, numbers.parse_number, cases)


def test_parse_count_accepts_only_32_bit_integers(spark):
    cases = {
        "412.0": 412,
        "1e3": 1000,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "17.5": None,
    }
    assert_evaluates_to(spark, numbers.parse_count, cases)


def test_parse_typed_number_accepts_decimal_comma(spark):
    assert_evaluates_to(
        spark,
        numbers.parse_typed_number,
        {"\t2,5\xa0": 2.5, "1,234.5": None, "~40": None, "12 m": None},
    )


def test_depth_bands_exclude_upper_bound(spark):
    cases = {
        -1.0: "0–5m",
        4.99: "0–5m",
        5.0: "5–20m",
        20.0: "20–50m",
        50.0: "50–200m",
        200.0: "200m+",
        None: "Unknown",
    }
    assert_evaluates_to(spark, depth_band, cases, "double")


def test_labels_round_half_to_even(spark):
    totals = {1234567.8: "1,234,568", 2.5: "2", -0.4: "0", 1001.5: "1,002"}
    assert_evaluates_to(spark, numbers.thousands_label, totals, "double")
    assert_evaluates_to(
        spark,
        numbers.percent_label,
        {0.04: "4.0%", 0.0625: "6.2%", 0.1875: "18.8%", 1.0: "100.0%"},
        "double",
    )


def test_longitudes_are_wrapped_once(spark):
    coordinates = [
        (90.0, 180.0),
        (0.0, 200.25),
        (1.0, 540.0),
        (0.0, -190.0),
        (0.0, 600.0),
        (90.5, 0.0),
    ]
    coordinates += [(math.nan, 0.0), (0.0, math.inf), (None, 0.0)]
    valid_df = filter_valid_coordinates(
        create_df(spark, "latitude double, longitude double", coordinates)
    )
    assert (
        collect_sorted(valid_df)
        == collect_sorted(filter_valid_coordinates(valid_df))
        == [(0.0, -159.75), (1.0, 180.0), (90.0, 180.0)]
    )


def test_boundary_coordinates_map_to_valid_grid_cells(spark):
    assert_evaluates_to(
        spark, geo.grid_row, {90.0: 179, -90.0: -180, -0.1: -1, 0.5: 1}, "double"
    )
    assert_evaluates_to(
        spark, geo.grid_column, {180.0: -360, -180.0: -360, 179.9: 359}, "double"
    )


def test_bucketize_rejects_mismatched_label_count(spark):
    with pytest.raises(ValueError, match="one label more"):
        numbers.bucketize(F.lit(1), [1, 2], ["low", "high"])
