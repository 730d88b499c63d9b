"""Number parsing, binning and formatting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wrackline.functions.text import strip

_DECIMAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER = r"\A *+[+-]?\d++ *+\z"


def is_finite(number: Column) -> Column:
    """Return whether a number is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null so they do not propagate through sums and means."""
    return F.when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Stricter than a cast, which also accepts ``1d`` or ``NaN``."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """Parse a whole number in any decimal notation as a 32-bit integer: ``412.0`` but not ``17.5``."""
    number = parse_number(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def parse_typed_number(text: Column) -> Column:
    """Parse a manually entered number, allowing surrounding whitespace and a decimal point or comma."""
    return parse_number(F.replace(strip(text), F.lit(","), F.lit(".")))


def bucketize(number: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the first bin edge above the number, or else the last label. Nulls are preserved."""
    if len(labels) != len(edges) + 1:
        raise ValueError("bands need one label more than they have edges")
    bucket = F.when(number >= edges[-1], labels[-1])
    for edge, label in zip(edges, labels):
        bucket = bucket.when(number < edge, label)
    return bucket


def thousands_label(number: Column) -> Column:
    """Format ``1234567.8`` as ``1,234,568``, using half-even rounding. Locale-independent."""
    return F.format_number(F.bround(number), 0)


def percent_label(share: Column) -> Column:
    """Format ``0.04`` as ``4.0%``, using half-even rounding. Locale-independent."""
    return F.format_string("%.1f%%", F.bround(share * 100, 1))
