"""Helpers to select columns by type and apply the same aggregations to each column in one scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StringType

from wrackline.functions.numbers import finite_or_null
from wrackline.functions.text import quoted
from wrackline.operators.frames import melt

_KIND_BY_TYPE = {IntegralType: "integer", FractionalType: "float", StringType: "text"}


def get_column_kinds(df: DataFrame) -> dict[str, str]:
    """Classify each column by data type as ``integer``, ``float``, ``text`` or ``other``."""
    return {
        field.name: next(
            (
                kind
                for base, kind in _KIND_BY_TYPE.items()
                if isinstance(field.dataType, base)
            ),
            "other",
        )
        for field in df.schema
    }


def select_text_columns(df: DataFrame) -> DataFrame:
    """Select the text columns."""
    return df.select(
        *[quoted(name) for name, kind in get_column_kinds(df).items() if kind == "text"]
    )


def select_numeric_columns(df: DataFrame) -> DataFrame:
    """Select the numeric columns as doubles, replacing NaN and infinities with null."""
    numeric_cols = [
        name
        for name, kind in get_column_kinds(df).items()
        if kind in ("integer", "float")
    ]
    return df.select(
        *[
            finite_or_null(F.expr(f"double({quoted(name)})")).alias(name)
            for name in numeric_cols
        ]
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def aggregate_per_column(df: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
    """Aggregate each column and return one row per ``column_name``, even for an empty table.

    ``aggregations`` maps output names to SQL aggregate expressions, with ``{0}`` as the column placeholder.
    """
    struct_template = (
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in aggregations.items())
        + ") AS {0}"
    )
    aggregated = df.selectExpr(
        *[struct_template.format(quoted(name)) for name in df.columns]
    )
    return melt(aggregated, df.columns, "figures").select("column_name", "figures.*")
