"""Approximate profiling with sketches. Each profile scans once and shuffles only a few KB per column and task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from wrackline.operators.quantiles import QUARTILES
from wrackline.profiling.columns import (
    select_numeric_columns,
    aggregate_per_column,
    select_text_columns,
)

# The relative rank error of an approximate quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Log2 of the number of HyperLogLog registers. This gives a standard error of about 0.8%.
DISTINCT_PRECISION = 14


def sketch_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of each numeric column's finite values."""
    percentiles_sql = ", ".join(map(str, QUARTILES.values()))
    aggregations = {
        "n_values": "count({0})",
        "min_value": "min({0})",
        "quartiles": f"percentile_approx({{0}}, array({percentiles_sql}), {QUANTILE_ACCURACY})",
        "max_value": "max({0})",
    }
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    stats = aggregate_per_column(select_numeric_columns(df), aggregations)
    return stats.selectExpr(
        "column_name", "n_values", "min_value", *quartile_exprs, "max_value"
    )


def sketch_distinct(df: DataFrame) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each text column."""
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    sketch_sql = (
        f"hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {DISTINCT_PRECISION})"
    )
    return aggregate_per_column(
        select_text_columns(df),
        {
            "n_values": "count({0})",
            "approx_distinct": f"hll_sketch_estimate({sketch_sql})",
        },
    )


def find_frequent_values(df: DataFrame, support: float = 0.01) -> DataFrame:
    """Return the frequent values of each text column, with approximate counts.

    Includes every value that makes up at least ``support`` of a column's non-null values, and none
    below half that fraction.
    """
    # Filter out nulls, because the sketch's error grows with the total number of items it sees.
    # Tracking this many items keeps the error below a tenth of the support threshold.
    top_k = math.ceil(2 / support)
    max_items_tracked = math.ceil(40 / support)
    aggregations = {
        "n_values": "count({0})",
        "top": f"approx_top_k({{0}}, {top_k}, {max_items_tracked}) FILTER (WHERE {{0}} IS NOT NULL)",
    }
    candidates = aggregate_per_column(select_text_columns(df), aggregations).selectExpr(
        "column_name", "inline(top) AS (text_value, approx_count)", "n_values"
    )
    return candidates.filter(f"approx_count >= {0.75 * support}D * n_values")
