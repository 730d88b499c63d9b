"""Exact profiling for any table. Values are not normalized: case and whitespace matter, and ``''`` is not null."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal
from wrackline.operators.frames import literal_table, melt
from wrackline.operators.quantiles import QUARTILES, interpolated_quantiles
from wrackline.operators.ranking import rank_top_n
from wrackline.profiling.columns import (
    select_numeric_columns,
    aggregate_per_column,
    select_text_columns,
    get_column_kinds,
    replace_nan_with_null,
)
from wrackline.sources.scratch import materialize

MAX_MISSING = 10_000


def preview(rows: DataFrame, sort_key: str, n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` rows by non-null ``sort_key``, with row numbers and NaN replaced by null.

    The cutoff key is computed first, so that the other columns are read only from files with matching keys.
    """
    cutoff = (
        rows.select(sort_key)
        .dropna()
        .orderBy(sort_key)
        .limit(n_rows)
        .agg(F.max(sort_key))
        .first()[0]
    )
    return replace_nan_with_null(
        rank_top_n(rows.filter(F.col(sort_key) <= cutoff), [sort_key], n_rows, "row_no")
    )


def describe_columns(rows: DataFrame) -> DataFrame:
    """Return each column's kind, total row count (``n_rows``) and non-null, non-NaN count (``n_filled``)."""
    counts = aggregate_per_column(
        replace_nan_with_null(rows), {"n_rows": "count(*)", "n_filled": "count({0})"}
    )
    kind = typed_literal(get_column_kinds(rows), "map<string,string>")[
        F.col("column_name")
    ]
    return counts.select("column_name", kind.alias("value_kind"), "n_rows", "n_filled")


def describe_numeric_columns(rows: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles of each numeric column's finite values."""
    numeric_df = select_numeric_columns(rows)
    aggregations = {
        "n_values": "count({0})",
        "mean_value": "avg({0})",
        "sd_value": "stddev_samp({0})",
        "min_value": "min({0})",
        "max_value": "max({0})",
    }
    quartiles = interpolated_quantiles(
        melt(numeric_df, numeric_df.columns, "value"), ["column_name"], "value"
    )
    stats = aggregate_per_column(numeric_df, aggregations).join(
        quartiles.drop("n_values"), "column_name", "left"
    )
    return stats.select(
        "column_name",
        "n_values",
        "mean_value",
        "sd_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_text_columns(rows: DataFrame) -> DataFrame:
    """Compute each text column's non-null count, distinct count and mode (the smallest value on a tie)."""
    counts = _value_counts(rows).dropna(subset="text_value")
    stats = counts.groupBy("column_name").agg(
        F.expr("sum(n_rows) AS n_values"),
        F.expr("count(*) AS n_distinct"),
        F.expr("min(struct(-n_rows, text_value)).text_value AS top_value"),
        F.expr("max(n_rows) AS top_count"),
    )
    column_records = [
        {"column_name": name} for name in select_text_columns(rows).columns
    ]
    columns_df = literal_table(rows.sparkSession, column_records, "column_name string")
    return columns_df.join(stats, "column_name", "left").fillna(
        0, ["n_values", "n_distinct"]
    )


def list_distinct_values(rows: DataFrame) -> DataFrame:
    """List each text column's distinct values, including null, along with its non-null distinct count."""
    counts = materialize(_value_counts(rows))
    # Small enough to broadcast: one row per text column.
    distinct_counts = F.broadcast(
        counts.groupBy("column_name").agg(F.count("text_value").alias("n_distinct"))
    )
    return counts.join(distinct_counts, "column_name")


def _value_counts(rows: DataFrame) -> DataFrame:
    text_df = select_text_columns(rows)
    unpivoted = melt(text_df, text_df.columns, "text_value")
    return unpivoted.groupBy("column_name", "text_value").agg(
        F.count("*").alias("n_rows")
    )


class SparseColumnResult(NamedTuple):
    """A table with its sparse columns removed, and the keep/drop decision for each original column."""

    table: DataFrame
    decisions: DataFrame


def drop_sparse_columns(
    rows: DataFrame, required: Collection[str], max_missing: int = MAX_MISSING
) -> SparseColumnResult:
    """Drop the columns that are not ``required`` and have more than ``max_missing`` null or NaN values."""
    decisions = [
        {
            "column_name": name,
            "n_missing": n_missing,
            "is_required": name in required,
            "is_dropped": name not in required and n_missing > max_missing,
        }
        for name, n_missing in aggregate_per_column(
            replace_nan_with_null(rows), {"n_missing": "count(*) - count({0})"}
        ).collect()
    ]
    schema = (
        "column_name string, n_missing bigint, is_required boolean, is_dropped boolean"
    )
    return SparseColumnResult(
        table=rows.drop(
            *[
                decision["column_name"]
                for decision in decisions
                if decision["is_dropped"]
            ]
        ),
        decisions=literal_table(rows.sparkSession, decisions, schema),
    )
