"""DataFrame reshaping helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal
from wrackline.functions.text import quoted


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small or empty DataFrame from literals. Unlike ``createDataFrame``, this needs no Python worker."""
    df = spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )
    return df if rows else df.limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark reanalyses the whole plan under each new union, so a linear chain of unions takes quadratic time.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def melt(
    df: DataFrame, columns: Sequence[str], value_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value_column`` in a single scan."""
    return df.unpivot(
        list(keep), [quoted(name) for name in columns], "column_name", value_column
    )


def drop_computed_nulls(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where a computed column is null, evaluating its expression only once.

    Catalyst pushes a plain filter down towards the scan, duplicating the column's expression.
    Wrapping the column in ``explode`` blocks this predicate pushdown.
    """
    return df.withColumn(column, F.explode(F.array(column))).filter(
        F.col(column).isNotNull()
    )


def sum_by_group(
    df: DataFrame,
    by: Sequence[str],
    groups: Iterable[Sequence[str]],
    columns: Iterable[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Sum ``columns`` and compute any ``extra_aggs``, grouped by the string columns in ``by``.

    Every group in ``groups`` appears in the result, with zero sums if it has no input rows.
    """
    schema = ", ".join(f"{name} string" for name in by)
    placeholders = literal_table(
        df.sparkSession, [dict(zip(by, group)) for group in groups], schema
    )
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]
    return union_all([df, placeholders]).groupBy(*by).agg(*sums, *extra_aggs)
