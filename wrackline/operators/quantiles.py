"""Exact quantiles and quartile boundaries for groups of any size.

Spark's ``percentile`` and ``ntile`` process a whole group in one task, and a full sort shuffles every
row. Instead, a first pass builds a histogram of narrow logarithmic buckets to locate the bucket
containing each requested rank. A second pass sorts only the distinct values in those buckets.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrackline.operators.joins import lookup_join
from wrackline.operators.ranking import running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Last ranks of the first and third tiles of SQL's NTILE(4), for use with :func:`values_at_ranks`.
NTILE_BOUNDARIES = {
    "first_end": "ceil(n_values * 0.25) - 1",
    "third_end": "ceil(n_values * 0.75) - 1",
}

_BUCKETS_PER_LOG_UNIT = 64
# Exceeds abs(ln(x)) for any finite positive double, so buckets sort in the same order as their values.
_LOG_LIMIT = 750


def values_at_ranks(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    ranks: Mapping[str, str],
    weight: str = "1",
) -> DataFrame:
    """Return each group's ``n_values`` and its values at the given ``ranks``, sorted ascending by ``order``.

    Ranks are zero-based SQL expressions over ``n_values``. Each row occupies ``weight`` ranks.
    Each result is a struct of the ``order`` columns and ``n_before``, the number of earlier ranks
    with identical values.

    The first two ``order`` columns must be numeric, and nulls sort first. Rows with a null in ``by``
    are ignored. ``df`` is read twice.
    """
    # Null values sort before all others and are spread across buckets by the second sort column.
    null_bucket = f"{_bucket(order[1]) if order[1:] else 0} - {4 * _LOG_LIMIT * _BUCKETS_PER_LOG_UNIT}"
    bucket = f"nvl2({order[0]}, {_bucket(order[0])}, {null_bucket}) AS _bucket"
    df = df.selectExpr(*by, *order, bucket, f"{weight} AS _weight")
    total_weight = F.sum("_weight").alias("_weight")

    window = Window.partitionBy(*by)
    buckets = df.groupBy(*by, "_bucket").agg(total_weight)
    buckets = buckets.withColumns(
        {
            "_below": F.sum("_weight").over(window.orderBy("_bucket"))
            - F.col("_weight"),
            "n_values": F.sum("_weight").over(window),
        }
    )
    contains_rank = " OR ".join(
        f"({rank}) - _below BETWEEN 0 AND _weight - 1" for rank in ranks.values()
    )
    candidates = lookup_join(
        df, buckets.filter(contains_rank).drop("_weight"), [*by, "_bucket"], "inner"
    )

    value_weights = candidates.groupBy(*by, "_below", "n_values", *order).agg(
        total_weight
    )
    cumulative_weights = running_total(
        value_weights, order, "_weight", within=[*by, "_below"]
    )
    aggs = []
    for name, rank in ranks.items():
        n_before = f"({rank}) - _below - weight_before"
        result_struct = f"struct({', '.join(order)}, {n_before} AS n_before)"
        aggs.append(
            F.expr(
                f"max({result_struct}) FILTER (WHERE {n_before} BETWEEN 0 AND _weight - 1) AS {name}"
            )
        )
    return cumulative_weights.groupBy(*by, "n_values").agg(*aggs)


def interpolated_quantiles(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return per-group quantiles of the non-null values, linearly interpolated at rank ``q * (n - 1)``."""
    ranks, quantile_exprs = {}, []
    for name, q in quantiles.items():
        rank = f"{q}D * (n_values - 1)"
        low = f"{name}_low"
        high = f"{name}_high"
        ranks |= {low: f"floor({rank})", high: f"ceil({rank})"}
        quantile_exprs.append(
            f"{low}.{column} + ({high}.{column} - {low}.{column}) * ({rank} % 1) AS {name}"
        )
    return values_at_ranks(df.dropna(subset=column), by, [column], ranks).selectExpr(
        *by, "n_values", *quantile_exprs
    )


def discrete_quantiles(
    df: DataFrame, by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return, per group and quantile ``q``, the smallest value whose empirical CDF is at least ``q``, ignoring nulls."""
    ranks = {name: f"ceil({q}D * n_values) - 1" for name, q in quantiles.items()}
    rank_values = values_at_ranks(df.dropna(subset=column), by, [column], ranks)
    return rank_values.selectExpr(
        *by, *[f"{name}.{column} AS {name}" for name in quantiles]
    )


def _bucket(column: str) -> str:
    logarithm = f"ln(least(abs({column}), {sys.float_info.max}D))"
    return f"coalesce(signum({column}) * floor(({_LOG_LIMIT} + {logarithm}) * {_BUCKETS_PER_LOG_UNIT}), 0)"
