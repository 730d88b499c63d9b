"""Pollution by region: subtotals, distributions and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.operators.joins import lookup_join
from wrackline.operators.quantiles import QUARTILES, interpolated_quantiles
from wrackline.profiling.approximate import DISTINCT_PRECISION, QUANTILE_ACCURACY
from wrackline.reports.observations import Observations, RawObservations
from wrackline.sources.scratch import materialize

TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Whiskers extend up to 1.5 * IQR; the epsilon keeps values exactly on the boundary from becoming outliers.
WHISKER_LENGTH_SQL = "1.5D * (p75 - p25) + 1e-9"


def geographic_rollup(observations: RawObservations) -> DataFrame:
    """Roll up count, total and mean by unit (``level_no`` 0), ocean (1), region (2) and country (3).

    A null label is either a subtotal or a missing label; use ``level_no`` to distinguish them.
    """
    group_cols = ["unit", "ocean", "region", "country"]
    grouping_sets = [group_cols[: depth + 1] for depth in range(len(group_cols))]
    rollup_df = (
        observations.summarize(*group_cols)
        .groupingSets(grouping_sets, *group_cols)
        .agg(
            F.expr("int(3 - bit_count(grouping_id())) AS level_no"),
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("sum(total) AS total_measurement"),
            F.expr("try_divide(sum(total), sum(n_measured)) AS avg_measurement"),
        )
    )
    return rollup_df.select(
        "level_no", *group_cols, "n_samples", "total_measurement", "avg_measurement"
    )


def compute_boxplot_stats(measurements_df: DataFrame) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count of ``measurement`` for each ``region``."""
    values_df = materialize(measurements_df.select("region", "measurement").dropna())
    quartiles_df = interpolated_quantiles(values_df, ["region"], "measurement")
    is_inlier = f"measurement BETWEEN p25 - ({WHISKER_LENGTH_SQL}) AND p75 + ({WHISKER_LENGTH_SQL})"
    stats_df = (
        lookup_join(values_df, quartiles_df, ["region"], "inner")
        .groupBy("region", "n_values", *QUARTILES)
        .agg(
            F.expr(f"min(measurement) FILTER (WHERE {is_inlier}) AS whisker_low"),
            F.expr(f"max(measurement) FILTER (WHERE {is_inlier}) AS whisker_high"),
            F.expr(f"count_if(NOT {is_inlier}) AS n_outliers"),
        )
    )
    return stats_df.select(
        "region", "n_values", "whisker_low", *QUARTILES, "whisker_high", "n_outliers"
    )


def estimate_tail_quantiles(observations: Observations) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of measurements per region and unit."""
    measured_df = observations.samples("region", "unit", "measurement").dropna(
        subset="measurement"
    )
    quantiles_df = _sketch_per_group(
        measured_df,
        ["region", "unit"],
        F.count("*").alias("n_measured"),
        F.percentile_approx(
            "measurement", list(TAIL_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("found"),
    )
    quantile_exprs = [
        f"found[{index}] AS {name}" for index, name in enumerate(TAIL_QUANTILES)
    ]
    return quantiles_df.selectExpr("region", "unit", "n_measured", *quantile_exprs)


def estimate_location_coverage(observations: Observations) -> DataFrame:
    """Count samples and estimate distinct locations overall (``level_no`` 0), by region (1) and by region and year (2).

    Each sample is added to one HyperLogLog sketch; the coarser levels merge those sketches.
    """
    located_df = observations.samples(
        "region", "year", *observations.location_key
    ).dropna(subset=observations.location_key)
    sketch = F.hll_sketch_agg(
        F.xxhash64(*observations.location_key), DISTINCT_PRECISION
    ).alias("sketch")
    sketches_df = _sketch_per_group(
        located_df, ["region", "year"], F.count("*").alias("n"), sketch
    )
    rollup_df = sketches_df.rollup("region", "year").agg(
        F.expr("int(2 - bit_count(grouping_id())) AS level_no"),
        F.expr("sum(n) AS n_samples"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_locations"),
    )
    return rollup_df.select(
        "level_no", "region", "year", "n_samples", "approx_locations"
    )


def _sketch_per_group(
    df: DataFrame, group_cols: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by a 64-bit hash of ``group_cols``.

    With sketches for more than a few groups, Spark falls back to sort-based aggregation, and a hash
    sorts much faster than string labels.
    """
    group_hash = F.xxhash64(
        *[part for name in group_cols for part in (name, F.isnull(name))]
    ).alias("_group")
    return (
        df.groupBy(group_hash)
        .agg(*[F.first(name).alias(name) for name in group_cols], *agg_exprs)
        .drop("_group")
    )
