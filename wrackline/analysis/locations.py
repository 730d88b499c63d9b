"""Compare pollution and species richness by location, within each unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_species
from wrackline.fields import POSITION_FIELDS
from wrackline.operators.frames import melt
from wrackline.operators.joins import lookup_join
from wrackline.operators.quantiles import NTILE_BOUNDARIES, values_at_ranks
from wrackline.operators.ranking import running_total
from wrackline.reports.observations import RawObservations
from wrackline.sources.scratch import materialize

# Round means to this many decimals before comparing, so floating-point summation order cannot break a tie.
DECIMALS = 9

_AXES = ("avg_measurement", "avg_species")


def mean_species_by_location(species_df: DataFrame) -> DataFrame:
    """Compute the mean species count (``avg_species``) per location, ignoring null coordinates and counts."""
    return (
        clean_species(species_df)
        .dropna()
        .groupBy(*POSITION_FIELDS)
        .agg(F.avg("species_count").alias("avg_species"))
    )


def compute_location_means(
    samples_df: DataFrame, species_df: DataFrame, lowest: float | None = None
) -> DataFrame:
    """Compute ``avg_measurement`` and ``avg_species`` for each unit and exact location that has both.

    Takes raw tables as input. Measurements and counts below ``lowest``, if given, are ignored.
    """
    measured_df = (
        RawObservations(samples_df)
        .samples("unit", *POSITION_FIELDS, "measurement")
        .dropna()
    )
    if lowest is not None:
        measured_df = measured_df.filter(F.col("measurement") >= lowest)
        species_df = species_df.filter(F.col("species_count") >= lowest)
    means_df = measured_df.groupBy("unit", *POSITION_FIELDS).agg(
        F.avg("measurement").alias("avg_measurement")
    )
    return means_df.join(
        mean_species_by_location(species_df), list(POSITION_FIELDS)
    ).select("unit", *POSITION_FIELDS, *_AXES)


def compute_correlations(means_df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations per unit between the means from :func:`compute_location_means`.

    Tied values share their average rank. Both coefficients are null if there are fewer than three
    locations or either mean is constant.
    """
    points_df = materialize(_round_means(means_df))
    value_counts_df = (
        melt(points_df, _AXES, "value", keep=["unit"])
        .groupBy("unit", "column_name", "value")
        .count()
    )
    cumulative_df = running_total(
        value_counts_df, ["value"], "count", within=["unit", "column_name"]
    )
    ranks_df = materialize(
        cumulative_df.selectExpr(
            "unit", "column_name", "value", "weight_before + (count + 1) / 2 AS rank"
        )
    )
    for axis in _AXES:
        axis_ranks_df = ranks_df.filter(F.col("column_name") == axis).selectExpr(
            "unit", f"value AS {axis}", f"rank AS {axis}_rank"
        )
        points_df = lookup_join(
            points_df, axis_ranks_df, ["unit", axis], "inner", stored=True
        )
    return points_df.groupBy("unit").agg(
        F.count("*").alias("n_locations"),
        _correlation(*_AXES).alias("pearson"),
        _correlation(*[f"{axis}_rank" for axis in _AXES]).alias("spearman"),
    )


def critical_locations(means_df: DataFrame) -> DataFrame:
    """Filter :func:`compute_location_means` to the top pollution quartile and the top or bottom species quartile.

    ``zone_kind`` is ``high_high`` for the top species quartile and ``low_high`` for the bottom one.
    Quartiles are equal-sized buckets per unit, so ties at a boundary are broken by coordinates.
    """
    points_df = materialize(_round_means(means_df))
    long_df = melt(points_df, _AXES, "value", keep=["unit", *POSITION_FIELDS])
    boundaries_df = values_at_ranks(
        long_df, ["unit", "column_name"], ["value", *POSITION_FIELDS], NTILE_BOUNDARIES
    )
    boundary_aggs = [
        F.expr(
            f"max({boundary}) FILTER (WHERE column_name = '{axis}') AS {axis}_{boundary}"
        )
        for axis in _AXES
        for boundary in NTILE_BOUNDARIES
    ]

    def exceeds_boundary(axis: str, boundary: str) -> Column:
        cutoff = f"{axis}_{boundary}"
        return F.expr(
            f"({axis}, latitude, longitude) > ({cutoff}.value, {cutoff}.latitude, {cutoff}.longitude)"
        )

    zone_kind = F.when(exceeds_boundary("avg_species", "third_end"), "high_high")
    zone_kind = zone_kind.when(
        ~exceeds_boundary("avg_species", "first_end"), "low_high"
    )
    return (
        lookup_join(
            points_df,
            boundaries_df.groupBy("unit").agg(*boundary_aggs),
            ["unit"],
            "inner",
        )
        .filter(exceeds_boundary("avg_measurement", "third_end"))
        .select(*points_df.columns, zone_kind.alias("zone_kind"))
        .dropna(subset="zone_kind")
    )


def _round_means(means_df: DataFrame) -> DataFrame:
    return means_df.withColumns({axis: F.round(axis, DECIMALS) for axis in _AXES})


def _correlation(x: str, y: str) -> Column:
    # The built-in ``corr`` fails on a constant column in ANSI mode, even inside a conditional.
    is_defined = f"count(*) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y})"
    coefficient = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(f"IF({is_defined}, round({coefficient}, {DECIMALS}), NULL)")
