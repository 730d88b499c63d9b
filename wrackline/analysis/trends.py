"""Pollution trends over time by region or location, within each unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrackline.fields import POSITION_FIELDS
from wrackline.operators.frames import drop_computed_nulls
from wrackline.reports.observations import Observations

DAYS_PER_YEAR = 365.25


def region_year_change(observations: Observations) -> DataFrame:
    """Compute the yearly mean, year-over-year ratio and three-year rolling mean per region and unit.

    Both windows use range frames over calendar years, so a year without samples still counts toward the lookback.
    """
    keys = ["region", "unit", "year"]
    yearly_df = (
        observations.summarize(*keys)
        .dropna(subset=[*keys, "mean"])
        .withColumn("avg_measurement", F.round("mean", 12))
    )
    year_window = Window.partitionBy("region", "unit").orderBy("year")
    previous_year_avg = F.max("avg_measurement").over(year_window.rangeBetween(-1, -1))
    rolling_window = year_window.rangeBetween(-2, 0)
    return yearly_df.select(
        *keys,
        "n_measured",
        "avg_measurement",
        F.try_divide("avg_measurement", previous_year_avg).alias("ratio_to_previous"),
        F.round(
            F.sum("total").over(rolling_window)
            / F.sum("n_measured").over(rolling_window),
            12,
        ).alias("avg_three_years"),
    )


def location_trends(observations: Observations) -> DataFrame:
    """Compute the least-squares slope per year for each unit and location sampled in at least three distinct years."""
    keys = ["unit", *observations.location_key]
    measured_df = observations.samples(*keys, "measurement", "full_date").dropna(
        subset=[*keys, "measurement"]
    )
    # The sum of (year - min_year) * (max_year - year) is positive if and only if a third year lies between
    # the two. The expanded form avoids the second shuffle that a distinct count would need.
    year = F.year("full_date")
    min_year, max_year = F.min(year), F.max(year)
    has_third_year = (
        F.sum(year) * (min_year + max_year) - F.sum(year * year)
        > F.count("*") * min_year * max_year
    )
    trends_df = (
        drop_computed_nulls(measured_df, "full_date")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_measured"),
            F.expr("min(full_date) AS first_date"),
            F.expr("max(full_date) AS last_date"),
            F.expr(
                f"round(regr_slope(measurement, unix_date(full_date) / {DAYS_PER_YEAR}D), 9) AS slope_per_year"
            ),
            has_third_year.alias("has_third_year"),
        )
    )
    return observations.with_position(trends_df.filter("has_third_year")).select(
        "unit",
        *POSITION_FIELDS,
        "n_measured",
        "first_date",
        "last_date",
        "slope_per_year",
    )
