"""Yearly pollution trend, adjusted for sampling method, region and unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrackline.models.additive import fit_ridge, traits
from wrackline.operators.frames import drop_computed_nulls
from wrackline.reports.observations import Observations
from wrackline.sources.scratch import materialize

FACTORS = ("year", "sampling_method", "region", "unit")


def method_adjusted_trend(observations: Observations) -> DataFrame:
    """Return raw and adjusted pollution indexes per year, relative to the overall level.

    Fits ln(1 + measurement) with one effect per year, method, region and unit, using a ridge
    penalty of 1. ``adjusted_index`` is the exponential of the year effect. Samples that share all
    four factors are aggregated into one weighted row, which gives the same fit.
    """
    samples = drop_computed_nulls(
        observations.coded(*FACTORS, "measurement").filter("measurement >= 0"), "year"
    )
    group_columns = [name for name in samples.columns if name != "measurement"]
    groups = samples.groupBy(*group_columns).agg(
        F.count("*").alias("weight"), F.avg(F.log1p("measurement")).alias("y")
    )
    groups = materialize(
        observations.decode(groups).select(
            "year", "weight", "y", traits({name: name for name in FACTORS})
        )
    )
    model = fit_ridge(groups, "y", penalty=1.0)

    yearly_totals = groups.groupBy("year").agg(
        F.sum("weight").alias("n_measured"), F.expr("sum(weight * y) AS total")
    )
    # Valid dates span fewer than 600 years, so this unpartitioned window stays small.
    overall_mean = F.sum("total").over(Window.partitionBy()) / F.sum("n_measured").over(
        Window.partitionBy()
    )
    return yearly_totals.select(
        "year",
        "n_measured",
        F.exp(F.col("total") / F.col("n_measured") - overall_mean).alias("raw_index"),
        F.exp(model.effect_of(traits({"year": "year"}))).alias("adjusted_index"),
    )
