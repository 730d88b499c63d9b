"""Queries that train models on the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrackline.models import locations, samples, trend
from wrackline.reports.observations import load_sample_observations
from wrackline.sources.tables import raw_tables, read_table


def predict_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pollution from location, time, depth and method, and return it alongside the measured value."""
    return samples.predict_measurement(read_table(spark, data_dir, "plastic_samples"))


def high_pollution_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a sample is classified as highly polluted, to help choose sampling sites."""
    return samples.high_pollution_risk(read_table(spark, data_dir, "plastic_samples"))


def impute_depth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sampling depth of every sample, to impute values that the fixed rules leave missing."""
    return samples.impute_depth(read_table(spark, data_dir, "plastic_samples"))


def species_richness_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict species richness from position, including at sampled locations with no species count."""
    return locations.species_richness_model(*raw_tables(spark, data_dir))


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into four groups by pollution and biodiversity."""
    return locations.cluster_locations(*raw_tables(spark, data_dir))


def method_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend before and after adjusting for changes in methods, regions and units."""
    return trend.method_adjusted_trend(load_sample_observations(spark, data_dir))
