"""Analysis jobs over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrackline.analysis import locations, regions, trends
from wrackline.reports.observations import load_sample_observations
from wrackline.reports.queries import region_hotspots
from wrackline.sources.tables import raw_tables


def biodiversity_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate species richness with pollution across locations, per unit."""
    return locations.compute_correlations(
        locations.compute_location_means(*raw_tables(spark, data_dir))
    )


def critical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly polluted locations with high or low biodiversity, per unit."""
    return locations.critical_locations(
        locations.compute_location_means(*raw_tables(spark, data_dir))
    )


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pollution per unit by ocean, region and country, with subtotals."""
    return regions.geographic_rollup(load_sample_observations(spark, data_dir))


def hotspot_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the ten most polluted regions."""
    return regions.compute_boxplot_stats(region_hotspots(spark, data_dir))


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of measurements per region and unit."""
    return regions.estimate_tail_quantiles(load_sample_observations(spark, data_dir))


def approx_location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct sampled locations overall, per region, and per region and year."""
    return regions.estimate_location_coverage(load_sample_observations(spark, data_dir))


def region_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly mean, year-over-year ratio and three-year rolling mean per region and unit."""
    return trends.region_year_change(load_sample_observations(spark, data_dir))


def location_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear pollution trend for each unit and location sampled in at least three distinct years."""
    return trends.location_trends(load_sample_observations(spark, data_dir))
