"""Spatial jobs over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrackline.sources.tables import raw_tables, read_table
from wrackline.spatial import grid, regions, sites, surface


def pollution_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pollution per unit and biodiversity for every sampled half-degree cell."""
    return grid.grid_map(*raw_tables(spark, data_dir))


def hotspot_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly polluted cells into contiguous patches."""
    return grid.hotspot_patches(read_table(spark, data_dir, "plastic_samples"))


def infer_missing_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing sample regions from nearby sampled cells."""
    return regions.infer_missing_regions(read_table(spark, data_dir, "plastic_samples"))


def interpolate_pollution_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate pollution in unsampled cells from nearby sampled cells, with a 90% interval."""
    return surface.interpolate_surface(read_table(spark, data_dir, "plastic_samples"))


def nearest_species_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's nearest species estimate within 25 km."""
    return sites.nearest_species_point(*raw_tables(spark, data_dir))


def merge_nearby_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster samples into sites by transitively linking positions within 500 m."""
    return sites.group_into_sites(read_table(spark, data_dir, "plastic_samples"))
