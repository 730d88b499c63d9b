"""Match samples by distance, since coordinates recorded for the same location rarely match exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.analysis.locations import mean_species_by_location
from wrackline.cleaning.rules import filter_valid_coordinates
from wrackline.fields import POSITION_FIELDS
from wrackline.operators.joins import lookup_join
from wrackline.operators.proximity import cluster_positions, join_nearest_point
from wrackline.sources.scratch import materialize


def nearest_species_point(
    samples: DataFrame, species: DataFrame, radius_m: int = 25_000
) -> DataFrame:
    """Find the nearest species point, with its mean count and distance, for each sample with valid coordinates."""
    valid_samples = filter_valid_coordinates(
        samples.select("sample_id", *POSITION_FIELDS)
    )
    return join_nearest_point(
        valid_samples,
        mean_species_by_location(filter_valid_coordinates(species)),
        radius_m,
    ).drop(*POSITION_FIELDS)


def group_into_sites(samples: DataFrame, radius_m: int = 500) -> DataFrame:
    """Group samples with valid coordinates into sites by single-linkage clustering within ``radius_m``.

    A site's ID is its smallest ``sample_id``.
    """
    valid_samples = filter_valid_coordinates(
        samples.select("sample_id", *POSITION_FIELDS)
    )
    positions = valid_samples.groupBy(*POSITION_FIELDS).agg(
        F.min("sample_id").alias("first"), F.count("*").alias("n")
    )
    clustered_positions = materialize(cluster_positions(positions, radius_m))
    sites = clustered_positions.groupBy("chain_id").agg(
        F.min("first").alias("site_id"), F.sum("n").alias("site_samples")
    )
    site_lookup = lookup_join(clustered_positions, sites, ["chain_id"]).select(
        *POSITION_FIELDS, "site_id", "site_samples"
    )
    return lookup_join(valid_samples, site_lookup, POSITION_FIELDS).drop(
        *POSITION_FIELDS
    )
