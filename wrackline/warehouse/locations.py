"""Build the location dimension and the species fact from samples and species estimates.

Positions are joined on exact coordinate equality, with no rounding or longitude wrapping.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_samples, clean_species, clean_value
from wrackline.fields import POSITION_FIELDS
from wrackline.operators.frames import union_all
from wrackline.operators.joins import full_outer_join, lookup_join
from wrackline.operators.ranking import number_rows, repeat_rows
from wrackline.sources.scratch import materialize
from wrackline.warehouse.model import COLUMNS, LOCATION


def build_location_dimension(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Assign a surrogate key to each distinct, complete position in either raw table, without rounding."""
    positions = clean_samples(
        samples.select(*POSITION_FIELDS).union(species.select(*POSITION_FIELDS)),
        fields=POSITION_FIELDS,
    )
    return number_rows(positions.dropna().distinct(), POSITION_FIELDS, LOCATION.key)


def join_by_position(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Full outer join raw samples and species estimates on position.

    The join is null-safe. ``found_in`` indicates which sides are present in each row.
    """
    samples_df = clean_samples(
        samples, keep=("sample_id",), fields=(*POSITION_FIELDS, "measurement")
    )
    estimates_df = clean_species(species).withColumn("is_estimate", F.lit(True))
    found_in = "CASE WHEN sample_id IS NULL THEN 'species' WHEN is_estimate THEN 'both' ELSE 'samples' END"
    joined_df = full_outer_join(samples_df, estimates_df, POSITION_FIELDS)
    return joined_df.selectExpr(
        *POSITION_FIELDS,
        "sample_id",
        "measurement",
        "species_count",
        f"{found_in} AS found_in",
    )


def build_locations_and_species_fact(
    samples: DataFrame, species: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the location dimension and the species fact from the raw tables.

    The fact has the grain of :func:`join_by_position`, not one row per estimate: every estimate
    repeats once per sample at its position, and a sample without an estimate gives a null count.
    The fact has no sample attributes, so its rows are generated from counts without joining samples.
    """
    locations, estimates = build_locations_and_estimates(samples, species)
    return locations, build_species_fact(estimates)


def build_species_fact(estimates: DataFrame) -> DataFrame:
    """Build the species fact from materialized estimates, as returned by :func:`build_locations_and_estimates`."""
    repeat_counts = estimates.selectExpr(
        LOCATION.key, "species_count", "greatest(n_samples, 1) AS n_rows"
    )
    return repeat_rows(repeat_counts, "n_rows", "species_id")


def build_locations_and_estimates(
    samples: DataFrame, species: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the location dimension, and every species row with the id and ``n_samples`` of its position.

    A sampled position without a species row gets one with a null count. An incomplete position has
    a null id and NaN for each missing coordinate because, unlike null, NaN matches itself in a join.
    """
    missing_as_nan = {
        name: F.coalesce(clean_value(name), F.lit(math.nan)) for name in POSITION_FIELDS
    }
    species = species.select(*POSITION_FIELDS, "species_count").withColumns(
        missing_as_nan
    )
    combined_df = union_all(
        [
            samples.selectExpr(*POSITION_FIELDS, "true AS is_sample").withColumns(
                missing_as_nan
            ),
            species,
        ]
    )
    positions = combined_df.groupBy(*POSITION_FIELDS).agg(
        F.count("is_sample").alias("n_samples"),
        F.expr("bool_or(is_sample IS NULL) AS is_estimated"),
    )
    # NaN sorts last, so incomplete positions leave no gaps in the location ids.
    keyed_positions = number_rows(
        positions,
        [F.expr("IF(isnan(longitude), longitude, latitude)"), "longitude"],
        LOCATION.key,
    )
    is_complete = ~F.isnan("latitude") & ~F.isnan("longitude")
    locations = keyed_positions.filter(is_complete).select(*COLUMNS[LOCATION.table])

    keyed_positions = keyed_positions.withColumn(
        LOCATION.key, F.when(is_complete, F.col(LOCATION.key))
    )
    estimates = lookup_join(
        species,
        keyed_positions.filter("is_estimated"),
        POSITION_FIELDS,
        "inner",
        stored=True,
    )
    return locations, materialize(
        union_all([estimates, keyed_positions.filter("NOT is_estimated")]).drop(
            "is_estimated"
        )
    )
