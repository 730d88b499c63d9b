"""Data quality checks for cleaned samples: invalid values, duplicates and class range mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_samples, clean_value
from wrackline.fields import (
    LABEL_FIELDS,
    POSITION_FIELDS,
    SAMPLE_FIELDS,
    exceeds_max_length,
)
from wrackline.functions.dates import full_match_pattern
from wrackline.functions.geo import is_valid_position
from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize
from wrackline.sources.store import changing

VALID_SAMPLES = "sound_samples"
QUARANTINED_SAMPLES = "quarantined_samples"

_BOUND = r"\d++(?:\.\d++)?"
_CLASS_RANGE = full_match_pattern(f"{_BOUND}-{_BOUND}", f">=?{_BOUND}")


def validation_errors() -> Column:
    """Return an array of reasons why a cleaned sample would be rejected by the warehouse or skipped by reports."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    measurement = F.col("measurement")
    has_position = latitude.isNotNull() & longitude.isNotNull()
    checks = {
        "no_position": ~has_position,
        "position_out_of_range": has_position & ~is_valid_position(latitude, longitude),
        "no_date": F.col("full_date").isNull(),
        "no_measurement": measurement.isNull(),
        "negative_measurement": measurement < 0,
        "label_too_long": F.expr(exceeds_max_length(LABEL_FIELDS)),
    }
    # ``array_compact`` would give the same result, but disables whole-stage codegen for this step.
    reasons = F.array(
        *[
            F.when(condition, reason).otherwise("")
            for reason, condition in checks.items()
        ]
    )
    return F.array_remove(reasons, "")


def quarantine_invalid_samples(samples: DataFrame, store: str) -> None:
    """Write valid samples to one table and invalid samples, with their ``reasons``, to a quarantine table."""
    validated = samples.withColumn("reasons", validation_errors())
    target_table = F.when(F.size("reasons") == 0, VALID_SAMPLES).otherwise(
        QUARANTINED_SAMPLES
    )
    with changing(samples.sparkSession, store) as txn:
        txn.drop(VALID_SAMPLES, QUARANTINED_SAMPLES)
        txn.append_split(
            validated,
            target_table,
            {VALID_SAMPLES: samples.columns, QUARANTINED_SAMPLES: validated.columns},
        )


def find_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return samples duplicated across all 13 cleaned fields, with each group's minimum id and size.

    Duplicates share a position and measurement, which is rare among other samples, so only samples
    that share a hash of those values are cleaned and compared in full. Group sizes are aggregated
    and joined back to avoid skew: a window would send all duplicates of a sample to the same task.
    """
    numeric_hash = F.xxhash64(*map(clean_value, (*POSITION_FIELDS, "measurement")))
    raw_df = raw_df.select("sample_id", *SAMPLE_FIELDS, numeric_hash.alias("numbers"))
    duplicate_hashes = (
        raw_df.groupBy("numbers").count().filter("count > 1").select("numbers")
    )
    candidates = clean_samples(
        lookup_join(raw_df, duplicate_hashes, ["numbers"], "left_semi"),
        keep=("sample_id",),
    )

    # Wrap the fields in a struct to make the comparison null-safe.
    content = materialize(
        candidates.select("sample_id", F.struct(*SAMPLE_FIELDS).alias("content"))
    )
    duplicate_groups = (
        content.groupBy("content")
        .agg(
            F.min("sample_id").alias("first_sample_id"),
            F.count("*").alias("n_in_group"),
        )
        .filter("n_in_group > 1")
    )
    return lookup_join(content, duplicate_groups, ["content"], "inner").drop("content")


def audit_class_ranges(samples: DataFrame) -> DataFrame:
    """Count the measurements below, inside and above their declared class range, per unit and range.

    ``a-b`` is inclusive. ``>a`` is treated as ``>=a``, since data providers use them interchangeably.
    """
    class_range = F.col("concentration_class_range")
    bounds = F.when(
        class_range.rlike(_CLASS_RANGE),
        F.regexp_extract_all(class_range, F.lit(_BOUND), 0),
    )
    with_bounds = samples.withColumn("bounds", bounds.cast("array<double>")).selectExpr(
        "*", "get(bounds, 0) AS low", "coalesce(get(bounds, 1), double('inf')) AS high"
    )
    return with_bounds.groupBy(
        "unit", class_range, F.expr("coalesce(low <= high, false) AS is_readable")
    ).agg(
        F.count("*").alias("n_samples"),
        F.expr("count_if(low <= high AND measurement < low) AS n_below"),
        F.expr("count_if(measurement BETWEEN low AND high) AS n_inside"),
        F.expr("count_if(low <= high AND measurement > high) AS n_above"),
    )
