"""Schemas and readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrackline.fields import NUMERIC_FIELDS, SAMPLE_FIELDS

_RAW_FIELDS = ", ".join(
    f"{name} {'double' if name in NUMERIC_FIELDS else 'string'}"
    for name in SAMPLE_FIELDS
)
_CSV_RECORDS = "record_no bigint, file_name string, record_text string"

# The columns that jobs require. Files may contain additional columns.
SCHEMAS = {
    "plastic_samples": (
        f"sample_id bigint, {_RAW_FIELDS}, country string, ocean_bottom_depth string, accession_no string"
    ),
    "species_richness": "latitude double, longitude double, species_count int",
    "sample_csv": _CSV_RECORDS,
    "species_csv": _CSV_RECORDS,
    "sample_feed": (
        "message_id bigint, sample_id bigint, change_kind string, sent_at timestamp, "
        f"received_at timestamp, {_RAW_FIELDS}"
    ),
    "staged_labels": "member_id bigint, dim_name string, label_text string, class_range string",
    "staged_locations": "location_id bigint, latitude double, longitude double",
    "staged_sample_facts": (
        "unique_id bigint, batch_id bigint, location_id bigint, region_id bigint, ocean_id bigint, "
        "marine_setting_id bigint, method_id bigint, unit_id bigint, concentration_id bigint, "
        "date_id bigint, organization_id bigint, measurement double, water_sample_depth double"
    ),
    "staged_species_facts": "species_id bigint, batch_id bigint, location_id bigint, species_count int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw samples and the raw species estimates."""
    return read_table(spark, data_dir, "plastic_samples"), read_table(
        spark, data_dir, "species_richness"
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
