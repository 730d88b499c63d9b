"""Ingestion jobs for the archived CSV deliveries in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.intake.archive import ARCHIVE_TABLES, extract_archive, unpack_to_scratch
from wrackline.intake.deliveries import SAMPLES, SPECIES, DeliverySpec
from wrackline.intake.inference import infer_types, read_as_text, read_inferred
from wrackline.operators.concurrency import map_concurrently
from wrackline.operators.frames import union_all
from wrackline.sources.scratch import scratch_path
from wrackline.sources.store import changing


def _extract_delivery(
    spark: SparkSession, data_dir: str, delivery: DeliverySpec, quarantine: str | None
) -> DataFrame:
    accepted, malformed = extract_archive(spark, data_dir, delivery)
    with changing(spark, quarantine or scratch_path(spark, "quarantine")) as txn:
        txn.replace(delivery.quarantine_table, malformed)
    return accepted.drop("record_id")


def extract_sample_csv(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Extract the 13 required fields from the sample delivery, typed but not cleaned."""
    return _extract_delivery(spark, data_dir, SAMPLES, quarantine)


def extract_species_csv(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Extract the positions and counts from the species delivery."""
    return _extract_delivery(spark, data_dir, SPECIES, quarantine)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every field in both deliveries from all their records."""

    def infer_delivery_types(delivery: DeliverySpec) -> DataFrame:
        types = infer_types(
            read_as_text(spark, unpack_to_scratch(spark, data_dir, delivery))
        )
        return types.select(
            F.lit(ARCHIVE_TABLES[delivery.name]).alias("table_name"), "*"
        )

    return union_all(map_concurrently(spark, infer_delivery_types, [SAMPLES, SPECIES]))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all 20 fields of the sample delivery with their header names and inferred types."""
    return read_inferred(spark, unpack_to_scratch(spark, data_dir, SAMPLES))
