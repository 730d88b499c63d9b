"""Cleaning jobs that run on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.cleaning import free_dates, labels, organizations, quality, rules
from wrackline.functions.dates import date_form, parse_date
from wrackline.functions.numbers import parse_typed_number
from wrackline.sources.scratch import scratch_path
from wrackline.sources.store import Snapshot
from wrackline.sources.tables import read_table


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sample with its 13 required fields cleaned."""
    return rules.clean_samples(
        read_table(spark, data_dir, "plastic_samples"), keep=("sample_id",)
    )


def label_recode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw label with its cleaned value and row count."""
    return labels.audit_label_recoding(read_table(spark, data_dir, "plastic_samples"))


def merge_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the spelling variants of each label to the canonical spelling used in reports."""
    return labels.build_spelling_map(read_table(spark, data_dir, "plastic_samples"))


def resolve_organization_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map organization names, including abbreviations and misspellings, to canonical names for deduplication."""
    return organizations.resolve_names(read_table(spark, data_dir, "plastic_samples"))


def parse_sample_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its parsed date and format number, both null if unparseable."""
    raw_dates = (
        read_table(spark, data_dir, "plastic_samples")
        .selectExpr("full_date AS raw_date")
        .dropna()
    )
    counts = raw_dates.groupBy("raw_date").agg(F.count("*").alias("n_rows"))
    raw_date = F.col("raw_date")
    return counts.select(
        raw_date,
        parse_date(raw_date).alias("full_date"),
        date_form(raw_date).alias("form_no"),
        "n_rows",
    )


def guess_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dates for strings that fail to parse, such as those with month names or abbreviated years."""
    return free_dates.infer_dates(read_table(spark, data_dir, "plastic_samples"))


def parse_decimal_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sample's manually entered bottom depth and assign it a depth band."""
    depth = parse_typed_number(F.col("ocean_bottom_depth")).alias("bottom_depth")
    depths = read_table(spark, data_dir, "plastic_samples").select("sample_id", depth)
    return depths.withColumn("depth_band", rules.depth_band(F.col("bottom_depth")))


def geo_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with valid coordinates, flagging those whose longitude was wrapped."""
    samples = read_table(spark, data_dir, "plastic_samples")
    return rules.filter_valid_coordinates(
        samples.selectExpr(
            "sample_id", "latitude", "longitude", "longitude > 180 AS wrapped"
        )
    )


def validate_samples(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Split samples into valid and quarantine tables, and return one row per validation error."""
    store = store or scratch_path(spark, "validated")
    quality.quarantine_invalid_samples(clean_samples(spark, data_dir), store)
    quarantined = Snapshot(spark, store).read(quality.QUARANTINED_SAMPLES)
    return quarantined.select("sample_id", F.explode("reasons").alias("reason"))


def duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate samples, which are counted more than once in every total."""
    return quality.find_duplicates(read_table(spark, data_dir, "plastic_samples"))


def class_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often measurements fall outside their declared concentration class range."""
    return quality.audit_class_ranges(clean_samples(spark, data_dir))
