"""Profiling queries for the raw tables in a data directory, covering every column in the source files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.fields import SAMPLE_FIELDS
from wrackline.operators.concurrency import map_concurrently
from wrackline.operators.frames import union_all
from wrackline.profiling import approximate, exact
from wrackline.sources.scratch import scratch_path
from wrackline.sources.store import changing
from wrackline.sources.tables import read_with_inferred_schema


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_inferred_schema(spark, data_dir, "plastic_samples")


def _profile_raw_tables(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def profile_table(name: str) -> DataFrame:
        return profile_fn(read_with_inferred_schema(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(
        map_concurrently(spark, profile_table, ["plastic_samples", "species_richness"])
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 raw samples, ordered by ``sample_id``."""
    return exact.preview(_samples(spark, data_dir), "sample_id")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kind and completeness of every raw column."""
    return _profile_raw_tables(spark, data_dir, exact.describe_columns)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every raw numeric column except ``sample_id``."""
    return _profile_raw_tables(
        spark, data_dir, lambda df: exact.describe_numeric_columns(df.drop("sample_id"))
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of every text column in the raw samples."""
    return exact.describe_text_columns(_samples(spark, data_dir))


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of every text column in the raw samples."""
    return exact.list_distinct_values(_samples(spark, data_dir))


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the raw samples without their sparse optional columns and return the keep/drop decisions."""
    result = exact.drop_sparse_columns(
        _samples(spark, data_dir), required=("sample_id", *SAMPLE_FIELDS)
    )
    with changing(spark, store or scratch_path(spark, "narrowed")) as transaction:
        transaction.replace("plastic_samples", result.table)
    return result.decisions


def approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every raw numeric column except ``sample_id`` in a single scan."""
    return _profile_raw_tables(
        spark,
        data_dir,
        lambda df: approximate.sketch_numeric_columns(df.drop("sample_id")),
    )


def approx_profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every text column in the raw samples."""
    return approximate.sketch_distinct(_samples(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that make up at least 1% of a text column in the raw samples."""
    return approximate.find_frequent_values(_samples(spark, data_dir))
