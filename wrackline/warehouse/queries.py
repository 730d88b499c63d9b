"""Modelling, validation and load jobs for the tables in a data directory.

Jobs that write output take a target path. Without one, they do a dry run in scratch space.
"""

from __future__ import annotations

import logging
from contextlib import nullcontext, suppress

from pyspark.sql import DataFrame, SparkSession

from wrackline.incremental.samples import apply_latest_messages, get_latest_messages
from wrackline.sources.scratch import materialize, scratch_path, scratch_scope
from wrackline.sources.store import Snapshot
from wrackline.sources.tables import raw_tables, read_table
from wrackline.warehouse import dimensions, locations, staged
from wrackline.warehouse.model import SAMPLE_FACT, Star
from wrackline.warehouse.reconciliation import reconcile
from wrackline.warehouse.storage import (
    Warehouse,
    count_non_null_values,
    get_or_load_warehouse,
    register_views,
    count_rows,
)

log = logging.getLogger(__name__)


class _SimulatedFailure(Exception):
    """Raised to abort a load when testing failure recovery."""


def _build_staged_star(spark: SparkSession, data_dir: str) -> Star:
    table_names = (
        "staged_labels",
        "staged_locations",
        "staged_sample_facts",
        "staged_species_facts",
    )
    return staged.build_staged_star(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def sample_species_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join samples and species estimates on exact position."""
    return locations.join_by_position(*raw_tables(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension shared by both fact tables."""
    return locations.build_location_dimension(*raw_tables(spark, data_dir))


def label_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the seven label dimensions with their surrogate keys."""
    return dimensions.build_label_members(
        read_table(spark, data_dir, "plastic_samples")
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct sample dates."""
    return dimensions.build_date_dimension(
        read_table(spark, data_dir, "plastic_samples")
    )


def fact_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the species fact, repeating each estimate for every sample at its position."""
    _, fact = locations.build_locations_and_species_fact(*raw_tables(spark, data_dir))
    return fact


def warehouse_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fully refresh the warehouse, register its SQL views, and return row and non-null counts per column."""
    warehouse = Warehouse(spark, root or scratch_path(spark, "warehouse"))
    warehouse.rebuild(*raw_tables(spark, data_dir))
    tables = warehouse.tables()
    register_views(tables)
    return count_non_null_values(tables)


def table_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count rows per table in the warehouse at ``root`` (read-only), or in a dry-run load if omitted."""
    return count_rows(get_or_load_warehouse(spark, data_dir, root).tables())


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile the warehouse at ``root``, or a dry-run load, against the export with the change feed applied."""
    samples, species = raw_tables(spark, data_dir)
    current_samples = apply_latest_messages(
        samples,
        materialize(get_latest_messages(read_table(spark, data_dir, "sample_feed"))),
    )
    return reconcile(
        get_or_load_warehouse(spark, data_dir, root).tables(), current_samples, species
    )


def staged_batch_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load each staged batch atomically and return a per-batch status report."""
    store = store or scratch_path(spark, "batches")
    staged.load_batches(_build_staged_star(spark, data_dir), store)
    return staged.build_batch_report(Snapshot(spark, store))
