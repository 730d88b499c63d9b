"""Jobs that load a table from a data directory's export and then apply its change feed.

If no ``store`` is given, the jobs write to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_samples
from wrackline.fields import POSITION_FIELDS
from wrackline.incremental.dimensions import append_new_members
from wrackline.incremental.history import HISTORY_TABLE, build_sample_history
from wrackline.incremental.samples import WITHDRAW, YEAR_TOTALS, SampleTable
from wrackline.sources.scratch import scratch_path, scratch_scope
from wrackline.sources.store import Snapshot, changing
from wrackline.sources.tables import read_table
from wrackline.warehouse.model import LOCATION
from wrackline.warehouse.queries import dim_location


def _build_before_after_snapshots(
    spark: SparkSession, data_dir: str, table: SampleTable, store: str | None
) -> list[Snapshot]:
    store = store or scratch_path(spark, "samples")
    snapshots = []
    for step, source in (
        (table.initialize, "plastic_samples"),
        (table.merge, "sample_feed"),
    ):
        with scratch_scope(spark), changing(spark, store) as txn:
            step(txn, read_table(spark, data_dir, source))
        snapshots.append(Snapshot(spark, store))
    return snapshots


def upsert_samples(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the feed's inserts, updates and withdrawals, and return the resulting cleaned samples."""
    table = SampleTable()
    _, merged = _build_before_after_snapshots(spark, data_dir, table, store)
    return table.read(merged)


def refresh_year_totals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the stored sample count and total per year, before and after applying the feed."""
    table = SampleTable(fields=("full_date", "measurement"), summaries=[YEAR_TOTALS])
    before, after = map(
        YEAR_TOTALS.read, _build_before_after_snapshots(spark, data_dir, table, store)
    )
    before = before.toDF("year", "n_before", "total_before")
    after = after.toDF("year", "n_after", "total_after")
    return before.join(after, "year", "full").fillna(0, ["n_before", "n_after"])


def extend_location_dimension(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append the feed's new positions to the location dimension and return it with an ``is_new`` flag."""
    store = store or scratch_path(spark, "locations")
    with scratch_scope(spark):
        with changing(spark, store) as txn:
            txn.replace(LOCATION.table, dim_location(spark, data_dir))
        with changing(spark, store) as txn:
            max_existing_id = (
                txn.read(LOCATION.table).agg(F.max(LOCATION.key)).first()[0] or 0
            )
            messages = read_table(spark, data_dir, "sample_feed").filter(
                F.col("change_kind") != WITHDRAW
            )
            append_new_members(
                txn, [LOCATION], clean_samples(messages, fields=POSITION_FIELDS)
            )
    return (
        Snapshot(spark, store)
        .read(LOCATION.table)
        .withColumn("is_new", F.col(LOCATION.key) > max_existing_id)
    )


def sample_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return every version of each sample with its validity period (SCD Type 2)."""
    samples, feed = (
        read_table(spark, data_dir, name) for name in ("plastic_samples", "sample_feed")
    )
    store = store or scratch_path(spark, "history")
    with scratch_scope(spark), changing(spark, store) as txn:
        txn.replace(HISTORY_TABLE, build_sample_history(samples, feed))
    return txn.read(HISTORY_TABLE)
