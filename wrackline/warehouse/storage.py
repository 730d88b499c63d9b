"""Warehouse storage: eleven tables that are always replaced in a single transaction."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.operators.concurrency import map_concurrently
from wrackline.operators.frames import melt, union_all
from wrackline.sources.scratch import scratch_path, scratch_scope
from wrackline.sources.store import Transaction, Snapshot, changing
from wrackline.sources.tables import raw_tables
from wrackline.warehouse.integrity import require_integrity
from wrackline.warehouse.model import (
    COLUMNS,
    DATE,
    DIMENSIONS,
    FOREIGN_KEYS,
    SAMPLE_FACT,
    YEAR,
    Star,
    table_schema,
)
from wrackline.warehouse.star import build_star

# The load phases and the tables each one writes concurrently.
PHASES = {
    "dimensions": [dimension.table for dimension in DIMENSIONS],
    "facts": list(FOREIGN_KEYS),
}

ProgressCallback = Callable[[str], None]


class Warehouse:
    """A star schema stored under ``root`` on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def reset(self) -> None:
        """Clear the warehouse and recreate all eleven tables, empty, from their schemas."""
        with changing(self.spark, self.root) as txn:
            txn.clear()
            for table in COLUMNS:
                txn.create(table, table_schema(table))

    def rebuild(
        self,
        samples: DataFrame,
        species: DataFrame,
        progress: ProgressCallback | None = None,
    ) -> None:
        """Build the star schema from the two raw tables and :meth:`load` it."""
        with scratch_scope(self.spark):
            self.load(build_star(samples, species), progress)

    def load(self, star: Star, progress: ProgressCallback | None = None) -> None:
        """Atomically replace all tables with those in ``star``. On failure, readers still see the previous version.

        ``progress`` is called with the name of each phase in :data:`PHASES` once its tables are written.
        """
        with self.changing() as txn:
            txn.clear()
            for phase, tables in PHASES.items():
                map_concurrently(
                    self.spark,
                    lambda table: write_table(txn, table, star[table]),
                    tables,
                )
                if progress:
                    progress(phase)

    @contextmanager
    def changing(self) -> Iterator[Transaction]:
        """Open a transaction that commits once the block exits and the written tables pass the integrity checks."""
        with changing(self.spark, self.root) as txn:
            yield txn
            require_integrity(read_star(txn))

    def tables(self, with_year: bool = False) -> Star:
        """Return the committed tables from a single consistent snapshot.

        ``with_year`` keeps the sample fact's :data:`YEAR` partition column, so date range queries can prune partitions.
        """
        snapshot = Snapshot(self.spark, self.root)
        return (
            {table: snapshot.read(table) for table in COLUMNS}
            if with_year
            else read_star(snapshot)
        )

    def sql(self, text: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Query the committed tables with :func:`run_sql`."""
        return run_sql(self.tables(), text, parameters)


def get_or_load_warehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> Warehouse:
    """Return the existing warehouse at ``root``, or load ``data_dir`` into scratch space if ``root`` is omitted."""
    if root:
        return Warehouse(spark, root)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    warehouse.rebuild(*raw_tables(spark, data_dir))
    return warehouse


def read_star(snapshot: Snapshot) -> Star:
    """Read the eleven warehouse tables from a snapshot, dropping the partition column."""
    return {table: snapshot.read(table).drop(YEAR) for table in COLUMNS}


def write_table(txn: Transaction, table: str, df: DataFrame) -> None:
    """Overwrite one warehouse table, partitioning the sample fact by year."""
    if table == SAMPLE_FACT:
        # Rebalance to avoid one small file per task and year, and to split skewed partitions.
        rebalanced_df = df.withColumn(YEAR, F.expr(f"int({DATE.key} DIV 10000)")).hint(
            "rebalance", YEAR
        )
        txn.replace(table, rebalanced_df, partition_by=YEAR)
    else:
        txn.replace(table, df)


def register_views(star: Star) -> None:
    """Register each table in ``star`` as a temporary view of the same name."""
    for table, df in star.items():
        df.createOrReplaceTempView(table)


def run_sql(
    star: Star, text: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL query against ``star``, binding ``parameters`` to ``:name`` markers. None binds as null.

    The tables are bound for this query only, leaving the session's views unchanged.
    """
    bound_tables = {
        table: df
        for table, df in star.items()
        if table == SAMPLE_FACT or table in text.lower()
    }
    ctes = ", ".join(
        f"{table} AS (SELECT * FROM {{{table}}})" for table in bound_tables
    )
    query = re.sub(r"[{}]", r"\g<0>\g<0>", text.strip().removesuffix(";"))
    return star[SAMPLE_FACT].sparkSession.sql(
        f"WITH {ctes} (\n{query}\n)", args=dict(parameters or {}), **bound_tables
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows`` per ``table_name`` for any set of named tables."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS n_rows")
        for name, df in tables.items()
    )


def count_non_null_values(star: Star) -> DataFrame:
    """Return the row count (``n_rows``) and non-null count (``n_filled``) per ``table_name`` and ``column_name``."""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        totals = df.selectExpr(
            "count(*) AS n_rows", *[f"count({name}) AS {name}" for name in df.columns]
        )
        column_counts = melt(totals, df.columns, "n_filled", keep=["n_rows"])
        return column_counts.select(
            F.lit(table).alias("table_name"), "column_name", "n_rows", "n_filled"
        )

    return union_all(profile_table(table, df) for table, df in star.items())
