"""Full refresh (from CSV deliveries) and incremental refresh (from the feed) of the warehouse and reports.

A full refresh writes ``quarantine``, ``warehouse`` and ``reports`` under its output directory. Each is
updated only after its input has been fully read. If a run fails, the previous results stay readable;
rerun it to recover.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wrackline.functions.dates import ALL_DATES, DateWindow
from wrackline.incremental.star import apply_feed
from wrackline.intake.deliveries import (
    SAMPLES,
    SPECIES,
    DeliverySpec,
    ExtractResult,
    extract_files,
)
from wrackline.operators.concurrency import map_concurrently
from wrackline.operators.frames import union_all
from wrackline.plans.reporting import read_reports, write_reports
from wrackline.sources.scratch import scratch_scope
from wrackline.sources.store import changing
from wrackline.warehouse.storage import Warehouse, count_rows


def full_refresh(
    spark: SparkSession,
    samples_path: str,
    species_path: str,
    output: str,
    window: DateWindow = ALL_DATES,
    multi_line: bool = True,
) -> DataFrame:
    """Extract, clean, model, validate and load the data, write the reports and return each output's row count."""
    paths = {SAMPLES.name: samples_path, SPECIES.name: species_path}
    return refresh_from(
        spark,
        lambda spec: extract_files(spark, paths[spec.name], spec, multi_line),
        output,
        window,
    )


def refresh_from(
    spark: SparkSession,
    extract: Callable[[DeliverySpec], ExtractResult],
    output: str,
    window: DateWindow = ALL_DATES,
) -> DataFrame:
    """Like :func:`full_refresh`, but read each delivery with the given ``extract`` function."""
    warehouse = Warehouse(spark, f"{output}/warehouse")
    with scratch_scope(spark):
        with changing(spark, f"{output}/quarantine") as quarantine:

            def ingest(spec: DeliverySpec) -> DataFrame:
                valid_df, malformed_df = extract(spec)
                quarantine.replace(spec.quarantine_table, malformed_df)
                return valid_df

            samples, species = map_concurrently(spark, ingest, [SAMPLES, SPECIES])
        warehouse.rebuild(samples.withColumnRenamed("record_id", "sample_id"), species)

    tables = warehouse.tables()
    reports_path = f"{output}/reports"
    write_reports(tables, reports_path, window)
    row_counts = {
        "table": count_rows(tables),
        "report": count_rows(read_reports(spark, reports_path)),
    }
    return union_all(
        counts_df.selectExpr(
            f"'{kind}' AS output_kind", "table_name AS output_name", "n_rows"
        )
        for kind, counts_df in row_counts.items()
    )


def incremental_refresh(
    warehouse: Warehouse,
    samples: DataFrame,
    species: DataFrame,
    feed: DataFrame,
    output: str,
) -> None:
    """Update the warehouse with :func:`apply_feed`, then republish all reports to ``output`` with no date filter."""
    apply_feed(warehouse, samples, species, feed)
    write_reports(warehouse.tables(), output)
