"""End-to-end pipeline runs on a data directory. Results go to a scratch directory unless ``output`` is given."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wrackline.functions.dates import DateWindow
from wrackline.incremental.star import with_sample_ids
from wrackline.intake.archive import extract_archive
from wrackline.operators.frames import union_all
from wrackline.plans.refresh import incremental_refresh, refresh_from
from wrackline.plans.reporting import read_reports, write_reports
from wrackline.sources.scratch import scratch_path
from wrackline.sources.tables import raw_tables, read_table
from wrackline.warehouse.model import SAMPLE_FACT
from wrackline.warehouse.storage import get_or_load_warehouse


def full_refresh_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the warehouse and reports from the archived CSV deliveries and return each output's row count."""
    return refresh_from(
        spark,
        partial(extract_archive, spark, data_dir),
        output or scratch_path(spark, "refresh"),
    )


def incremental_refresh_run(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply the feed to the warehouse, republish the reports and return the sample fact table.

    Uses the warehouse at ``root`` if given, otherwise loads a temporary one.
    """
    (samples, species), feed = raw_tables(spark, data_dir), read_table(
        spark, data_dir, "sample_feed"
    )
    warehouse = get_or_load_warehouse(spark, data_dir, root)
    incremental_refresh(
        warehouse, samples, species, feed, output or scratch_path(spark, "reports")
    )
    return with_sample_ids(warehouse.tables()[SAMPLE_FACT], samples, feed)


def report_run(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2010, 1, 1),
    end: date | None = date(2020, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Load a warehouse, write its reports (for the 2010s by default) and return their row and sample counts."""
    output = output or scratch_path(spark, "reports")
    write_reports(
        get_or_load_warehouse(spark, data_dir).tables(), output, DateWindow(start, end)
    )
    return union_all(
        report_df.selectExpr(
            f"'{name}' AS report_name",
            "count(*) AS n_rows",
            f"sum({'n_samples' if 'n_samples' in report_df.columns else 'bigint(NULL)'}) AS sum_n_samples",
        )
        for name, report_df in read_reports(spark, output).items()
    )
