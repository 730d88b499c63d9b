"""Standard reports over the raw tables in a data directory.

``start`` is inclusive and ``end`` is exclusive. Undated samples are included only when neither is set.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.functions.dates import DateWindow
from wrackline.operators.frames import union_all
from wrackline.reports import biodiversity, charts, kpis
from wrackline.reports.observations import (
    StarObservations,
    load_observations,
    load_sample_observations,
)
from wrackline.sources.csv_output import CsvTables, publishing
from wrackline.sources.scratch import materialize, scratch_path
from wrackline.sources.tables import read_table
from wrackline.warehouse.model import REGION
from wrackline.warehouse.storage import run_sql

DateBound = date | None

COMPARED_WINDOWS = {
    "all": DateWindow(),
    "from": DateWindow(start=date(2015, 1, 1)),
    "until": DateWindow(end=date(2015, 1, 1)),
    "between": DateWindow(date(2019, 3, 15), date(2021, 9, 1)),
}

# The region ranking as an analyst would write it against the star schema. Either parameter may be null.
TOP_REGIONS_SQL = """
WITH per_member AS (
  SELECT region_id, count(*) AS n_samples, count(measurement) AS n_measured, sum(measurement) AS total
  FROM fact_microplastics
  WHERE (:start_date IS NULL OR date_id >= bigint(date_format(:start_date, 'yyyyMMdd')))
    AND (:end_date IS NULL OR date_id < bigint(date_format(:end_date, 'yyyyMMdd')))
  GROUP BY region_id
),
best AS (
  SELECT region, try_divide(sum(total), sum(n_measured)) AS avg_microplastics, sum(n_samples) AS n_samples
  FROM per_member JOIN shown_regions ON region_id = region_code
  GROUP BY region
  ORDER BY avg_microplastics DESC, region
  LIMIT 10
)
SELECT row_number() OVER (ORDER BY avg_microplastics DESC, region) AS rank_no, * FROM best
"""


def _export_and_read_back(
    df: DataFrame, table_name: str, sort_cols: list[str], output: str | None
) -> DataFrame:
    """Publish ``df`` as the CSV table ``table_name`` and read it back from the written files."""
    tables = CsvTables(
        df.sparkSession, output or scratch_path(df.sparkSession, "reports")
    )
    with publishing(tables) as staging:
        staging.write(table_name, df, sort_cols)
    return tables.read(table_name)


def region_avg_top10(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Return the top 10 regions by mean measurement."""
    return kpis.region_avg_top10(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def depth_band_avg(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Rank depth bands by mean measurement."""
    return kpis.depth_band_avg(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def region_ocean_totals(
    spark: SparkSession,
    data_dir: str,
    start: DateBound = None,
    end: DateBound = None,
    output: str | None = None,
) -> DataFrame:
    """Rank all region and ocean pairs by total measurement, and export them as CSV in rank order."""
    totals_df = kpis.region_ocean_totals(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )
    return _export_and_read_back(totals_df, "region_ocean_totals", ["rank_no"], output)


def region_hotspots(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Return all measurements for the top 10 regions by total measurement."""
    return kpis.region_hotspots(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def method_effects(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Return the top 10 sampling methods by mean measurement, with their standard deviations."""
    return kpis.method_effects(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def class_by_region(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Return the mean measurement per concentration class in the 20 most sampled regions."""
    return kpis.class_by_region(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def paired_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join samples to species estimates on location."""
    return biodiversity.paired_observations(load_observations(spark, data_dir))


def year_trend(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Return the mean, total and count per year, with the peak year flagged."""
    return kpis.year_trend(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def ocean_ranking(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Rank all oceans by total measurement."""
    return kpis.ocean_ranking(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def organization_activity(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Rank all organizations by sample count."""
    return kpis.organization_activity(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def zones_high_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions where high biodiversity coincides with high pollution."""
    return biodiversity.zones_high_high(
        biodiversity.count_critical_pairs(load_observations(spark, data_dir))
    )


def zones_low_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions where low or unknown biodiversity coincides with high pollution."""
    return biodiversity.zones_low_high(
        biodiversity.count_critical_pairs(load_observations(spark, data_dir))
    )


def samples_per_year(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Count samples by year."""
    return kpis.samples_per_year(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def methods_by_year(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Count samples by sampling method and year."""
    return kpis.methods_by_year(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def methods_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by sampling method and depth band."""
    return kpis.methods_by_depth(load_sample_observations(spark, data_dir))


def setting_ranking(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Return the top 10 marine settings by mean measurement."""
    return kpis.setting_ranking(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, start: DateBound = None, end: DateBound = None
) -> DataFrame:
    """Return the mean measurement for each of the 12 calendar months, to show seasonality."""
    return kpis.monthly_trend(
        load_sample_observations(spark, data_dir), DateWindow(start, end)
    )


def ocean_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the total measurement for each of the top 6 oceans and for the rest combined."""
    return charts.ocean_share(ocean_ranking(spark, data_dir))


def hotspot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the 10 most polluted regions, with bar chart labels."""
    return charts.hotspot_totals(load_sample_observations(spark, data_dir))


def top_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 organizations by sample count, in chart order."""
    return charts.top_organizations(organization_activity(spark, data_dir))


def class_region_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute mean measurements by region and standard class, and export them as CSV."""
    means_df = charts.class_region_table(class_by_region(spark, data_dir))
    return _export_and_read_back(
        means_df, "class_region_table", ["region", "class_text"], output
    )


def class_region_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean measurements for the most sampled regions, pivoted to one column per standard class."""
    return charts.class_region_matrix(class_by_region(spark, data_dir))


def method_year_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return sample counts for every year and main method, and export a pivoted copy as CSV."""
    matrix_df = materialize(charts.method_year_matrix(methods_by_year(spark, data_dir)))
    _export_and_read_back(
        charts.pivot_counts(matrix_df, "method_group"),
        "method_year_matrix_wide",
        ["year"],
        output,
    )
    return matrix_df


def depth_method_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return sample counts for every depth band and main method, and export a pivoted copy as CSV."""
    matrix_df = materialize(
        charts.depth_method_matrix(methods_by_depth(spark, data_dir))
    )
    _export_and_read_back(
        charts.pivot_counts(matrix_df, "sampling_method"),
        "depth_method_matrix_wide",
        ["band_no"],
        output,
    )
    return matrix_df


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most species-rich and the 200 most polluted observations, weighted for a world map."""
    return biodiversity.map_points(load_observations(spark, data_dir))
