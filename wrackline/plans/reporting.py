"""Write every standard report and chart table for one date window."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wrackline.functions.dates import ALL_DATES, DateWindow
from wrackline.operators.concurrency import run_concurrently
from wrackline.reports import biodiversity, charts, kpis
from wrackline.reports.observations import Observations, PreaggregatedObservations
from wrackline.sources.csv_output import CsvTables, publishing
from wrackline.sources.scratch import materialize, scratch_scope
from wrackline.warehouse.model import SAMPLE_FACT, Star

# Sort columns for each output. Sample-level reports are left unsorted.
REPORTS = {
    "region_avg_top10": ["rank_no"],
    "depth_band_avg": ["rank_no"],
    "region_ocean_totals": ["rank_no"],
    "region_hotspots": [],
    "method_effects": ["rank_no"],
    "class_by_region": ["region", "class_text"],
    "paired_observations": [],
    "year_trend": ["year"],
    "ocean_ranking": ["rank_no"],
    "organization_activity": ["rank_no"],
    "zones_high_high": ["rank_no"],
    "zones_low_high": ["rank_no"],
    "samples_per_year": ["year"],
    "methods_by_year": ["year", "rank_no"],
    "methods_by_depth": ["depth_band", "rank_no"],
    "setting_ranking": ["rank_no"],
    "monthly_trend": ["month"],
}
CHART_TABLES = {
    "ocean_share": ["rank_no"],
    "hotspot_totals": ["rank_no"],
    "top_organizations": ["chart_no"],
    "class_region_table": ["region", "class_text"],
    "class_region_matrix": ["region"],
    "method_year_matrix": ["year", "method_group"],
    "method_year_matrix_wide": ["year"],
    "depth_method_matrix": ["band_no", "sampling_method"],
    "depth_method_matrix_wide": ["band_no"],
    "map_points": ["layer", "rank_no"],
}

# Grouping sets to pre-aggregate. The aggregate reports are rolled up from these.
GROUPINGS = (
    ("region", "ocean"),
    ("region", "concentration_class_text", "is_classed"),
    ("depth_band", "sampling_method"),
    ("year", "sampling_method"),
    ("month", "marine_setting"),
    ("organization",),
)


def write_reports(star: Star, output: str, window: DateWindow = ALL_DATES) -> None:
    """Build each report from ``star`` and publish it as CSV files in ``<output>/<name>/``.

    The previous run's reports stay in place until all the new ones are complete.
    """
    spark = star[SAMPLE_FACT].sparkSession
    with scratch_scope(spark), publishing(CsvTables(spark, str(output))) as staging:
        _ReportRun(
            PreaggregatedObservations(star, GROUPINGS, window), window, staging
        ).write_all()


def read_reports(
    spark: SparkSession, output: str, names: Iterable[str] = REPORTS
) -> dict[str, DataFrame]:
    """Read published reports or chart tables into DataFrames keyed by name."""
    return {name: CsvTables(spark, str(output)).read(name) for name in names}


class _ReportRun:
    """Writes all reports in concurrent steps, grouping reports that share intermediate results into one step."""

    def __init__(self, data: Observations, window: DateWindow, tables: CsvTables):
        self.data = data
        self.window = window
        self.tables = tables

    def write_all(self) -> None:
        standalone = (
            kpis.region_avg_top10,
            kpis.depth_band_avg,
            kpis.region_ocean_totals,
            kpis.region_hotspots,
            kpis.method_effects,
            kpis.year_trend,
            kpis.samples_per_year,
            kpis.setting_ranking,
            kpis.monthly_trend,
            charts.hotspot_totals,
        )
        grouped = (
            self._zones,
            self._pairs,
            self._map,
            self._methods_by_year,
            self._methods_by_depth,
            self._classes,
            self._oceans,
            self._organizations,
        )
        run_concurrently(
            self.tables.spark,
            *grouped,
            *[partial(self._plain, report_fn) for report_fn in standalone],
        )

    def _write(self, name: str, df: DataFrame) -> None:
        self.tables.write(name, df, (REPORTS | CHART_TABLES)[name])

    def _write_and_reuse(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report and read it back, so that its charts do not rescan the fact tables."""
        self._write(name, df)
        return self.tables.read(name)

    def _plain(
        self, report_fn: Callable[[Observations, DateWindow], DataFrame]
    ) -> None:
        self._write(report_fn.__name__, report_fn(self.data, self.window))

    def _oceans(self) -> None:
        ranking = self._write_and_reuse(
            "ocean_ranking", kpis.ocean_ranking(self.data, self.window)
        )
        self._write("ocean_share", charts.ocean_share(ranking))

    def _organizations(self) -> None:
        activity = self._write_and_reuse(
            "organization_activity", kpis.organization_activity(self.data, self.window)
        )
        self._write("top_organizations", charts.top_organizations(activity))

    def _classes(self) -> None:
        classes = self._write_and_reuse(
            "class_by_region", kpis.class_by_region(self.data, self.window)
        )
        self._write("class_region_table", charts.class_region_table(classes))
        self._write("class_region_matrix", charts.class_region_matrix(classes))

    def _methods_by_year(self) -> None:
        method_counts = self._write_and_reuse(
            "methods_by_year", kpis.methods_by_year(self.data, self.window)
        )
        matrix = self._write_and_reuse(
            "method_year_matrix", charts.method_year_matrix(method_counts)
        )
        self._write(
            "method_year_matrix_wide", charts.pivot_counts(matrix, "method_group")
        )

    def _methods_by_depth(self) -> None:
        method_counts = self._write_and_reuse(
            "methods_by_depth", kpis.methods_by_depth(self.data)
        )
        matrix = self._write_and_reuse(
            "depth_method_matrix", charts.depth_method_matrix(method_counts)
        )
        self._write(
            "depth_method_matrix_wide", charts.pivot_counts(matrix, "sampling_method")
        )

    def _zones(self) -> None:
        pair_counts = materialize(biodiversity.count_critical_pairs(self.data))
        self._write("zones_high_high", biodiversity.zones_high_high(pair_counts))
        self._write("zones_low_high", biodiversity.zones_low_high(pair_counts))

    def _pairs(self) -> None:
        self._write("paired_observations", biodiversity.paired_observations(self.data))

    def _map(self) -> None:
        self._write("map_points", biodiversity.map_points(self.data))
