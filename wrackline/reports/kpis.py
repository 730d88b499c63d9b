"""Reports on pollution by location, depth, method, organization and time.

Two conventions apply throughout. First, means and totals aggregate across all units, even though these
cannot be converted into each other; see :mod:`wrackline.analysis` for per-unit metrics. Second,
``n_samples`` includes samples with a null measurement, so mean times count may not equal the total.

Rankings sort null metrics last. Ties are broken by label in ascending order, nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrackline.cleaning.rules import DEPTH_BANDS, UNKNOWN_DEPTH
from wrackline.functions.dates import ALL_DATES, DateWindow
from wrackline.functions.literals import typed_literal
from wrackline.operators.frames import drop_computed_nulls
from wrackline.operators.joins import lookup_join
from wrackline.operators.ranking import rank_rows, rank_top_n
from wrackline.reports.observations import Observations

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_MEAN_SQL = "mean AS avg_microplastics"
_TOTAL_SQL = "total AS total_microplastics"


def _summarize_by_period(
    data: Observations, period: str, *group_cols: str, window: DateWindow
) -> DataFrame:
    """Aggregate samples by period, excluding null dates. A plain filter would make the scan parse every date twice."""
    return drop_computed_nulls(
        data.summarize(period, *group_cols, window=window), period
    )


def region_avg_top10(
    data: Observations, window: DateWindow = ALL_DATES, top: int = 10
) -> DataFrame:
    """Return the regions with the highest mean measurement."""
    regions = data.summarize("region", window=window).dropna(subset="region")
    return rank_top_n(
        regions.selectExpr("region", _MEAN_SQL, "n_samples"),
        [F.desc("avg_microplastics"), "region"],
        top,
    )


def depth_band_avg(data: Observations, window: DateWindow = ALL_DATES) -> DataFrame:
    """Rank depth bands by mean measurement. Band labels in this report use ASCII hyphens."""
    label = f"replace(nullif(depth_band, '{UNKNOWN_DEPTH}'), '–', '-') AS depth_band"
    bands = data.summarize("depth_band", window=window).selectExpr(
        label, _MEAN_SQL, "n_samples"
    )
    return rank_top_n(
        drop_computed_nulls(bands, "depth_band"),
        [F.desc("avg_microplastics"), "depth_band"],
        len(DEPTH_BANDS),
    )


def region_ocean_totals(
    data: Observations, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Rank region and ocean combinations by total measurement. Null oceans are kept; null regions are dropped."""
    totals = data.summarize("region", "ocean", window=window).dropna(subset="region")
    totals = totals.selectExpr(
        "region", "ocean", "total AS sum_measurements", "n_samples"
    )
    return rank_rows(totals, [F.desc("sum_measurements"), "region", "ocean"])


def get_top_regions(
    data: Observations, metric: str, top: int, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Return summary statistics for the ``top`` regions by ``metric`` within the date window."""
    return (
        data.summarize("region", window=window)
        .dropna(subset="region")
        .orderBy(F.desc(metric), "region")
        .limit(top)
    )


def region_hotspots(
    data: Observations, window: DateWindow = ALL_DATES, top: int = 10
) -> DataFrame:
    """Return every sample's measurement for the regions with the highest totals.

    The date window is only used to select the regions. Their samples are not filtered by date.
    """
    top_regions = F.broadcast(
        get_top_regions(data, "total", top, window).select("region")
    )
    region_codes = (
        data.spellings("region")
        .join(top_regions, "region", "left_semi")
        .drop("spelling")
    )
    return lookup_join(
        data.coded("region", "measurement"), region_codes, ["region_code"], "inner"
    ).select("region", "measurement")


def method_effects(
    data: Observations, window: DateWindow = ALL_DATES, top: int = 10
) -> DataFrame:
    """Return the sampling methods with the highest mean measurement, with their standard deviations."""
    methods = data.summarize("sampling_method", window=window)
    methods = methods.selectExpr(
        "sampling_method", _MEAN_SQL, "sd AS sd_micro", "n_samples"
    )
    return rank_top_n(methods, [F.desc("avg_microplastics"), "sampling_method"], top)


def class_by_region(
    data: Observations, window: DateWindow = ALL_DATES, top: int = 20
) -> DataFrame:
    """Compute the mean measurement per concentration class in the most sampled regions.

    The date window is only used to select the regions. Samples must have both a class range and class text.
    """
    top_regions = F.broadcast(
        get_top_regions(data, "n_samples", top, window).select("region")
    )
    classes = data.summarize("region", "concentration_class_text", "is_classed").filter(
        "is_classed"
    )
    return classes.join(top_regions, "region", "left_semi").selectExpr(
        "region",
        "concentration_class_text AS class_text",
        "mean AS avg_measurement",
        "n_samples",
    )


def year_trend(data: Observations, window: DateWindow = ALL_DATES) -> DataFrame:
    """Compute the mean, total and count per year. ``is_peak`` flags the earliest year with the highest total."""
    yearly_stats = _summarize_by_period(data, "year", window=window).selectExpr(
        "year", _MEAN_SQL, _TOTAL_SQL, "n_samples"
    )
    # The unpartitioned window is safe: valid dates span fewer than 600 years.
    rank = F.row_number().over(Window.orderBy(F.desc("total_microplastics"), "year"))
    return yearly_stats.withColumn(
        "is_peak", (rank == 1) & F.col("total_microplastics").isNotNull()
    )


def ocean_ranking(data: Observations, window: DateWindow = ALL_DATES) -> DataFrame:
    """Rank all oceans by total measurement. Samples with a null ocean are ranked as their own group."""
    oceans = data.summarize("ocean", window=window).selectExpr(
        "ocean", _TOTAL_SQL, _MEAN_SQL, "n_samples"
    )
    return rank_rows(oceans, [F.desc("total_microplastics"), "ocean"])


def organization_activity(
    data: Observations, window: DateWindow = ALL_DATES, chart_limit: int = 12
) -> DataFrame:
    """Rank all organizations by sample count.

    ``chart_no`` is the axis position for the ``chart_limit`` most active organizations, least active first.
    """
    organizations = data.summarize("organization", window=window).selectExpr(
        "organization", "n_samples", _TOTAL_SQL, _MEAN_SQL
    )
    ranking = rank_rows(organizations, [F.desc("n_samples"), "organization"])
    is_charted = F.col("rank_no") <= chart_limit
    n_charted = ranking.filter(is_charted).select(F.max("rank_no")).scalar()
    return ranking.withColumn(
        "chart_no", F.when(is_charted, n_charted + 1 - F.col("rank_no"))
    )


def samples_per_year(data: Observations, window: DateWindow = ALL_DATES) -> DataFrame:
    """Count samples per year, omitting years with no samples."""
    return _summarize_by_period(data, "year", window=window).select("year", "n_samples")


def methods_by_year(data: Observations, window: DateWindow = ALL_DATES) -> DataFrame:
    """Rank sampling methods by sample count within each year."""
    return _rank_methods(
        _summarize_by_period(data, "year", "sampling_method", window=window), "year"
    )


def methods_by_depth(data: Observations) -> DataFrame:
    """Rank sampling methods by sample count within each depth band. Method names are lowercased."""
    method_counts = data.summarize("depth_band", "sampling_method")
    return _rank_methods(
        method_counts.withColumn("sampling_method", F.lower("sampling_method")),
        "depth_band",
    )


def _rank_methods(method_counts: DataFrame, within: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(within).orderBy(F.desc("n_samples"), "sampling_method")
    )
    return method_counts.select(
        within, rank.alias("rank_no"), "sampling_method", "n_samples"
    )


def setting_ranking(
    data: Observations, window: DateWindow = ALL_DATES, top: int = 10
) -> DataFrame:
    """Return the marine settings with the highest mean measurement."""
    settings = data.summarize("marine_setting", window=window).dropna(
        subset="marine_setting"
    )
    settings = settings.selectExpr("marine_setting", _MEAN_SQL, _TOTAL_SQL, "n_samples")
    return rank_top_n(settings, [F.desc("avg_microplastics"), "marine_setting"], top)


def monthly_trend(data: Observations, window: DateWindow = ALL_DATES) -> DataFrame:
    """Compute the mean measurement for each of the 12 calendar months, aggregated across years.

    Months with no samples have nulls, not zeros. The result is empty if no sample has a date.
    """
    monthly_stats = _summarize_by_period(data, "month", window=window)
    stats_map = monthly_stats.selectExpr(
        "map_from_entries(collect_list((month, struct(mean, n_samples)))) AS figures"
    )
    months = F.posexplode(typed_literal(MONTH_NAMES, "array<string>")).alias(
        "place", "month_name"
    )
    return (
        stats_map.filter("size(figures) > 0")
        .select(months, "figures")
        .selectExpr(
            "place + 1 AS month",
            "month_name",
            "try_element_at(figures, place + 1) AS own",
        )
        .selectExpr(
            "month", "month_name", "own.mean AS avg_microplastics", "own.n_samples"
        )
    )
