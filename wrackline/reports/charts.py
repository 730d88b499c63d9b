"""Reshape reports into chart tables that can be plotted without further transformation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrackline.cleaning.rules import DEPTH_BANDS, UNKNOWN_DEPTH
from wrackline.fields import CONCENTRATION_CLASSES
from wrackline.functions.dates import ALL_DATES, DateWindow
from wrackline.functions.literals import typed_literal
from wrackline.functions.numbers import percent_label, thousands_label
from wrackline.operators.ranking import rank_top_n
from wrackline.reports.kpis import get_top_regions
from wrackline.reports.observations import Observations

OTHERS = "Others"


def ocean_share(ocean_ranking: DataFrame, top: int = 6) -> DataFrame:
    """Compute the top oceans' shares of the total measurement, grouping the rest as ``Others``."""
    totals = ocean_ranking.selectExpr("ocean", "total_microplastics AS total").dropna()
    top_oceans = rank_top_n(totals, [F.desc("total"), "ocean"], top).drop("total")
    shares = (
        totals.join(F.broadcast(top_oceans), "ocean", "left")
        .selectExpr(
            f"coalesce(rank_no, {top + 1}) AS rank_no",
            f"nvl2(rank_no, ocean, '{OTHERS}') AS ocean",
            "total",
        )
        .groupBy("rank_no", "ocean")
        .agg(F.sum("total").alias("total"))
        .withColumn("whole", F.sum("total").over(Window.partitionBy()))
        .filter(f"whole > 0 AND (rank_no <= {top} OR total > 0)")
        .selectExpr("rank_no", "ocean", "total / whole AS share")
    )
    return shares.withColumn(
        "legend", F.format_string("%s (%s)", "ocean", percent_label(F.col("share")))
    )


def hotspot_totals(
    data: Observations, window: DateWindow = ALL_DATES, top: int = 10
) -> DataFrame:
    """Return all-time totals and bar labels for the regions in ``region_hotspots``."""
    regions = get_top_regions(data, "total", top, window)
    if window != ALL_DATES:
        regions = data.summarize("region").join(
            F.broadcast(regions.select("region")), "region", "left_semi"
        )
    totals = regions.selectExpr("region", "coalesce(total, 0D) AS total_measurement")
    ranked = rank_top_n(totals, [F.desc("total_measurement"), "region"], top)
    return ranked.withColumn("total_label", thousands_label(F.col("total_measurement")))


def top_organizations(organization_activity: DataFrame) -> DataFrame:
    """Return the organizations shown in the activity chart, with their axis positions."""
    return organization_activity.dropna(subset="chart_no").select(
        "chart_no", "organization", "n_samples"
    )


def class_region_table(class_by_region: DataFrame) -> DataFrame:
    """Return the rows with a mean measurement, numbering standard classes and setting other class text to null."""
    class_no = F.array_position(
        typed_literal(CONCENTRATION_CLASSES, "array<string>"), F.col("class_text")
    ).cast("int")
    return class_by_region.dropna(subset="avg_measurement").select(
        "region",
        F.when(class_no > 0, F.col("class_text")).alias("class_text"),
        F.when(class_no > 0, class_no).alias("class_no"),
        "avg_measurement",
        "n_samples",
    )


def class_region_matrix(class_by_region: DataFrame) -> DataFrame:
    """Pivot mean measurements to one row per region and one column per standard class, filling nulls with 0."""
    measured = class_by_region.dropna(subset="avg_measurement")
    matrix = (
        measured.groupBy("region")
        .pivot("class_text", list(CONCENTRATION_CLASSES))
        .max("avg_measurement")
    )
    return matrix.toDF(
        "region", *[name.lower().replace(" ", "_") for name in CONCENTRATION_CLASSES]
    ).fillna(0.0)


def method_year_matrix(methods_by_year: DataFrame, top: int = 6) -> DataFrame:
    """Return sample counts per year for each of the most used methods, grouping the rest as ``Others``."""
    top_methods = _get_top_methods(methods_by_year, top).selectExpr(
        "sampling_method", "sampling_method AS method_group"
    )
    counts = (
        methods_by_year.join(F.broadcast(top_methods), "sampling_method", "left")
        .fillna({"method_group": OTHERS})
        .groupBy("year", "method_group")
        .agg(F.sum("n_samples").alias("n_samples"))
    )
    # The unpartitioned window is safe: its input is one row per year, with at most ``top + 1`` map entries.
    yearly_counts = counts.groupBy("year").agg(
        F.expr("map_from_entries(collect_list((method_group, n_samples))) AS counts")
    )
    method_groups = F.array_distinct(
        F.flatten(F.collect_list(F.map_keys("counts")).over(Window.partitionBy()))
    )
    return (
        yearly_counts.withColumn("groups", method_groups)
        .selectExpr("year", "explode(groups) AS method_group", "counts")
        .selectExpr(
            "year",
            "method_group",
            "coalesce(try_element_at(counts, method_group), 0) AS n_samples",
        )
    )


def depth_method_matrix(methods_by_depth: DataFrame, top: int = 8) -> DataFrame:
    """Return sample counts for each of the most used methods across all six depth bands, numbered by depth."""
    counts = F.expr("map_from_entries(collect_list((depth_band, n_samples))) AS counts")
    bands = F.posexplode(
        typed_literal([*DEPTH_BANDS, UNKNOWN_DEPTH], "array<string>")
    ).alias("place", "depth_band")
    cells = _get_top_methods(methods_by_depth, top, counts).select(
        bands, "sampling_method", "counts"
    )
    return cells.selectExpr(
        "place + 1 AS band_no",
        "depth_band",
        "sampling_method",
        "coalesce(try_element_at(counts, depth_band), 0) AS n_samples",
    )


def _get_top_methods(
    method_counts: DataFrame, top: int, *extra_aggs: Column
) -> DataFrame:
    grouped = method_counts.dropna(subset="sampling_method").groupBy("sampling_method")
    return (
        grouped.agg(F.sum("n_samples").alias("n"), *extra_aggs)
        .orderBy(F.desc("n"), "sampling_method")
        .limit(top)
    )


def pivot_counts(matrix: DataFrame, pivot_col: str) -> DataFrame:
    """Pivot sample counts to one column per value of ``pivot_col``, in alphabetical order.

    Underscores are appended to any value that is empty or collides with an existing column name.
    """
    index_cols = [
        name for name in matrix.columns if name not in (pivot_col, "n_samples")
    ]
    pivot_values = sorted(
        row[0] for row in matrix.select(pivot_col).distinct().collect()
    )
    if not pivot_values:
        return matrix.select(*index_cols)
    output_cols = list(index_cols)
    for name in pivot_values:
        while not name or name.lower() in map(str.lower, output_cols):
            name += "_"
        output_cols.append(name)
    return (
        matrix.groupBy(*index_cols)
        .pivot(pivot_col, pivot_values)
        .sum("n_samples")
        .toDF(*output_cols)
    )
