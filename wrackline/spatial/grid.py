"""Pollution aggregates on a half-degree global grid.

Every job first aggregates samples by cell. The grid has 259,200 cells, which bounds the size of
downstream stages regardless of the number of samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_labels, filter_valid_coordinates
from wrackline.fields import CONCENTRATION_CLASSES, HIGH_CLASSES, POSITION_FIELDS
from wrackline.functions.geo import (
    GRID_COLUMNS,
    GRID_ROWS,
    grid_column,
    grid_row,
    wrap_grid_column,
)
from wrackline.functions.literals import typed_literal
from wrackline.operators.components import connected_components
from wrackline.reports.observations import RawObservations
from wrackline.sources.scratch import materialize

CELL_COLUMNS = ["cell_row", "cell_col"]

# Cell ID in row-major order.
_CELL_ID_SQL = f"bigint((cell_row - {GRID_ROWS.start}) * {len(GRID_COLUMNS)} + cell_col - {GRID_COLUMNS.start})"


def assign_grid_cells(df: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and replace the coordinates with ``cell_row`` and ``cell_col``."""
    cell_exprs = {
        "cell_row": grid_row(F.col("latitude")),
        "cell_col": grid_column(F.col("longitude")),
    }
    return filter_valid_coordinates(df).withColumns(cell_exprs).drop(*POSITION_FIELDS)


def replicate_to_neighbours(
    cells: DataFrame, radius: int = 1, stride: Column | int = 1
) -> DataFrame:
    """Replicate each row to all cells within ``radius`` steps of ``stride`` rows and columns, including its own.

    ``north`` and ``east`` hold each copy's offset in cells. Columns wrap around; rows end at the poles.
    """
    steps = range(-radius, radius + 1)
    offsets = [{"north": north, "east": east} for north in steps for east in steps]
    replicated = cells.select(
        "*", F.inline(typed_literal(offsets, "array<struct<north int, east int>>"))
    )
    replicated = replicated.withColumns(
        {axis: F.col(axis) * stride for axis in ("north", "east")}
    ).withColumns(
        {
            "cell_row": F.expr("cell_row + north"),
            "cell_col": wrap_grid_column(F.expr("cell_col + east")),
        }
    )
    return replicated.filter(f"cell_row BETWEEN {GRID_ROWS[0]} AND {GRID_ROWS[-1]}")


def grid_map(samples: DataFrame, species: DataFrame) -> DataFrame:
    """Compute sample count, mean and max measurement per cell and unit, with the cell's mean species count."""
    gridded_samples = assign_grid_cells(
        RawObservations(samples).samples(*POSITION_FIELDS, "unit", "measurement")
    )
    pollution = gridded_samples.groupBy(*CELL_COLUMNS, "unit").agg(
        F.count("*").alias("n_samples"),
        F.avg("measurement").alias("avg_measurement"),
        F.max("measurement").alias("max_measurement"),
    )
    richness = (
        assign_grid_cells(species)
        .groupBy(*CELL_COLUMNS)
        .agg(F.avg("species_count").alias("avg_species"))
    )
    return pollution.join(richness, CELL_COLUMNS, "left")


def hotspot_patches(samples: DataFrame) -> DataFrame:
    """Return each hotspot cell with the first cell and size of its patch (connected component).

    A cell is a hotspot if at least half of its samples with a standard class are High or Very High.
    Cells are adjacent if they share an edge or a corner.
    """
    class_label = F.col("concentration_class_text")
    class_counts = clean_labels(
        assign_grid_cells(samples.select(*POSITION_FIELDS, class_label))
        .groupBy(*CELL_COLUMNS, class_label)
        .count()
    )
    cell_counts = class_counts.groupBy(*CELL_COLUMNS).agg(
        F.sum(F.when(class_label.isin(*CONCENTRATION_CLASSES), F.col("count"))).alias(
            "n_rated"
        ),
        F.sum(F.when(class_label.isin(*HIGH_CLASSES), F.col("count"))).alias("n_high"),
    )
    hotspots = materialize(
        cell_counts.filter("2 * n_high >= n_rated").selectExpr(
            *CELL_COLUMNS, "n_rated", f"{_CELL_ID_SQL} AS node"
        )
    )

    edges = replicate_to_neighbours(
        hotspots.selectExpr(*CELL_COLUMNS, "node AS a")
    ).join(hotspots.selectExpr(*CELL_COLUMNS, "node AS b"), CELL_COLUMNS)
    patches = hotspots.join(connected_components(edges.filter("a <= b")), "node")
    patch_window = Window.partitionBy("component")
    return patches.select(
        *CELL_COLUMNS,
        "n_rated",
        F.min_by("cell_row", "node").over(patch_window).alias("patch_row"),
        F.min_by("cell_col", "node").over(patch_window).alias("patch_col"),
        F.count("*").over(patch_window).alias("patch_cells"),
    )
