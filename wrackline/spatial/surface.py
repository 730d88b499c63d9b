"""Interpolate between sampled grid cells to produce a continuous surface for mapping.

The grid is aggregated at several *scales*: square blocks of 1, 3, 10, 40 and 120 cells per side. Each cell
is estimated at the finest scale with sampled blocks in range. The coarsest scale has global coverage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.fields import POSITION_FIELDS
from wrackline.functions.geo import (
    GRID_COLUMNS,
    GRID_ROWS,
    to_cartesian,
    cell_centre,
    great_circle_distance,
)
from wrackline.functions.literals import typed_literal
from wrackline.functions.text import strip
from wrackline.operators.joins import lookup_join
from wrackline.reports.observations import RawObservations
from wrackline.session import shuffle_partitions
from wrackline.sources.scratch import materialize
from wrackline.spatial.grid import (
    CELL_COLUMNS,
    assign_grid_cells,
    replicate_to_neighbours,
)

SCALES = (1, 3, 10, 40, 120)
# Maximum distance, in blocks, at which a sampled block contributes to an estimate.
NEIGHBOUR_RADIUS = 3
# About half a cell. Keeps weights finite where cells shrink towards the poles.
SMOOTHING_KM = 25.0
# The half-width of a 90% interval, in standard errors.
Z_90 = 1.645
# Shrinkage weight: the number of held-out cells an error estimate needs to outweigh its more general prior.
PRIOR_CELLS = 10
# Fallback squared error for a unit whose cells have zero or undefined variance.
DEFAULT_VARIANCE = 1.0

_BLOCK_KEYS = ["unit", "scale", *CELL_COLUMNS]
_METRIC_COLUMNS = ("log_estimate", "log_error", "n_neighbours", "nearest_km", "scale")


def interpolate_surface(samples: DataFrame) -> DataFrame:
    """Estimate the typical measurement, per unit, for every grid cell with no sample in that unit.

    Measurements are heavy-tailed, so they are transformed to ln(1 + measurement). Negative values
    are ignored and units are trimmed. ``log_estimate`` is the average of the nearby block means,
    weighted by inverse squared distance and by how well each block is sampled.

    Uncertainty is estimated by cross-validation: each sampled cell is held out and predicted, and
    ``log_error`` is the RMSE at the same ``scale`` and with similar support. Where few held-out
    cells are available, it shrinks towards the spread across all cells of the unit.
    ``estimate``, ``low_90`` and ``high_90`` are back-transformed to the original unit.
    """
    observations = RawObservations(samples.withColumn("unit", strip(F.col("unit"))))
    valid_samples = (
        observations.samples(*POSITION_FIELDS, "unit", "measurement")
        .dropna()
        .filter("measurement >= 0")
    )
    mean_log = F.avg(F.log1p("measurement")).alias("level")
    cells = materialize(
        assign_grid_cells(valid_samples)
        .groupBy("unit", *CELL_COLUMNS)
        .agg(F.count("*").alias("n"), mean_log)
    )

    multiscale_cells = cells.withColumn(
        "scale", F.explode(typed_literal(SCALES, "array<int>"))
    ).withColumns(_block_origin(F.col("scale")))
    estimates = materialize(_estimate_from_neighbours(multiscale_cells))
    estimates_with_errors = materialize(
        lookup_join(
            estimates,
            _estimate_errors(estimates, multiscale_cells),
            ["unit", "scale", "support"],
        )
    )

    surface = _find_unsampled_cells(cells)
    for scale in SCALES:
        blocks = estimates_with_errors.filter(F.col("scale") == scale).select(
            "unit", *CELL_COLUMNS, F.struct(*_METRIC_COLUMNS)
        )
        with_block_origin = surface.withColumns(
            dict(zip(("top", "left"), _block_origin(F.lit(scale)).values()))
        )
        surface = with_block_origin.join(
            blocks.toDF("unit", "top", "left", f"at_{scale}"),
            ["unit", "top", "left"],
            "left",
        )
    finest_estimates = surface.withColumn(
        "finest", F.coalesce(*[f"at_{scale}" for scale in SCALES])
    )
    return finest_estimates.select(*CELL_COLUMNS, "unit", "finest.*").selectExpr(
        *CELL_COLUMNS,
        "unit",
        "expm1(log_estimate) AS estimate",
        f"greatest(expm1(log_estimate - {Z_90}D * log_error), 0) AS low_90",
        f"expm1(log_estimate + {Z_90}D * log_error) AS high_90",
        *_METRIC_COLUMNS,
    )


def _block_origin(scale: Column) -> dict[str, Column]:
    """Return row and column expressions for the first cell of the enclosing block."""
    grid_origin = dict(zip(CELL_COLUMNS, (GRID_ROWS.start, GRID_COLUMNS.start)))
    return {
        axis: F.col(axis) - (F.col(axis) - grid_origin[axis]) % scale
        for axis in CELL_COLUMNS
    }


def _find_unsampled_cells(cells: DataFrame) -> DataFrame:
    row_indices, column_indices = (
        F.explode(F.sequence(F.lit(axis[0]), F.lit(axis[-1])))
        for axis in (GRID_ROWS, GRID_COLUMNS)
    )
    unit_grid_rows = cells.select("unit").distinct().withColumn("cell_row", row_indices)
    full_grid = unit_grid_rows.repartition(
        shuffle_partitions(cells.sparkSession), "cell_row"
    ).withColumn("cell_col", column_indices)
    return full_grid.join(cells, ["unit", *CELL_COLUMNS], "left_anti")


def _estimate_from_neighbours(multiscale_cells: DataFrame) -> DataFrame:
    """Estimate every block in range of a sampled block, excluding the target block's own samples."""
    blocks = multiscale_cells.groupBy(*_BLOCK_KEYS).agg(
        F.sum("n").alias("n"), F.avg("level").alias("level")
    )
    centre_row = F.expr("cell_row + (scale - 1) / 2")
    target = to_cartesian(cell_centre(centre_row), cell_centre(F.col("east")))
    source = to_cartesian(
        cell_centre(centre_row - F.col("north")), cell_centre(F.lit(0))
    )
    distance_km = (
        great_circle_distance(*[target[axis] - source[axis] for axis in target]) / 1000
    )
    neighbours = (
        replicate_to_neighbours(blocks, NEIGHBOUR_RADIUS, F.col("scale"))
        .filter("north != 0 OR east != 0")
        .withColumn("km", distance_km)
    )
    weight = f"n / (n + 1) / (km * km + pow({SMOOTHING_KM}D * scale, 2))"
    # Coarse scales only apply to cells with no sample within a block's width, so validation excludes adjacent blocks.
    holdout_filter = (
        "FILTER (WHERE scale = 1 OR greatest(abs(north), abs(east)) > scale)"
    )
    return neighbours.groupBy(*_BLOCK_KEYS).agg(
        F.expr(f"sum({weight} * level) / sum({weight}) AS log_estimate"),
        F.expr(
            f"sum({weight} * level) {holdout_filter} / sum({weight}) {holdout_filter} AS test_estimate"
        ),
        F.expr(f"floor(log2(sum({weight}))) AS support"),
        F.expr("int(count(*)) AS n_neighbours"),
        F.expr("min(km) AS nearest_km"),
    )


def _estimate_errors(estimates: DataFrame, multiscale_cells: DataFrame) -> DataFrame:
    """Compute ``log_error`` per unit, scale and support, bounded below by the overall error of any finer scale."""
    residual_stats = (
        estimates.join(multiscale_cells, _BLOCK_KEYS, "left")
        .groupBy("unit", "scale", "support")
        .agg(
            F.expr("coalesce(sum(pow(test_estimate - level, 2)), 0) AS squares"),
            F.expr("count(test_estimate - level) AS n"),
        )
    )
    # Predicting one cell from an independent cell has an expected squared error of twice the variance.
    baseline_mse = F.expr(
        f"coalesce(nullif(2 * var_samp(level), 0), {DEFAULT_VARIANCE}D) AS blind"
    )
    residual_stats = residual_stats.join(
        multiscale_cells.filter("scale = 1").groupBy("unit").agg(baseline_mse), "unit"
    )

    scale_window = "OVER (PARTITION BY unit, scale)"
    scale_mse = f"(sum(squares) {scale_window} + {PRIOR_CELLS} * blind) / (sum(n) {scale_window} + {PRIOR_CELLS}) AS overall"
    support_mse = f"(squares + {PRIOR_CELLS} * overall) / (n + {PRIOR_CELLS})"
    finer_scale_mse = "max(overall) OVER (PARTITION BY unit ORDER BY scale RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    log_error = f"sqrt(greatest({support_mse}, {finer_scale_mse})) AS log_error"
    return residual_stats.selectExpr("*", scale_mse).selectExpr(
        "unit", "scale", "support", log_error
    )
