"""Infer missing sample regions by propagating known regions across the global grid.

Propagation is limited to a fixed number of steps, so the grid is partitioned into tiles with a margin
of that width and each tile is processed independently. This takes one shuffle instead of one per step.
"""

from __future__ import annotations

import sys
from itertools import product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wrackline.fields import POSITION_FIELDS
from wrackline.functions.geo import GRID_COLUMNS
from wrackline.operators.joins import lookup_join
from wrackline.reports.observations import RawObservations
from wrackline.spatial.grid import CELL_COLUMNS, assign_grid_cells

# Tile side length in cells. Must evenly divide the number of grid columns.
TILE_SIDE = 60

_INFERRED_REGION_SCHEMA = pa.schema(
    {
        "cell_row": "int32",
        "cell_col": "int32",
        "inferred_region": "string",
        "n_steps": "int32",
    }
)

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def infer_missing_regions(samples: DataFrame, max_steps: int = 10) -> DataFrame:
    """Infer the missing region of each sample with valid coordinates from the nearest labelled cell.

    Each cell is labelled with its most frequent region. ``n_steps`` counts hops between adjacent cells,
    all of which must contain samples. Ties go to the region that sorts first. Beyond ``max_steps``,
    ``inferred_region`` and ``n_steps`` are null.
    """
    gridded_samples = assign_grid_cells(
        RawObservations(samples).samples("sample_id", *POSITION_FIELDS, "region")
    )
    region_counts = gridded_samples.groupBy(*CELL_COLUMNS, "region").count()
    cells = region_counts.groupBy(*CELL_COLUMNS).agg(
        F.expr("min_by(region, (region IS NULL, -count, region)) AS region")
    )
    tiles = _replicate_to_tiles(cells, max_steps).groupBy("tile_row", "tile_col")
    inferred_regions = tiles.applyInArrow(
        lambda tile: _propagate_regions_in_tile(tile, max_steps),
        from_arrow_schema(_INFERRED_REGION_SCHEMA),
    )
    return lookup_join(
        gridded_samples.where("region IS NULL"), inferred_regions, CELL_COLUMNS
    ).select("sample_id", "inferred_region", "n_steps")


def _replicate_to_tiles(cells: DataFrame, margin: int) -> DataFrame:
    """Replicate each cell to all tiles within ``margin`` cells, adding tile-relative ``row`` and ``col``."""
    for axis in ("row", "col"):
        first_tile, last_tile = (
            f"floor((cell_{axis} + {offset}) / {TILE_SIDE})"
            for offset in (-margin, margin)
        )
        cells = cells.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )
        cells = cells.selectExpr(
            "*", f"cell_{axis} - tile_{axis} * {TILE_SIDE} AS {axis}"
        )
    return cells.withColumn(
        "tile_col", F.pmod("tile_col", F.lit(len(GRID_COLUMNS) // TILE_SIDE))
    )


def _propagate_regions_in_tile(tile: pa.Table, max_steps: int) -> pa.Table:
    """Propagate regions by multi-source breadth-first search and return labelled cells, excluding the margin."""
    cells = {(cell["row"], cell["col"]): cell for cell in tile.to_pylist()}
    visited = {
        position: (0, cell["region"])
        for position, cell in cells.items()
        if cell["region"] is not None
    }
    for step in range(1, max_steps + 1):
        frontier = {}
        for row, col in cells.keys() - visited.keys():
            neighbours = product(range(row - 1, row + 2), range(col - 1, col + 2))
            if candidate_regions := [
                visited[position][1] for position in neighbours if position in visited
            ]:
                frontier[row, col] = (step, min(candidate_regions))
        if not frontier:
            break
        visited |= frontier
    interior_cells = [
        cells[position] | {"n_steps": n_steps, "inferred_region": region}
        for position, (n_steps, region) in visited.items()
        if 0 <= min(position) and max(position) < TILE_SIDE
    ]
    return pa.Table.from_pylist(interior_cells, _INFERRED_REGION_SCHEMA)
