"""Geospatial helpers: coordinate ranges, the half-degree grid and distances."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

CELLS_PER_DEGREE = 2
GRID_ROWS = range(-90 * CELLS_PER_DEGREE, 90 * CELLS_PER_DEGREE)
GRID_COLUMNS = range(-180 * CELLS_PER_DEGREE, 180 * CELLS_PER_DEGREE)


def wrap_longitude(longitude: Column) -> Column:
    """Normalize a longitude from [0, 360] to [-180, 180]. Values like 600 remain out of range."""
    return F.when(longitude > 180, longitude - 360).otherwise(longitude)


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are in range once :func:`wrap_longitude` is applied.

    Uses two simple range checks to allow predicate pushdown to the file scan.
    """
    return latitude.between(-90, 90) & longitude.between(-180, 180 + 360)


def grid_row(latitude: Column) -> Column:
    """Return the grid row for a latitude. The north pole belongs to the top row."""
    return F.least(
        F.floor(latitude * CELLS_PER_DEGREE).cast("int"), F.lit(GRID_ROWS[-1])
    )


def grid_column(longitude: Column) -> Column:
    """Return the grid column for a wrapped longitude. 180 is the same meridian as -180."""
    return wrap_grid_column(F.floor(longitude * CELLS_PER_DEGREE).cast("int"))


def wrap_grid_column(column_index: Column) -> Column:
    """Wrap an out-of-range grid column index around the antimeridian."""
    return (
        F.pmod(column_index - GRID_COLUMNS.start, F.lit(len(GRID_COLUMNS)))
        + GRID_COLUMNS.start
    )


def cell_centre(index: Column) -> Column:
    """Return the centre latitude of a grid row or the centre longitude of a grid column."""
    return (index + 0.5) / CELLS_PER_DEGREE


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def great_circle_distance(dx: Column, dy: Column, dz: Column) -> Column:
    """Return the great-circle distance in metres, given the :func:`to_cartesian` deltas between two points."""
    chord = F.sqrt(F.pow(dx, 2) + F.pow(dy, 2) + F.pow(dz, 2))
    diameter = 2 * EARTH_RADIUS_M
    return F.asin(F.least(chord / diameter, F.lit(1.0))) * diameter


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))
