"""Exact nearest-neighbour search and single-linkage clustering on the globe, at any point density.

Positions are indexed in a 3D grid of cubes, so the poles and the antimeridian need no special
handling. A position is compared with every point in a cube only if the cube is sparse. Dense cubes
are subdivided, and the search descends only into subcubes that could contain a better match.
This bounds the number of candidates per position at each level without missing any match.

Distances are great-circle metres, rounded to whole metres before they are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.fields import POSITION_FIELDS
from wrackline.functions.geo import to_cartesian, chord_length, great_circle_distance
from wrackline.operators.components import connected_components
from wrackline.operators.frames import union_all
from wrackline.operators.joins import lookup_join
from wrackline.operators.ranking import number_rows
from wrackline.sources.scratch import materialize

# A cube with more points than this is split into subcubes with a quarter of the side length.
CUBE_CAPACITY = 64
_SPLIT_FACTOR = 4
# Neighbouring cubes are paired by joining on blocks of this many cubes per side.
_CUBES_PER_BLOCK = 12
# For dense data, the first search pass covers only this fraction of the radius.
_CLOSE_RADIUS_FRACTION = 1 / 16

_AXES = ("x", "y", "z")
_INDEXES = ("ix", "iy", "iz")
# A score packs the distance (high bits) and point number (low bits), so the lowest score is the best match.
_NUMBER_BITS = 43
MAX_RADIUS_M = (1 << (63 - _NUMBER_BITS)) - 1


def join_nearest_point(df: DataFrame, points: DataFrame, radius_m: int) -> DataFrame:
    """Join each row to the nearest of ``points`` within the radius, with nulls if there is none.

    Both inputs must have valid ``latitude`` and ``longitude``, and point positions must be unique. The
    new columns are ``point_latitude``, ``point_longitude``, the points' other columns and
    ``distance_m``. Ties are broken by lowest latitude, then lowest longitude.
    """
    numbered = number_rows(points, POSITION_FIELDS, "point_no")
    candidates = _with_coordinates(numbered).select("point_no", *_AXES)
    scores = _find_nearest_scores(
        df.select(*POSITION_FIELDS).distinct(), candidates, radius_m
    )
    nearest = scores.selectExpr(
        *POSITION_FIELDS,
        f"score % {1 << _NUMBER_BITS} AS point_no",
        f"int(score >> {_NUMBER_BITS}) AS distance_m",
    )
    point_details = numbered.withColumnsRenamed(
        {name: f"point_{name}" for name in POSITION_FIELDS}
    )
    matches = lookup_join(
        materialize(nearest), point_details, ["point_no"], "inner", stored=True
    )
    return lookup_join(df, matches, POSITION_FIELDS).select(
        *df.columns, *point_details.columns[1:], "distance_m"
    )


def _find_nearest_scores(
    probes: DataFrame, points: DataFrame, radius_m: int
) -> DataFrame:
    def expand_to_cubes(
        positions: DataFrame, side: float, search_radius_m: int
    ) -> DataFrame:
        return _with_nearby_cubes(
            _with_coordinates(positions), side, _max_chord_length(search_radius_m)
        )

    coarse_side = 2 * _max_chord_length(radius_m)
    if _find_dense_cubes(points, coarse_side).isEmpty():
        return _min_score_per_probe(
            [
                _score_candidates(
                    expand_to_cubes(probes, coarse_side, radius_m),
                    _with_cube_hash(points, coarse_side),
                    radius_m,
                )
            ],
            POSITION_FIELDS,
        )

    # In dense data most probes have a close neighbour, which a fine grid finds cheaply.
    close_radius_m = math.ceil(radius_m * _CLOSE_RADIUS_FRACTION)
    fine_side = 6 * _max_chord_length(close_radius_m)
    probes = materialize(probes)
    close_matches = materialize(
        _search_neighbours(
            expand_to_cubes(probes, fine_side, close_radius_m),
            points,
            POSITION_FIELDS,
            fine_side,
            close_radius_m,
        )
    )
    unmatched = materialize(
        probes.join(close_matches, list(POSITION_FIELDS), "left_anti")
    )
    return close_matches.union(
        _search_neighbours(
            expand_to_cubes(unmatched, coarse_side, radius_m),
            points,
            POSITION_FIELDS,
            coarse_side,
            radius_m,
        )
    )


def cluster_positions(positions: DataFrame, radius_m: int) -> DataFrame:
    """Add a ``chain_id`` that two positions share if and only if a path of hops within the radius connects them.

    Positions must be unique.
    """
    max_chord = _max_chord_length(radius_m)
    # Any two positions in a cube this small are connected, so only edges between cubes need to be found.
    side = chord_length(radius_m) / math.sqrt(3)
    points = _with_coordinates(
        number_rows(positions, POSITION_FIELDS, "point_no")
    ).withColumns(_cube_indexes(side))
    cubes = materialize(_compute_bounding_boxes(points, *_INDEXES))

    block_side = side * _CUBES_PER_BLOCK
    left_cubes = _with_nearby_cubes(cubes, block_side, max_chord + side, of_box=True)
    right_cubes = cubes.select(
        _cube_hash(block_side).alias("cube"), F.struct("*").alias("other")
    )
    box_deltas = [
        f"greatest({axis}_min - other.{axis}_max, other.{axis}_min - {axis}_max, 0)"
        for axis in _AXES
    ]
    neighbours = materialize(
        lookup_join(left_cubes, right_cubes, ["cube"], "inner", stored=True)
        .filter(
            (F.col("point_no") < F.col("other.point_no"))
            & _is_within_radius(box_deltas, radius_m)
        )
        .withColumn(
            "is_linked",
            _is_within_radius([f"{axis} - other.{axis}" for axis in _AXES], radius_m),
        )
        .withColumn("cube", F.xxhash64(*[f"other.{index}" for index in _INDEXES]))
        .selectExpr(
            "point_no AS a", "other.point_no AS b", *_INDEXES, "cube", "is_linked"
        )
    )

    # One representative point per cube resolves most pairs. For the rest, each point probes the other cube.
    edges = neighbours.filter("is_linked").select("a", "b")
    unresolved = neighbours.filter("NOT is_linked")
    if not unresolved.isEmpty():
        probes = lookup_join(points, unresolved, _INDEXES, "inner", stored=True).select(
            "a", "b", *_AXES, "cube"
        )
        candidates = lookup_join(
            _with_cube_hash(points, side),
            unresolved,
            ["cube"],
            "left_semi",
            stored=True,
        )
        candidates = materialize(candidates.select("point_no", *_AXES))
        matches = _search_neighbours(
            probes, candidates, ["a", "b"], side, radius_m, any_will_do=True
        )
        edges = materialize(edges.union(matches.select("a", "b")))

    components = cubes.join(
        connected_components(edges).toDF("point_no", "component"), "point_no", "left"
    )
    cube_clusters = components.selectExpr(
        *_INDEXES, "coalesce(component, point_no) AS chain_id"
    )
    return lookup_join(points, cube_clusters, _INDEXES).select(
        *positions.columns, "chain_id"
    )


def _search_neighbours(
    probes: DataFrame,
    points: DataFrame,
    probe_keys: Sequence[str],
    side: float,
    radius_m: int,
    any_will_do: bool = False,
) -> DataFrame:
    """Return each probe's best ``score`` within the radius, or the first one found if ``any_will_do`` is set.

    Each row of ``probes`` has the ``probe_keys`` columns, coordinates, and a ``cube`` of size ``side`` to search.
    """
    prior_scores = []
    while True:
        dense_cubes = materialize(_find_dense_cubes(points, side))
        points = _with_cube_hash(points, side)
        if dense_cubes.isEmpty():
            return _min_score_per_probe(
                [*prior_scores, _score_candidates(probes, points, radius_m)], probe_keys
            )

        # Split dense cubes and score each subcube's first point. Its bounding box gives a lower bound for the rest.
        side /= _SPLIT_FACTOR
        sparse_points = lookup_join(
            points, dense_cubes, ["cube"], "left_anti", stored=True
        )
        points = materialize(
            lookup_join(points, dense_cubes, ["cube"], "left_semi", stored=True)
        )
        subcubes = materialize(
            _compute_bounding_boxes(
                points.withColumn("part", _cube_hash(side)), "cube", "part"
            )
        )
        candidates = sparse_points.unionByName(subcubes.select(*sparse_points.columns))
        best_scores = materialize(
            _min_score_per_probe(
                [*prior_scores, _score_candidates(probes, candidates, radius_m)],
                probe_keys,
            )
        )
        prior_scores = [best_scores]

        upper_bounds = best_scores.withColumnRenamed("score", "to_beat")
        unresolved = lookup_join(
            probes, dense_cubes, ["cube"], "left_semi", stored=True
        )
        unresolved = lookup_join(unresolved, upper_bounds, probe_keys, stored=True)
        should_descend = (
            "to_beat IS NULL" if any_will_do else "to_beat IS NULL OR score < to_beat"
        )
        next_probes = _score_candidates(
            unresolved, subcubes, radius_m, to_box=True
        ).filter(should_descend)
        probes = materialize(
            next_probes.withColumn("cube", F.col("entry.part")).select(*probes.columns)
        )
        if probes.isEmpty():
            return best_scores


def _score_candidates(
    probes: DataFrame, entries: DataFrame, radius_m: int, to_box: bool = False
) -> DataFrame:
    """Score each probe against its cube's entries within the radius, by minimum bounding box distance if ``to_box``."""
    delta_template = (
        "greatest(entry.{0}_min - {0}, {0} - entry.{0}_max, 0)"
        if to_box
        else "{0} - entry.{0}"
    )
    deltas = [delta_template.format(axis) for axis in _AXES]
    pairs = lookup_join(
        probes,
        entries.select("cube", F.struct("*").alias("entry")),
        ["cube"],
        "inner",
        stored=True,
    )
    distance_m = F.floor(great_circle_distance(*map(F.expr, deltas)) + 0.5)
    score = F.shiftleft(distance_m, _NUMBER_BITS) + F.col("entry.point_no")
    return pairs.filter(_is_within_radius(deltas, radius_m)).withColumn("score", score)


def _min_score_per_probe(
    score_dfs: Iterable[DataFrame], probe_keys: Sequence[str]
) -> DataFrame:
    all_scores = union_all(df.select(*probe_keys, "score") for df in score_dfs)
    return all_scores.groupBy(*probe_keys).agg(F.min("score").alias("score"))


def _is_within_radius(deltas: Sequence[str], radius_m: int) -> Column:
    """Check whether the rounded distance is at most the radius, comparing chord lengths to avoid trigonometry."""
    squared_distance = " + ".join(f"({delta}) * ({delta})" for delta in deltas)
    return F.expr(squared_distance) < chord_length(radius_m + 0.5) ** 2


def _max_chord_length(radius_m: int) -> float:
    """Return an upper bound on the chord length of any distance that rounds to the radius or less."""
    if not 1 <= radius_m < MAX_RADIUS_M:
        raise ValueError(
            f"the radius must be at least 1 and below {MAX_RADIUS_M} metres"
        )
    return radius_m + 1.0


@cache
def _cartesian_coordinates() -> dict[str, Column]:
    # Moving the origin outside the globe gives every coordinate a resolution of about a nanometre.
    # Closer points then coincide, which guarantees that cube subdivision terminates.
    return {
        axis: coordinate + 2.0**23
        for axis, coordinate in to_cartesian(*map(F.col, POSITION_FIELDS)).items()
    }


def _with_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(_cartesian_coordinates())


def _cube_indexes(side: float) -> dict[str, Column]:
    return {index: F.floor(F.col(axis) / side) for index, axis in zip(_INDEXES, _AXES)}


def _cube_hash(side: float) -> Column:
    """Hash the three cube indexes into a single, faster join key. Collisions only add extra candidates."""
    return F.xxhash64(*_cube_indexes(side).values())


def _with_cube_hash(points: DataFrame, side: float) -> DataFrame:
    return points.withColumn("cube", _cube_hash(side))


def _find_dense_cubes(points: DataFrame, side: float) -> DataFrame:
    return (
        _with_cube_hash(points, side)
        .groupBy("cube")
        .count()
        .filter(F.col("count") > CUBE_CAPACITY)
        .select("cube")
    )


def _with_nearby_cubes(
    df: DataFrame, side: float, max_distance: float, of_box: bool = False
) -> DataFrame:
    """Explode each row into one per ``cube`` within ``max_distance`` of its point, or its bounding box if ``of_box``."""
    exploded = df
    for axis in _AXES:
        low, high = (f"{axis}_min", f"{axis}_max") if of_box else (axis, axis)
        index_range = f"floor(({low} - {max_distance!r}D) / {side!r}D), floor(({high} + {max_distance!r}D) / {side!r}D)"
        exploded = exploded.withColumn(
            f"near_{axis}", F.expr(f"explode(sequence({index_range}))")
        )
    return exploded.select(
        *df.columns, F.xxhash64(*[f"near_{axis}" for axis in _AXES]).alias("cube")
    )


def _compute_bounding_boxes(points: DataFrame, *by: str) -> DataFrame:
    """Return the first point and the bounding box of each group."""
    first_point = [
        F.expr("min(point_no) AS point_no"),
        *[F.expr(f"min_by({axis}, point_no) AS {axis}") for axis in _AXES],
    ]
    bounds = [
        F.expr(f"{agg}({axis}) AS {axis}_{agg}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    return points.groupBy(*by).agg(*first_point, *bounds)
