"""Test proximity searches and connected components against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from random import Random

import numpy as np
import pytest

from tests.support import create_df, collect_sorted
from wrackline.functions.geo import EARTH_RADIUS_M
from wrackline.operators import joins
from wrackline.operators.components import connected_components
from wrackline.operators.proximity import cluster_positions, join_nearest_point
from wrackline.spatial.sites import group_into_sites

POSITION_SCHEMA = "latitude double, longitude double"


def generate_positions(seed: int, degrees: float, n_per_area: int = 40) -> list[tuple]:
    """Generate distinct positions near the north pole, the antimeridian and the equator, plus a dense cluster."""
    rng = Random(seed)
    positions = {(90.0, 0.0), (90.0, 77.0), (5.0, 180.0), (5.0, -180.0)}
    for _ in range(n_per_area):
        lat_offset = rng.uniform(0, degrees)
        lon_offset = rng.uniform(-degrees, degrees)
        positions.add((90 - lat_offset, rng.uniform(-180, 180)))
        positions.add((5 + lat_offset, (lon_offset % 360) - 180))
        positions.add((lat_offset, lon_offset))
        positions.add((lat_offset / 5_000, lon_offset / 5_000))
    return sorted(positions)


def haversine_metres(origins: list[tuple], targets: list[tuple]) -> np.ndarray:
    (lat1, lon1), (lat2, lon2) = (
        np.radians(origins).T[:, :, None],
        np.radians(targets).T[:, None, :],
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return np.floor(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine)) + 0.5)


def components_from_edges(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def components_from_labels(labels: Iterable[tuple]) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_nearest_point_join_matches_brute_force_across_densities(spread_out):
    probes = generate_positions(1, degrees=0.9)
    points = generate_positions(2, degrees=0.5)
    expected = [
        (
            (*probe, *points[distances.argmin()], distances.min())
            if distances.min() <= 25_000
            else (*probe, None, None, None)
        )
        for probe, distances in zip(probes, haversine_metres(probes, points))
    ]
    nearest_df = join_nearest_point(
        create_df(spread_out, POSITION_SCHEMA, probes),
        create_df(spread_out, POSITION_SCHEMA, points),
        25_000,
    )
    assert collect_sorted(nearest_df) == expected


def test_sites_stay_connected_across_pole_and_antimeridian(spread_out):
    positions = generate_positions(3, degrees=0.022)
    edges = np.argwhere(haversine_metres(positions, positions) <= 500)
    samples = [
        (sample_id, *position) for sample_id, position in enumerate(positions * 2)
    ]
    sites = group_into_sites(
        create_df(spread_out, f"sample_id bigint, {POSITION_SCHEMA}", samples)
    ).collect()
    expected = components_from_edges(
        (a, b + copy_index * len(positions)) for a, b in edges for copy_index in (0, 1)
    )
    assert sorted(sites) == sorted(
        (sample_id, min(site), len(site)) for site in expected for sample_id in site
    )


def test_skewed_cells_are_salted_in_neighbour_search(spread_out, monkeypatch):
    original_piece_counts = joins._piece_counts
    salted_join_keys = []

    def piece_counts_spy(df, keys):
        salt_counts = original_piece_counts(df, keys)
        salted_join_keys.extend([] if salt_counts is None else [keys])
        return salt_counts

    monkeypatch.setattr(joins, "_piece_counts", piece_counts_spy)
    # Two lines of positions, each 22 m long, whose closest endpoints are 489 m apart.
    positions = [
        (start + step / 10**6, 0.001)
        for start in (0.0001, 0.0047)
        for step in range(200)
    ]
    assert (
        cluster_positions(create_df(spread_out, POSITION_SCHEMA, positions), 500)
        .select("chain_id")
        .distinct()
        .count()
        == 1
    )
    assert ["a", "b"] in salted_join_keys


def test_radius_must_be_positive(spark):
    with pytest.raises(ValueError, match="radius"):
        cluster_positions(create_df(spark, POSITION_SCHEMA, []), 0)


def test_connected_components_handles_long_path_star_and_self_loop(spread_out):
    path = Random(4).sample(range(-(10**6), 10**6), 400)
    edges = [
        *zip(path, path[1:]),
        *[(2**62, 2**40 + leaf) for leaf in range(200)],
        (2**63 - 1, 2**63 - 1),
    ]
    labels = connected_components(
        create_df(spread_out, "a bigint, b bigint", edges + edges[:5])
    ).collect()
    assert len(labels) == 602
    assert components_from_labels(labels) == components_from_edges(edges)
    assert {label.component for label in labels} == {min(path), 2**40, 2**63 - 1}
