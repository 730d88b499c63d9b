"""Test analyses, maps and audits on small synthetic datasets against hand-computed results."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

import pytest

from tests.support import assert_same_rows, assign_sample_ids, collect_sorted
from wrackline.catalog import all_jobs

JOBS = all_jobs()


def table(columns: str, *rows: tuple, **constant_columns: object) -> list[dict]:
    return [
        dict(zip(columns.split(), row, strict=True)) | constant_columns for row in rows
    ]


@pytest.fixture
def result(spark, folder_with):
    def run_job(
        name: str, samples: Iterable[dict] = (), **extra_tables: list[dict]
    ) -> list[tuple]:
        return collect_sorted(
            JOBS[name](
                spark,
                folder_with(plastic_samples=assign_sample_ids(samples), **extra_tables),
            )
        )

    return run_job


STAGED = {
    "staged_labels": table(
        "dim_name member_id label_text",
        ("dim_ocean", 1, None),
        ("dim_ocean", 1, ""),
        ("dim_unit", None, "x" * 256),
        ("dim_date", 2, "x" * 256),
    ),
    "staged_locations": table("location_id", (7,), (7,), (7,)),
    "staged_sample_facts": table(
        "batch_id unique_id location_id ocean_id",
        (1, 1, 7, 1),
        (2, 2, 8, 2),
        (2, 2, None, 2),
        (3, None, 7, None),
    ),
    "staged_species_facts": table(
        "batch_id species_id location_id", (1, 1, 7), (4, 2, 9)
    ),
}


def test_staged_batch_load(result):
    assert result("staged_batch_load", **STAGED) == [
        (1, 1, 1, 0, "loaded", 2),
        (2, 2, 0, 2, "rejected", 0),
        (3, 1, 0, 1, "rejected", 0),
        (4, 0, 1, 1, "rejected", 0),
    ]


def test_class_range_audit(result):
    values_by_range = {
        "1-2.5": [0.5, 1.0, 2.5, 3.0, None],
        ">7": [6.0, 7.0],
        "3-1": [2.0],
    }
    rows = [
        (class_range, value)
        for class_range in values_by_range
        for value in values_by_range[class_range]
    ]
    samples = table("concentration_class_range measurement", *rows, unit="u")
    assert result("class_range_audit", samples) == [
        ("u", "1-2.5", True, 5, 1, 2, 1),
        ("u", "3-1", False, 1, 0, 0, 0),
        ("u", ">7", True, 2, 1, 1, 0),
    ]


def test_method_effects(result):
    rows = [
        ("net", 2.0),
        ("NET", 4.0),
        ("Net", 6.0),
        ("Net", None),
        (None, 4.0),
        ("Pump", None),
    ]
    expected = [
        (1, None, 4.0, None, 1),
        (2, "Net", 4.0, 2.0, 4),
        (3, "Pump", None, None, 1),
    ]
    assert_same_rows(
        result("method_effects", table("sampling_method measurement", *rows)), expected
    )


def test_method_matrices(result):
    rows = [(method, "1-1-2000", 5.0) for method in "ABCDEFGHI"] + [
        ("I", "1-1-2002", None),
        (None, "1-1-2002", 1.0),
    ]
    samples = table("sampling_method full_date water_sample_depth", *rows)
    year_matrix = result("method_year_matrix", samples)
    assert year_matrix[:7] == [(2000, group, 1) for group in "ABCDEI"] + [
        (2000, "Others", 3)
    ]
    assert year_matrix[7:] == [(2002, group, 0) for group in "ABCDE"] + [
        (2002, "I", 1),
        (2002, "Others", 1),
    ]
    depth_matrix = result("depth_method_matrix", samples)
    assert len(depth_matrix) == 6 * 8
    expected_nonzero = [(2, "5–20m", method, 1) for method in "abcdefgi"] + [
        (6, "Unknown", "i", 1)
    ]
    assert [row for row in depth_matrix if row[3]] == expected_nonzero


def test_correlation_and_critical_locations(result):
    # Mean measurements 1, 2, 3, 10 pair with mean species counts 30, 20, 20, 10. Ranks are 1 to 4 and 4, 2.5, 2.5, 1.
    rows = [(1, 1.0), (2, 2.0), (3, 3.0), (4, 8.0), (4, 12.0), (5, 99.0)]
    samples = table("latitude measurement", *rows, longitude=0, unit="u")
    species = table(
        "latitude species_count",
        (1, 30),
        (2, 20),
        (3, 10),
        (3, 30),
        (4, 10),
        (5, None),
        longitude=0,
    )
    correlation = result(
        "biodiversity_pollution_correlation", samples, species_richness=species
    )
    assert_same_rows(
        correlation, [("u", 4, -90 / (50 * 200) ** 0.5, -4.5 / (5 * 4.5) ** 0.5)]
    )
    assert result("critical_locations", samples, species_richness=species) == [
        ("u", 4.0, 0.0, 10.0, 10.0, "low_high")
    ]


def test_geographic_rollup(result):
    rows = [("R", " Peru", 1.0), ("R", "perú", 3.0), (None, " ", None)]
    samples = table("region country measurement", *rows, unit="u", ocean="O")
    assert result("geographic_rollup", samples) == [
        (0, "u", None, None, None, 3, 4.0, 2.0),
        (1, "u", "O", None, None, 3, 4.0, 2.0),
        (2, "u", "O", None, None, 1, None, None),
        (2, "u", "O", "R", None, 2, 4.0, 2.0),
        (3, "u", "O", None, None, 1, None, None),
        (3, "u", "O", "R", "Peru", 2, 4.0, 2.0),
    ]


def test_hotspot_boxplots(result):
    samples = table(
        "measurement", *zip([1.0, 2.0, 3.0, 4.0, 5.0, 9.0, None]), region="R"
    )
    assert result("hotspot_boxplots", samples) == [
        ("R", 6, 1.0, 2.25, 3.5, 4.75, 5.0, 1)
    ]


def test_region_year_change(result):
    rows = [("1-1-2000", 1.0), ("1-1-2000", 3.0), ("1-1-2001", 8.0), ("1-1-2003", 2.0)]
    assert result(
        "region_year_change",
        table("full_date measurement", *rows, region="R", unit="u"),
    ) == [
        ("R", "u", 2000, 2, 2.0, None, 2.0),
        ("R", "u", 2001, 1, 8.0, 4.0, 4.0),
        ("R", "u", 2003, 1, 2.0, None, 5.0),
    ]


def test_location_trends(result):
    # Four calendar years are exactly 4 × 365.25 days. The second location has only two years of samples.
    rows = [(1, "1-1-2000", 1.0), (1, "1-1-2004", 7.0), (1, "1-1-2008", 5.0)]
    rows += [(2, "1-1-2000", 1.0), (2, "1-1-2004", 2.0)]
    samples = table("latitude full_date measurement", *rows, longitude=0, unit="u")
    assert result("location_trends", samples) == [
        ("u", 1.0, 0.0, 3, date(2000, 1, 1), date(2008, 1, 1), 0.5)
    ]


def test_pollution_grid_map(result):
    rows = [(-0.1, 359.9, 2.0), (-0.5, -0.5, 6.0), (90, 180, None), (91, 0, 1.0)]
    samples = table("latitude longitude measurement", *rows)
    species = table(
        "latitude longitude species_count",
        (-0.2, -0.2, 10),
        (-0.3, -0.3, 20),
        (0, 0, 99),
    )
    expected = [
        (-1, -1, None, 2, 4.0, 6.0, 15.0),
        (179, -360, None, 1, None, None, None),
    ]
    assert result("pollution_grid_map", samples, species_richness=species) == expected


def test_hotspot_patches(result):
    rows = [
        (0, 179.7, "High"),
        (0, 179.7, "Low"),
        (0.5, -180, "Very High"),
        (1, -179.5, "Low"),
        (1.5, -179, "high"),
    ]
    samples = table("latitude longitude concentration_class_text", *rows)
    expected = [
        (0, 359, 2, 0, 359, 2),
        (1, -360, 1, 0, 359, 2),
        (3, -358, 1, 3, -358, 1),
    ]
    assert result("hotspot_patches", samples) == expected
