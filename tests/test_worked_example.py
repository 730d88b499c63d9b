"""Test jobs on four samples and two species estimates against hand-computed results.

The jobs and their SQL definitions could share a logic error, so the expected values are independent of both.
"""

from __future__ import annotations

from datetime import date

import pytest

from tests.awkward_data import write_tables
from tests.support import assign_sample_ids, collect_sorted
from wrackline.catalog import all_jobs

JOBS = all_jobs()

PLATA = "Río de la Plata"

SAMPLE_COLUMNS = {
    "latitude": [10.25, 10.25, 70.25, None],
    "longitude": [20.25, 20.25, 200.25, 5.0],
    "ocean": [" Atlantic", "Atlantic", "Arctic", " None"],
    "region": ["Rio de la Plata", "Rio de La Plata", "Barentsz Sea", " "],
    "marine_setting": ["Beach"] * 4,
    "sampling_method": [
        "manta net",
        "Hand picking",
        "PVC cylinder",
        "stainless-steel sampler",
    ],
    "unit": ["pieces/10 mins", "pieces/10min", "pieces kg-1 d.w.", None],
    "concentration_class_range": [">10", ">=10", "0", "0"],
    "concentration_class_text": ["very high", "Very High", None, "very low"],
    "organization": ["Lab"] * 4,
    "full_date": ["07-13-1989", "7/3/1990", "1990-12-31", "junk"],
    "measurement": [10.0, 30.0, None, 4.0],
    "water_sample_depth": [None, None, None, 5.0],
}
SPECIES = [
    {"latitude": 10.25, "longitude": 20.25, "species_count": 100},
    {"latitude": -5.25, "longitude": 30.25, "species_count": 7},
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    samples = assign_sample_ids(
        dict(zip(SAMPLE_COLUMNS, values)) for values in zip(*SAMPLE_COLUMNS.values())
    )
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        {"plastic_samples": samples, "species_richness": SPECIES},
    )


def test_date_window_filters_ranking_but_not_hotspot_measurements(spark, folder):
    date_window = date(1990, 7, 3), date(1990, 12, 31)
    assert collect_sorted(JOBS["region_avg_top10"](spark, folder, *date_window)) == [
        (1, PLATA, 30.0, 1)
    ]
    assert collect_sorted(JOBS["region_hotspots"](spark, folder, *date_window)) == [
        (PLATA, 10.0),
        (PLATA, 30.0),
    ]
