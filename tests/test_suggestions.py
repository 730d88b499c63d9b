"""Test heuristic inference jobs on cases with known answers. All names and typos are synthetic."""

from __future__ import annotations

import math
from datetime import date
from random import Random

import numpy as np

from tests.support import create_raw_samples, collect_sorted
from wrackline.cleaning.free_dates import infer_dates
from wrackline.cleaning.organizations import resolve_names
from wrackline.spatial.regions import infer_missing_regions
from wrackline.spatial.surface import interpolate_surface


def test_infers_free_form_dates(spark):
    expected = {
        "3 Mar 2001": (date(2001, 3, 3), "day", False),
        "Tuesday, September 4th, 2001": (date(2001, 9, 4), "day", False),
        "04MAY98": (date(1998, 5, 4), "day", False),
        "6/5/98": (date(1998, 6, 5), "day", True),
        "6/5/19": (date(2019, 6, 5), "day", True),
        "1/1/40": (date(1940, 1, 1), "day", False),
        "25.12.2010": (date(2010, 12, 25), "day", False),
        "20100304": (date(2010, 3, 4), "day", False),
        "2010-03-04T10:00:00Z": (date(2010, 3, 4), "day", False),
        "Mar 2001": (date(2001, 3, 1), "month", False),
        "2001": (date(2001, 1, 1), "year", False),
        **dict.fromkeys(
            ["02-30-2020", "31 Apr 2001", "99/99/9999", "unknown", " "],
            (None, None, None),
        ),
    }
    samples_df = create_raw_samples(
        spark, [{"full_date": raw_date} for raw_date in [*expected, "01-01-2020", None]]
    )
    inferred_df = infer_dates(samples_df).select(
        "raw_date", "guessed_date", "date_precision", "is_ambiguous"
    )
    assert {row[0]: row[1:] for row in inferred_df.collect()} == expected


def test_name_resolution_merges_typos_and_abbreviations_but_not_distinct_organizations(
    spark,
):
    canonical_name = "Korvath Marine Institute"
    # (name, sample count, coordinate used as both latitude and longitude, expected name or None if unchanged)
    cases = [
        (canonical_name, 60, 1.0, canonical_name),
        ("Korvath Marine Inst.", 9, 2.0, canonical_name),
        ("Korvaht Marine Institute", 4, 1.0, canonical_name),
        ("Korvath Marne Institute", 1, 3.0, canonical_name),
        ("Korvath Marine Society", 2, 1.0, None),
        ("Korveth Marine Institute", 8, 9.0, None),
        ("Beach Group 12345", 50, 4.0, None),
        ("Beach Group 12346", 1, 4.0, None),
        ("海洋研究所", 5, 5.0, None),
        ("", 2, 6.0, None),
    ]
    samples = [
        {"organization": name, "latitude": coord, "longitude": coord}
        for name, n, coord, _ in cases
        for _ in range(n)
    ]
    resolved = resolve_names(create_raw_samples(spark, [*samples, {}])).collect()
    assert {row.organization: row.resolved_name for row in resolved} == {
        case[0]: case[3] or case[0] for case in cases
    }
    assert {
        row.resolved_samples for row in resolved if row.resolved_name == canonical_name
    } == {74}


def test_region_propagates_up_to_ten_steps_across_tiles_and_antimeridian(spark):
    longitudes = [178.25 + step / 2 for step in range(13)]
    samples = [
        {"latitude": 29.25 + step / 2, "longitude": longitude}
        for step, longitude in enumerate(longitudes)
    ]
    samples[0]["region"] = "Far Sea"
    expected = [(step + 1, "Far Sea", step) for step in range(1, 11)] + [
        (12, None, None),
        (13, None, None),
    ]
    assert (
        collect_sorted(infer_missing_regions(create_raw_samples(spark, samples)))
        == expected
    )


def test_surface_predicts_held_out_cells_with_calibrated_intervals(spark):
    rng = Random(1)
    cells = [(row, col) for row in range(30) for col in range(30)]
    log_values = {
        (row, col): 4 + math.sin(row / 5) + math.cos(col / 7) + rng.gauss(0, 0.2)
        for row, col in cells
    }
    held_out = set(rng.sample(cells, 250))
    samples = [
        {
            "latitude": row / 2,
            "longitude": col / 2,
            "unit": "pieces/m3",
            "measurement": math.expm1(log_values[row, col]),
        }
        for row, col in cells
        if (row, col) not in held_out
    ]
    invalid_samples = [
        samples[0] | {"measurement": value} for value in (-1.0, math.nan, None)
    ] + [{"measurement": 1.0}]

    surface = (
        interpolate_surface(create_raw_samples(spark, samples + invalid_samples))
        .toPandas()
        .set_index(["cell_row", "cell_col"])
    )
    assert held_out == set(surface.index) & set(cells)
    estimates = surface.loc[sorted(held_out)]
    truth = np.array([log_values[cell] for cell in sorted(held_out)])
    assert np.sqrt(((estimates.log_estimate - truth) ** 2).mean()) < 0.3 * truth.std()
    assert (
        0.83
        < (
            (estimates.low_90 <= np.expm1(truth))
            & (np.expm1(truth) <= estimates.high_90)
        ).mean()
        < 0.97
    )


def test_surface_covers_global_grid_and_widens_intervals_in_large_gaps(spark):
    rng = Random(2)
    cells = [(row, col) for row in range(70) for col in range(70)]
    log_values = {
        (row, col): 5 + row / 20 + math.cos(col / 12) + rng.gauss(0, 0.2)
        for row, col in cells
    }
    held_out = [
        (row, col)
        for row, col in cells
        if row % 35 in range(10, 26) and col % 35 in range(10, 26)
    ]
    samples = [
        {
            "latitude": row / 2,
            "longitude": col / 2,
            "measurement": math.expm1(log_values[row, col]),
        }
        | {"unit": "u " if col % 2 else "u"}
        for row, col in set(cells) - set(held_out)
    ]
    surface = interpolate_surface(
        create_raw_samples(spark, [*samples, samples[0] | {"unit": "lonely"}])
    ).toPandas()
    assert surface.unit.value_counts().to_dict() == {
        "u": 259_200 - len(samples),
        "lonely": 259_199,
    }
    assert (
        (surface.low_90 < surface.estimate) & (surface.estimate < surface.high_90)
    ).all()

    estimates = (
        surface[surface.unit == "u"].set_index(["cell_row", "cell_col"]).loc[held_out]
    )
    estimates["truth"] = [log_values[cell] for cell in held_out]
    near = estimates[estimates.scale == 1]
    far = estimates[estimates.scale > 1]
    assert len(far) == 400 and far.log_error.mean() > near.log_error.mean()
    assert (
        np.sqrt(((far.log_estimate - far.truth) ** 2).mean()) < 0.35 * far.truth.std()
    )
    assert np.expm1(far.truth).between(far.low_90, far.high_90).mean() > 0.8
