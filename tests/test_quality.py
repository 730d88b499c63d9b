"""Test sample validation, duplicate detection and sparse column removal."""

from __future__ import annotations

import math

from tests.support import create_df, assign_sample_ids, collect_sorted
from wrackline.cleaning import quality, queries
from wrackline.profiling.exact import drop_sparse_columns
from wrackline.sources.store import Snapshot

VALID_SAMPLE = {
    "latitude": 1.0,
    "longitude": 2.0,
    "full_date": "03-04-2001",
    "measurement": 0.0,
}


def test_duplicates_are_detected_after_single_cleaning_pass(spark, folder_with):
    samples = [
        VALID_SAMPLE
        | {
            "sampling_method": "stainless-steel sampler",
            "water_sample_depth": math.nan,
        },
        VALID_SAMPLE
        | {
            "sampling_method": " STAINLESS-STEEL SAMPLER",
            "full_date": "2001-3-4",
            "measurement": -0.0,
        },
        # This method normalizes to a different label; a second cleaning pass would make the row a duplicate.
        VALID_SAMPLE | {"sampling_method": "Stainless steel sampler"},
        {},
        {"region": "nan"},
    ]
    duplicates_df = queries.duplicate_samples(
        spark, folder_with(plastic_samples=assign_sample_ids(samples))
    )
    assert collect_sorted(duplicates_df) == [(1, 1, 2), (2, 1, 2), (4, 4, 2), (5, 4, 2)]


def test_every_sample_is_either_valid_or_quarantined(spark, folder_with, tmp_path):
    samples = [
        VALID_SAMPLE | {"unit": "🌊" * 255},
        VALID_SAMPLE | {"unit": "x" * 256, "longitude": 600.0, "measurement": -1.0},
        {},
    ]
    queries.validate_samples(
        spark, folder_with(plastic_samples=assign_sample_ids(samples)), str(tmp_path)
    )
    snapshot = Snapshot(spark, str(tmp_path))
    assert collect_sorted(snapshot.read(quality.VALID_SAMPLES).select("sample_id")) == [
        (1,)
    ]
    assert collect_sorted(
        snapshot.read(quality.QUARANTINED_SAMPLES).select("sample_id", "reasons")
    ) == [
        (2, ["position_out_of_range", "negative_measurement", "label_too_long"]),
        (3, ["no_position", "no_date", "no_measurement"]),
    ]


def test_drops_only_optional_columns_above_missing_threshold(spark):
    schema = "required string, sparse double, borderline string"
    df = create_df(
        spark, schema, [(None, math.nan, None), (None, None, ""), ("a", 1.0, "None")]
    )
    pruned_df = drop_sparse_columns(df, required=["required"], max_missing=1).table
    assert pruned_df.columns == ["required", "borderline"]
    assert collect_sorted(pruned_df) == [(None, None), (None, ""), ("a", "None")]
