"""Test physical plan properties that determine performance on large inputs."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from wrackline.catalog import all_jobs

JOBS = all_jobs()

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8_000


def test_cleaning_is_single_codegen_stage_within_jit_limit(
    spark, awkward_folder, capsys
):
    cleaned_df = JOBS["clean_samples"](spark, awkward_folder)
    cleaned_df.explain("codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(max_method_size) < JIT_METHOD_SIZE_LIMIT
    assert not re.search("Exchange|Python", get_physical_plan(cleaned_df))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("region_avg_top10", "region:string,measurement:double"),
        ("samples_per_year", "full_date:string"),
        ("methods_by_depth", "sampling_method:string,water_sample_depth:double"),
        ("monthly_trend", "full_date:string,measurement:double"),
    ],
)
def test_report_uses_single_scan_with_column_pruning(
    spark, awkward_folder, name, columns
):
    assert re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(JOBS[name](spark, awkward_folder)),
    ) == [columns]


@pytest.mark.parametrize(
    "name", ["year_trend", "location_trends", "region_year_change", "dim_date"]
)
def test_filters_do_not_reparse_dates(spark, awkward_folder, name):
    assert not re.search(
        r"Filter .*regexp_replace", get_physical_plan(JOBS[name](spark, awkward_folder))
    )


def test_coordinate_range_filter_is_pushed_down(spark, awkward_folder):
    assert "GreaterThanOrEqual(latitude,-90.0)" in get_physical_plan(
        JOBS["geo_normalize"](spark, awkward_folder)
    )


@pytest.mark.parametrize("name", ["paired_observations", "duplicate_samples"])
def test_only_hot_keys_are_broadcast_above_broadcast_threshold(
    spread_out, awkward_folder, name
):
    plan = get_physical_plan(JOBS[name](spread_out, awkward_folder))
    broadcast_schemas = re.findall(r"- BroadcastExchange(?s:.*?)ReadSchema: (.*)", plan)
    assert all("_is_shared" in schema for schema in broadcast_schemas)
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan)
