"""Test that approximate jobs match exact results within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.support import get_data_dir, run_reference_sql
from wrackline.analysis import queries as analysis
from wrackline.profiling import queries as profiling


@pytest.fixture(params=["ordinary", "awkward"])
def folder(request, awkward_folder) -> str:
    return get_data_dir("sf0.1") if request.param == "ordinary" else awkward_folder


def assert_approx_quantile(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    assert (values < estimate).mean() <= quantile + rank_error
    assert (values <= estimate).mean() >= quantile - rank_error


def assert_approx_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(0.05 * exact, 2)
    assert (estimate == 0) == (exact == 0)


def split_by_group(df: pd.DataFrame, *group_cols: str) -> dict[tuple, pd.DataFrame]:
    groups = df.groupby(list(group_cols), dropna=False) if group_cols else [((), df)]
    return {
        tuple(None if pd.isna(part) else part for part in key): group
        for key, group in groups
    }


def test_approx_quartiles_of_raw_columns(spark, folder):
    numeric_values = run_reference_sql(folder, "numeric_values").query(
        "column_name != 'sample_id'"
    )
    expected_groups = split_by_group(numeric_values, "table_name", "column_name")
    for row in profiling.approx_profile_numeric(spark, folder).collect():
        values = expected_groups.pop((row.table_name, row.column_name)).number.loc[
            np.isfinite
        ]
        assert row.n_values == len(values)
        if values.empty:
            assert set(row[3:]) == {None}
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for estimate, quantile in [(row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)]:
            assert_approx_quantile(estimate, values, quantile, 0.001)
    assert not expected_groups


def test_approx_distinct_counts_of_raw_columns(spark, folder):
    exact = run_reference_sql(folder, "profile_text")
    joined = (
        profiling.approx_profile_distinct(spark, folder)
        .toPandas()
        .merge(exact, on=["column_name", "n_values"])
    )
    assert len(joined) == len(exact)
    for row in joined.itertuples():
        assert_approx_count(row.approx_distinct, row.n_distinct)


def test_approx_frequent_values_of_raw_columns(spark, folder):
    exact = run_reference_sql(folder, "profile_values").dropna()
    exact["total"] = exact.groupby("column_name").n_rows.transform("sum")
    joined = exact.merge(
        profiling.approx_frequent_values(spark, folder).toPandas(),
        "outer",
        validate="one_to_one",
    )
    reported = joined[joined.approx_count.notna()]
    omitted = joined[joined.approx_count.isna()]
    assert (omitted.n_rows < 0.01 * omitted.total).all()
    assert (reported.n_values == reported.total).all()
    assert (reported.n_rows >= 0.005 * reported.total).all()
    assert (
        (reported.approx_count - reported.n_rows).abs() <= 0.005 * reported.total
    ).all()


def test_approx_quantiles_per_region_and_unit(spark, folder):
    expected_groups = split_by_group(
        run_reference_sql(folder, "shown_samples").dropna(subset="measurement"),
        "region",
        "unit",
    )
    for row in analysis.approx_region_quantiles(spark, folder).collect():
        values = expected_groups.pop((row.region, row.unit)).measurement
        assert row.n_measured == len(values)
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_approx_quantile(estimate, values, quantile, 0.002)
    assert not expected_groups


def test_approx_location_counts_per_region_and_year(spark, folder):
    geolocated = run_reference_sql(folder, "shown_samples").dropna(
        subset=["latitude", "longitude"]
    )
    expected_groups = (
        split_by_group(geolocated)
        | split_by_group(geolocated, "region")
        | split_by_group(geolocated, "region", "year")
    )
    for row in analysis.approx_location_coverage(spark, folder).collect():
        group = expected_groups.pop((row.region, row.year)[: row.level_no])
        assert row.n_samples == len(group)
        assert_approx_count(
            row.approx_locations, len(set(zip(group.latitude, group.longitude)))
        )
    assert not expected_groups
