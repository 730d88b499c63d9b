"""Tests for loading, querying, reporting on and exporting a warehouse, including failure cases."""

from __future__ import annotations

import re
from datetime import date
from random import Random

import pytest

from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted,
    create_session,
)
from wrackline.definitions import has_sql_definition, load_sql_definition
from wrackline.functions.dates import DateWindow
from wrackline.operators import ranking
from wrackline.plans.reporting import (
    CHART_TABLES,
    GROUPINGS,
    REPORTS,
    read_reports,
    write_reports,
)
from wrackline.reports import kpis, observations
from wrackline.reports.observations import StarObservations, PreaggregatedObservations
from wrackline.sources.scratch import materialize
from wrackline.sources.store import Transaction, Snapshot
from wrackline.sources.tables import raw_tables
from wrackline.warehouse import queries, staged
from wrackline.warehouse.model import COLUMNS, SAMPLE_FACT
from wrackline.warehouse.storage import Warehouse, count_rows

START, END = date(2010, 1, 1), date(2020, 1, 1)


@pytest.fixture(scope="module")
def warehouse(spark, awkward_folder, tmp_path_factory) -> Warehouse:
    loaded_warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    loaded_warehouse.rebuild(*raw_tables(spark, awkward_folder))
    return loaded_warehouse


@pytest.fixture(scope="module")
def reports(spark, warehouse, tmp_path_factory) -> dict:
    output_dir = str(tmp_path_factory.mktemp("reports"))
    write_reports(warehouse.tables(), output_dir, DateWindow(START, END))
    return read_reports(spark, output_dir, REPORTS | CHART_TABLES)


def test_reset_truncates_tables_and_preserves_schemas(spark, warehouse, tmp_path):
    copy = Warehouse(spark, tmp_path)
    copy.load(warehouse.tables())
    copy.reset()
    assert collect_sorted(count_rows(copy.tables())) == [
        (table, 0) for table in sorted(COLUMNS)
    ]
    assert [df.dtypes for df in copy.tables().values()] == [
        df.dtypes for df in warehouse.tables().values()
    ]


def test_sql_accepts_null_parameters(warehouse):
    statement = "SELECT min(full_date) FROM dim_date WHERE :start IS NULL OR full_date >= :start"
    assert warehouse.sql(statement, {"start": None}).first()[0] == date(1677, 9, 22)
    assert warehouse.sql(statement, {"start": START}).first()[0] == START


@pytest.mark.parametrize(
    "name", [name for name in REPORTS | CHART_TABLES if has_sql_definition(name)]
)
def test_written_reports_match_sql_definitions(reports, awkward_folder, name):
    assert_matches_sql(
        reports[name], awkward_folder, load_sql_definition(name, START, END)
    )


@pytest.mark.parametrize(
    ("name", "n_index_columns"), [("method_year_matrix", 1), ("depth_method_matrix", 2)]
)
def test_wide_matrix_values_match_long_format(reports, name, n_index_columns):
    wide_cells = [
        cell
        for row in collect_sorted(reports[f"{name}_wide"])
        for cell in row[n_index_columns:]
    ]
    assert wide_cells == [row[-1] for row in collect_sorted(reports[name])]


def test_date_filter_is_pushed_down_and_prunes_fact_partitions(
    warehouse, awkward_folder
):
    yearly_df = kpis.samples_per_year(
        StarObservations(warehouse.tables(with_year=True)), DateWindow(START, END)
    )
    assert_matches_sql(
        yearly_df, awkward_folder, load_sql_definition("samples_per_year", START, END)
    )
    plan = get_physical_plan(yearly_df)
    assert "GreaterThanOrEqual(date_id,20100101)" in plan
    assert re.search(r"PartitionFilters: .* >= 2010.* <= 2019", plan)
    assert "Join" not in plan


def test_aggregate_reports_share_one_fact_table_scan(warehouse, monkeypatch):
    captured_dfs = []
    for module in (observations, ranking):
        monkeypatch.setattr(
            module, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
        )
    data = PreaggregatedObservations(
        warehouse.tables(), GROUPINGS, DateWindow(START, END)
    )
    names = [
        name
        for name in REPORTS
        if hasattr(kpis, name) and name not in ("region_hotspots", "methods_by_depth")
    ]
    reports = [
        kpis.methods_by_depth(data),
        *(getattr(kpis, name)(data, DateWindow(START, END)) for name in names),
    ]
    (preaggregated_df,) = [
        df
        for df in captured_dfs + reports
        if any(SAMPLE_FACT in path for path in df.inputFiles())
    ]
    assert (
        len(reports) == 13
        and get_physical_plan(preaggregated_df).count("FileScan") == 1
    )


def test_staged_foreign_key_checks_avoid_shuffle_joins_for_small_dimensions(
    spark, folder_with, tmp_path
):
    ids = Random(1).sample(range(10**12), 9_000)
    data_dir = folder_with(
        staged_locations=[{"location_id": key} for key in ids],
        staged_sample_facts=[
            dict.fromkeys(["batch_id", *COLUMNS[SAMPLE_FACT][:10]], key) for key in ids
        ],
    )
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"})
    faults_df = staged._find_faults(
        queries._build_staged_star(session, data_dir),
        Transaction(session, str(tmp_path)),
    )
    assert faults_df.count() == 8 * len(ids)
    assert not re.search("SortMergeJoin|ShuffledHashJoin", get_physical_plan(faults_df))


def test_staged_load_is_idempotent_and_retries_rejected_batches(
    spark, folder_with, tmp_path
):
    def load_batches(location_ids: list[int], *facts: tuple) -> list[tuple]:
        data_dir = folder_with(
            staged_locations=[
                {"location_id": location_id} for location_id in location_ids
            ],
            staged_sample_facts=[
                dict(zip(("batch_id", "unique_id", "location_id"), fact))
                for fact in facts
            ],
        )
        return collect_sorted(
            queries.staged_batch_load(spark, data_dir, str(tmp_path)).select(
                "batch_id", "n_loaded_rows"
            )
        )

    valid_batch = [(1, 10, 1)]
    orphan_key_batch = [(2, 20, 1), (2, 21, 2)]
    duplicate_key_batch = [(3, 10, 1)]
    assert load_batches([1], *valid_batch, *orphan_key_batch) == [(1, 1), (2, 0)]
    assert load_batches(
        [1, 2], *valid_batch, *orphan_key_batch, *duplicate_key_batch
    ) == [(1, 1), (2, 2), (3, 0)]

    snapshot = Snapshot(spark, str(tmp_path))
    assert collect_sorted(snapshot.read(staged.FAULTS).select("batch_id", "fault")) == [
        (3, "duplicate_key")
    ]
    assert collect_sorted(
        snapshot.read(staged.get_quarantine_table_name(SAMPLE_FACT)).select(
            "batch_id", "unique_id"
        )
    ) == [(3, 10)]
