"""Test the update jobs on three synthetic samples and seven change messages against hand-computed results."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from tests.awkward_data import write_tables
from tests.support import sort_rows, collect_sorted
from wrackline.catalog import all_jobs
from wrackline.cli import main
from wrackline.incremental.history import get_samples_as_of
from wrackline.sources.tables import raw_tables
from wrackline.warehouse.model import SPECIES_FACT
from wrackline.warehouse.storage import Warehouse

JOBS = all_jobs()


def sample(
    sample_id: int, latitude: float, region: str, year: int, measurement: float
) -> dict:
    location = {"latitude": latitude, "longitude": 0.0, "region": region}
    return {
        "sample_id": sample_id,
        "unit": "u",
        "full_date": f"1-1-{year}",
        "measurement": measurement,
    } | location


def noon_utc(day: int) -> datetime:
    return datetime(2025, 1, day, 12, tzinfo=UTC)


def message(
    message_id: int, change_kind: str, day: int, delay_hours: int, payload: dict
) -> dict:
    timestamps = {
        "sent_at": noon_utc(day),
        "received_at": noon_utc(day) + timedelta(hours=delay_hours),
    }
    return {"message_id": message_id, "change_kind": change_kind} | timestamps | payload


SAMPLES = [
    sample(10, 1, "North", 2000, 1.0),
    sample(20, 1, "North", 2000, 2.0),
    sample(30, 2, "SOUTH", 2001, 4.0),
]
SPECIES = [
    {"latitude": 1, "longitude": 0, "species_count": 50},
    {"latitude": 3, "longitude": 0, "species_count": 5},
]
FEED = [
    *[message(1, "new", 1, 1, sample(5, 0.5, "East", 2002, 8.0))] * 2,
    # Out of order: this correction is sent before the withdrawal but arrives after it.
    message(2, "correct", 1, 72, sample(30, 3.0, "Lost", 2001, 16.0)),
    message(3, "withdraw", 2, 0, {"sample_id": 30}),
    # These two have the same sent_at, so the higher message_id takes precedence.
    message(5, "correct", 2, 24, sample(20, 1.0, "South", 2002, 32.0)),
    message(4, "correct", 2, 30, sample(20, 1.0, "Lost", 2000, 3.0)),
    # This correction is a no-op after cleaning.
    message(6, "correct", 3, 0, sample(10, 1.0, " North", 2000, 1.0)),
]

# Job name -> (columns to select, expected rows).
EXPECTED = {
    "upsert_samples": (
        "sample_id region last_message_id",
        [(5, "East", 1), (10, "North", 6), (20, "South", 5)],
    ),
    "refresh_year_totals": (
        "*",
        [(2000, 2, 3.0, 1, 1.0), (2001, 1, 4.0, 0, None), (2002, 0, None, 2, 40.0)],
    ),
    "stream_region_totals": (
        "*",
        [("East", None, 1, 8.0), ("North", None, 1, 1.0), ("South", None, 1, 32.0)],
    ),
    "stream_star_append": (
        "message_id sample_id latitude region full_date",
        [(1, 5, 0.5, "East", date(2002, 1, 1))],
    ),
    "stream_critical_alerts": (
        "*",
        [(2, 30, "u", 16.0, 5.0, "low_high"), (5, 20, "u", 32.0, 50.0, "high_high")],
    ),
    "stream_daily_intake": (
        "*",
        [
            (date(2025, 1, 1), "new", 2, 1, 0, 3_600),
            (date(2025, 1, 1), "correct", 1, 1, 1, 72 * 3_600),
            (date(2025, 1, 2), "withdraw", 1, 1, 0, 0),
            (date(2025, 1, 2), "correct", 2, 2, 1, 30 * 3_600),
            (date(2025, 1, 3), "correct", 1, 1, 0, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "plastic_samples": SAMPLES,
        "species_richness": SPECIES,
        "sample_feed": FEED,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_update_job_returns_expected_rows(spark, folder, name):
    columns, expected_rows = EXPECTED[name]
    assert collect_sorted(
        JOBS[name](spark, folder).select(*columns.split())
    ) == sort_rows(expected_rows)


def test_sample_history_supports_point_in_time_queries(spark, folder):
    history_df = JOBS["sample_history"](spark, folder)
    day1_ts, day2_ts = (int(noon_utc(day).timestamp()) for day in (1, 2))
    validity_df = history_df.selectExpr(
        "sample_id", "version_no", "unix_seconds(valid_from)", "unix_seconds(valid_to)"
    )
    assert collect_sorted(validity_df) == [
        (5, 1, day1_ts, None),
        (10, 1, None, None),
        (20, 1, None, day2_ts),
        (20, 2, day2_ts, None),
        (30, 1, None, day1_ts),
        (30, 2, day1_ts, day2_ts),
    ]
    snapshot_df = get_samples_as_of(history_df, noon_utc(1)).select(
        "sample_id", "measurement"
    )
    assert collect_sorted(snapshot_df) == [(5, 8.0), (10, 1.0), (20, 2.0), (30, 16.0)]


def test_update_preserves_ids_republishes_reports_and_passes_reconciliation(
    spark, folder, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    output_dir = str(tmp_path / "reports")
    warehouse.rebuild(*raw_tables(spark, folder))

    def count_missing_and_extra_rows() -> dict:
        audit_rows = JOBS["warehouse_reconciliation"](
            spark, folder, warehouse.root
        ).collect()
        return {row.table_name: row[-2:] for row in audit_rows if any(row[-2:])}

    expected_diffs = {
        "dim_date": (1, 1),
        "dim_location": (1, 1),
        "dim_region": (2, 1),
        "fact_microplastics": (2, 2),
    }
    assert count_missing_and_extra_rows() == expected_diffs | {SPECIES_FACT: (1, 1)}

    main(["update", warehouse.root, folder, output_dir])
    rerun_df = JOBS["incremental_refresh_run"](
        spark, folder, warehouse.root, output_dir
    )
    assert [row[:4] for row in collect_sorted(rerun_df)] == [
        (5, 4, 4, 3),
        (10, 1, 1, 1),
        (20, 2, 1, 4),
    ]
    # Unreferenced dimension members are retained but do not affect the canonical spelling in reports.
    assert count_missing_and_extra_rows() == {
        "dim_date": (0, 1),
        "dim_location": (0, 1),
        "dim_region": (0, 1),
    }
    (csv_path,) = Path(output_dir, "region_avg_top10").glob("*.csv")
    assert csv_path.read_text().splitlines()[1:] == [
        "1,South,32.0,1",
        "2,East,8.0,1",
        "3,North,1.0,1",
    ]
