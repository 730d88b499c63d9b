"""End-to-end CLI tests, from CSV input to reports."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import collect_sorted
from wrackline.catalog import all_jobs
from wrackline.cli import main
from wrackline.intake.deliveries import SAMPLES
from wrackline.sources.store import Snapshot
from wrackline.warehouse.model import SAMPLE_FACT
from wrackline.warehouse.storage import Warehouse

# Synthetic test data; the last record is intentionally malformed.
SAMPLE_RECORDS = [
    ",".join(SAMPLES.required.values()),
    '1,2,Arctic,Barentsz Sea,Beach,manta net,pieces/m3,>10,very high,"Lab, North",07-13-1989,10,',
    "1,2,Arctic,Barents Sea,Beach,Hand picking,pieces/m3,>10,very high,Lab,7/3/1990,30,NA",
    "1,2,Arctic,Barents Sea,Beach,Hand picking,pieces/m3,>10,very high,Lab, North,7/3/1990,30,1",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("cli")
    (root / "samples.csv").write_text("\n".join(SAMPLE_RECORDS))
    (root / "species.csv").write_text(
        "Latitude,Longitude,Species Count\n1,2,40\n3,4,50\n"
    )
    main(["refresh", f"{root}/samples.csv", f"{root}/species.csv", str(root)])
    return root


def test_refresh_quarantines_malformed_records_and_writes_reports(spark, folder):
    assert (
        Snapshot(spark, f"{folder}/quarantine").read(SAMPLES.quarantine_table).count()
        == 1
    )
    (report_file,) = folder.glob("reports/region_ocean_totals/*.csv")
    assert (
        report_file.read_text()
        == "rank_no,region,ocean,sum_measurements,n_samples\n1,Barents Sea,Arctic,40.0,2\n"
    )


def test_refresh_with_missing_input_preserves_existing_warehouse(spark, folder):
    with pytest.raises(Exception, match="absent.csv"):
        main(["refresh", f"{folder}/absent.csv", f"{folder}/species.csv", str(folder)])
    assert Warehouse(spark, f"{folder}/warehouse").tables()[SAMPLE_FACT].count() == 2


def test_sql_command_binds_parameters(spark, folder, tmp_path):
    statement = "SELECT measurement FROM fact_microplastics JOIN dim_date USING (date_id) WHERE year = :year"
    main(
        [
            "sql",
            f"{folder}/warehouse",
            statement,
            "--parameters",
            '{"year": 1990}',
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == [(30.0,)]


@pytest.mark.parametrize(
    ("command", "path", "shown"),
    [
        ("status", "warehouse", "Manta net"),
        ("files", "warehouse", "/dim_date/"),
        ("profile", "species.csv", "42.5"),
    ],
)
def test_inspection_commands_print_expected_output(
    folder, capsys, command, path, shown
):
    main([command, f"{folder}/{path}"])
    assert shown in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []


def test_jobs_are_listed_and_run_by_name(spark, awkward_folder, capsys):
    main(["jobs"])
    assert [
        line.split("\t")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_jobs())
    main(["run", "depth_band_avg", awkward_folder])
    assert "50-200m" in capsys.readouterr().out
