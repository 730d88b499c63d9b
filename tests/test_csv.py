"""Test CSV reading and writing. All malformed records are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests.support import create_df, sort_rows, collect_sorted
from wrackline.intake.deliveries import SAMPLES, SPECIES, extract_files
from wrackline.intake.inference import read_inferred
from wrackline.sources.csv_input import CsvFolder
from wrackline.sources.csv_output import CsvTables, publishing
from wrackline.sources.store import Snapshot
from wrackline.streaming.csv_ingest import CLEAN_SAMPLES, ingest_csv
from wrackline.streaming.sink import catch_up


def write_csv_files(directory: Path, **files: str) -> str:
    for name, content in files.items():
        (directory / f"{name}.csv").write_text(content, encoding="utf-8", newline="")
    return str(directory)


def extract_accepted_species(
    spark, input_dir: str, multi_line: bool = True
) -> list[tuple]:
    return collect_sorted(
        extract_files(spark, input_dir, SPECIES, multi_line).accepted.drop("record_id")
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_selects_columns_by_name_and_ignores_extra_columns(spark, tmp_path, multi_line):
    header = '﻿Species Count,"Note, free",Longitude,Latitude\r\n'
    input_dir = write_csv_files(
        tmp_path,
        a=header + '7,"x ""y""",2,1\r\n\r\nNA,,4\r\n',
        b=header + "8,,6,5",
        empty="",
    )
    assert extract_accepted_species(spark, input_dir, multi_line) == [
        (None, 4.0, None),
        (1.0, 2.0, 7),
        (5.0, 6.0, 8),
    ]


def test_quarantines_malformed_records_with_error_reason(spark, tmp_path):
    records = [
        '"two\nlines",1,2,3',
        "a,1,2,3,4",
        "a,1,2,3,4,5",
        "a,1,2,3,",
        'a"b,1,2,3',
    ]
    input_dir = write_csv_files(
        tmp_path, a="\n".join([",".join(SPECIES.header), *records])
    )
    accepted_df, malformed_df = extract_files(spark, input_dir, SPECIES)
    assert accepted_df.count() == 1
    assert {row.record_text: row.fault for row in malformed_df.collect()} == {
        **dict.fromkeys(records[1:4], "too_many_fields"),
        records[4]: "broken_quoting",
    }
    assert all(row.file_name.endswith("a.csv") for row in malformed_df.collect())


@pytest.mark.parametrize(
    "region",
    ["plain" * 300, '"one line, ""quoted"""'],
    ids=["no later quote", "later quotes"],
)
def test_quarantines_only_the_line_with_unclosed_quote(
    spark, tmp_path, tmp_path_factory, region
):
    valid_records = [f"{i},0,Arctic,{region}" for i in range(1_001)]
    malformed_record = '0,0,"never closed'
    input_dir = write_csv_files(
        tmp_path,
        a="\n".join(
            [
                ",".join(SAMPLES.header),
                valid_records[0],
                malformed_record,
                *valid_records[1:],
                "",
            ]
        ),
    )
    store_path = str(tmp_path_factory.mktemp("store"))
    catch_up(ingest_csv(spark, CsvFolder(input_dir, SAMPLES.header), store_path))
    streaming_results = [
        Snapshot(spark, store_path).read(name)
        for name in (CLEAN_SAMPLES, SAMPLES.quarantine_table)
    ]

    expected_region = next(csv.reader([region]))[0]
    for accepted_df, malformed_df in (
        extract_files(spark, input_dir, SAMPLES),
        streaming_results,
    ):
        assert collect_sorted(accepted_df.select("latitude", "region")) == [
            (i, expected_region) for i in range(1_001)
        ]
        assert collect_sorted(malformed_df.drop("file_name")) == [
            (malformed_record, "broken_quoting")
        ]


def test_first_multiline_record_after_unclosed_quote_is_also_quarantined(
    spark, tmp_path
):
    records = [
        ",".join(SPECIES.header),
        '"open,0,0,0',
        "plain,1,1,1",
        '"cut\napart",2,2,2',
        '"two\nlines",3,3,3',
    ]
    accepted_df, malformed_df = extract_files(
        spark, write_csv_files(tmp_path, a="\n".join(records)), SPECIES
    )
    assert collect_sorted(accepted_df.select("species_count")) == [(1,), (3,)]
    assert collect_sorted(malformed_df.select("record_text")) == [
        ('"cut',),
        ('"open,0,0,0',),
        ('apart",2,2,2',),
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks Species Count"):
        extract_files(
            spark, write_csv_files(tmp_path, a="Latitude,Longitude\n1,2\n"), SPECIES
        )


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    input_dir = write_csv_files(
        tmp_path,
        a="Latitude,Longitude,Species Count\n",
        b="Longitude,Latitude,Species Count\n",
    )
    with pytest.raises(Exception, match="ordered differently"):
        extract_files(spark, input_dir, SPECIES)


def test_infers_schema_from_all_records(spark, tmp_path):
    content = (
        "whole,No. 2,text,huge,none\n"
        + "1,1,1,1,\n" * 500
        + " 2 ,2.5,x,9223372036854775808,N/A\n"
    )
    df = read_inferred(spark, write_csv_files(tmp_path, a=content))
    expected_types = {
        "whole": "bigint",
        "No. 2": "double",
        "text": "string",
        "huge": "double",
        "none": "double",
    }
    assert dict(df.dtypes) == expected_types
    assert collect_sorted(df)[-1] == (2, 2.5, "x", 2.0**63, None)


def test_tables_round_trip_and_are_written_in_sort_order(spread_out, tmp_path):
    texts = [
        None,
        "",
        " padded\t",
        'a, "b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "Río 🌊",
        "#1",
        "null",
        '""',
    ]
    rows = [
        (i, text, None if text is None else 5e-4 * i)
        for i, text in enumerate(texts * 3)
    ]
    tables = CsvTables(spread_out, str(tmp_path))
    tables.write(
        "report",
        create_df(spread_out, "place int, text string, x double", rows[::-1]),
        ["place"],
    )
    assert collect_sorted(tables.read("report")) == sort_rows(rows)

    files = sorted(tmp_path.glob("report/*.csv"))
    first_sort_keys = [
        int(file.read_text().splitlines()[1].split(",")[0]) for file in files
    ]
    assert len(files) > 1 and first_sort_keys == sorted(first_sort_keys)
    assert files[0].read_text().startswith("place,text,x\n0,,\n")


def test_published_table_has_stable_path_with_output_of_last_successful_run(
    spark, tmp_path
):
    tables = CsvTables(spark, str(tmp_path / "some reports"))
    for n_rows in (5, 2):
        with publishing(tables) as staging:
            staging.write("report", spark.range(n_rows))
    with pytest.raises(ConnectionError), publishing(tables) as staging:
        staging.write("report", spark.range(9))
        raise ConnectionError("power cut")
    assert tables.names == ["report"] and collect_sorted(tables.read("report")) == [
        (0,),
        (1,),
    ]
