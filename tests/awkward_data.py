"""Small edge-case input tables with ties, duplicates, hot keys and malformed values.

All data is synthetic, including the deliberately corrupted records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from wrackline.fields import NUMERIC_FIELDS, SAMPLE_FIELDS
from wrackline.intake.deliveries import SAMPLES, SPECIES, DeliverySpec
from wrackline.sources.tables import SCHEMAS
from wrackline.warehouse.model import DIMENSIONS

NAN, INF = math.nan, math.inf

STORED_SCHEMAS = {
    **SCHEMAS,
    "plastic_samples": (
        "sample_id bigint, "
        + "".join(
            f"{name} {'double' if name in NUMERIC_FIELDS else 'string'}, "
            for name in SAMPLE_FIELDS
        )
        + "subregion string, country string, state_name string, beach_location string, ocean_bottom_depth string, "
        "sediment_sample_depth double, mesh_size double, transect_no int, beach_point string, volunteers_number int, "
        "collecting_time double, nurdle_amount double, short_reference string, long_reference string, doi string, "
        "keywords string, accession_no string, accession_link string, symbology string, global_id string, "
        "x double, y double"
    ),
    "species_richness": "c_square_code string, " + SCHEMAS["species_richness"],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_CHOICES = {
    "ocean": [
        *(f"Ocean {letter}" for letter in "ABCDEFGH"),
        " Ocean A",
        "OCEAN B",
        "Océan C　",
        " None",
        "",
        None,
    ],
    "region": [
        *(f"Sea {i}" for i in range(22)),
        *(
            "Rio de la Plata",
            "Rio de La Plata ",
            "RIO DE LA PLATA",
            "Río de la Plata",
            "\tBarentsz Sea\xa0",
        ),
        *(
            "Sea\xa01",
            'The "Deep", north',
            "two\nlines",
            "海",
            "🌊 Bay",
            "～ Bay",
            "nan",
            "NaN ",
            " ",
            None,
            None,
            None,
        ),
    ],
    "marine_setting": [
        *(f"Setting {i}" for i in range(11)),
        "setting 1 ",
        "  ",
        "None",
        None,
    ],
    "sampling_method": [
        *(
            "manta net",
            " MANTA NET\xa0",
            "Hand picking",
            "PVC cylinder",
            "neuston net",
            "stainless-steel sampler",
        ),
        *("Stainless steel sampler", "o'neil 3d net", "épuisette tow", "Epuisette tow"),
        *("others", "a_b  c", "year", " ", None),
    ],
    "unit": [
        *["pieces/m3"] * 3,
        "PIECES/M3",
        "pieces/m3 ",
        "pieces/10min",
        "pieces/10 mins",
        "",
        None,
    ],
    "concentration_class_range": [
        *("0", ">10", ">=10", ">3", "1-10", "\t1-10\xa0"),
        *("10-1", "0.5-2.25", "1.-2", "low", None),
    ],
    "concentration_class_text": [
        "very low",
        "LOW",
        "Medium",
        "high",
        "very HIGH",
        "High ",
        "Not rated",
        "",
        None,
    ],
    "organization": [
        *(f"Lab {i}" for i in range(14)),
        "LÁB 1",
        ' A, "B" ',
        "back\\slash",
        "",
        None,
    ],
    "full_date": [
        *(
            f"{month}-{month + 9}-{year}"
            for year in (2009, 2010, 2011, 2015, 2019, 2020, 2022)
            for month in (1, 3, 11)
        ),
        *(
            "01-01-2010",
            "01-01-2020",
            " 2015-1-1\xa0",
            "03/04/2001",
            "13/04/2001",
            "7/13/1989 12:00:00 am",
        ),
        *(
            "7/13/1989 0:00:00 AM",
            "2021-08-31 23:59:59",
            "2021-08-31 24:00:00",
            "09-21-1677",
            "09-22-1677",
        ),
        *("05/04/2262", "01/10/1677", "02-30-2020", "2-29-2020", "6/5/98", "Mar 2001"),
        *("٠٣-٠٤-٢٠٠١", "1-1-0000", "", None),
    ],
    "measurement": [
        0.0,
        -0.0,
        0.25,
        1.0,
        1.0,
        2.25,
        3.0,
        10.0,
        10.5,
        200.0,
        1234567.75,
        -1.0,
        -2.5,
        NAN,
        INF,
        None,
    ],
    "water_sample_depth": [
        -1.0,
        0.0,
        4.75,
        5.0,
        20.0,
        50.0,
        199.75,
        200.0,
        NAN,
        -INF,
        None,
        None,
    ],
}

_OPTIONAL_CHOICES = {
    "country": ["Aland", " ALAND", "Åland", "Borea", "\xa0", "None", None],
    "ocean_bottom_depth": [
        " 2,5 ",
        "\t300\xa0",
        "-4",
        "5.",
        ".5e2",
        "1e999",
        "1d",
        "~40",
        "1,234.5",
        "NaN",
        "",
        None,
    ],
    "mesh_size": [0.3, 0.5, 1e-300, -1e100, NAN, INF, None],
    "transect_no": [1, 2, -7, None],
    "keywords": ["a\nb", "a" * 30_000, "", None],
}

HOT_POSITION = (10.25, 20.25)

_EDGE_CASE_POSITIONS = [
    *(
        (None, None),
        (None, 5.0),
        (5.0, None),
        (NAN, 5.0),
        (INF, -INF),
        (0.0, -0.0),
        (-0.0, 0.0),
        (90.5, 0.0),
    ),
    *(
        (90.0, 0.0),
        (90.0, 120.0),
        (89.999, -60.0),
        (-90.0, 7.0),
        (1.0, 180.0),
        (1.0, -180.0),
        (1.0, 179.999),
    ),
    *(
        (1.25, -179.75),
        (3.0, 200.25),
        (3.0, -159.75),
        (3.0, -190.0),
        (3.0, 600.0),
        (3.0, 540.0),
    ),
    *((1e19, -1e19), (5e-324, -5e-324), (89.99999999, 180.00000001)),
]


def to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    for name, schema in STORED_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
            row_group_size=150,
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    samples = [
        _random_sample(rng) | _random_fields(rng, _OPTIONAL_CHOICES) for _ in range(400)
    ]
    samples += rng.sample(samples, 20) + [samples[0]] * 25
    ids = [
        2**63 - 1,
        -(2**63),
        *rng.sample([*range(-5, 600), 2**40, 2**62], len(samples) - 2),
    ]
    return {
        "plastic_samples": [
            sample | {"sample_id": sample_id} for sample, sample_id in zip(samples, ids)
        ],
        "species_richness": [_random_species_estimate(rng) for _ in range(150)],
        "sample_csv": _generate_archive(
            rng, SAMPLES, [_random_sample(rng) for _ in range(200)]
        ),
        "species_csv": _generate_archive(
            rng, SPECIES, [_random_species_estimate(rng) for _ in range(100)]
        ),
        "sample_feed": _generate_feed(rng, ids[:60] + list(range(1000, 1080))),
        **_generate_staging_tables(rng),
    }


def _random_fields(rng: Random, choices: Mapping[str, list]) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _random_position(rng: Random, hot_key_fraction: float) -> dict:
    draw = rng.random()
    if draw < hot_key_fraction:
        position = HOT_POSITION
    elif draw < 0.45:
        position = rng.choice(_EDGE_CASE_POSITIONS)
    elif draw < 0.65:
        position = (40 + rng.randrange(12) * 0.003, 8 + rng.randrange(4) * 0.0045)
    else:
        position = (10 + rng.randrange(3) * 0.375, 15 + rng.randrange(30) * 0.375)
    return dict(zip(("latitude", "longitude"), position))


def _random_sample(rng: Random) -> dict:
    return _random_position(rng, 0.25) | _random_fields(rng, _CHOICES)


def _random_species_estimate(rng: Random) -> dict:
    return _random_position(rng, 0.1) | {
        "species_count": rng.choice([0, 7, 7, 100, 2500, -3, 2**31 - 1, None])
    }


def _generate_archive(rng: Random, spec: DeliverySpec, rows: list[dict]) -> list[dict]:
    edge_values = ["NA", "#N/A", " NA", "null", "3,5", "<0.01", " 1.2E3 ", "\t4"]
    edge_values += ["412.0", "17.5", "+.5", "1e999", "3000000000"]
    field_by_column = {column: field for field, column in spec.required.items()}

    def format_csv_field(value: object) -> str:
        text = (
            rng.choice(edge_values)
            if rng.random() < 0.08
            else "" if value is None else str(value)
        )
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = ",".join(spec.header)
    records = [
        ",".join(
            format_csv_field(row.get(field_by_column.get(column), 7))
            for column in spec.header
        )
        for row in rows
    ]
    records += [
        "",
        " ",
        '""',
        ",",
        "1,2",
        header,
        records[0],
        records[0] + ",",
        records[1] + ",x,y",
        '1,2,"a\r\nb"',
    ]
    records += [
        '1,2,"never closed',
        '1,2,in"side',
        '1,2,"closed"late',
        '1,2, "padded"',
        "1,2,bare\nbreak",
        "#1,2,3",
    ]
    records += [",".join(f'"{column}"' for column in spec.header)]
    records += [
        header + ",",
        header[:-3],
        ",".join(reversed(spec.header)),
        "," * 30_000,
        '"\\",1,2',
    ]
    rng.shuffle(records)
    file_records = [
        (f"part_{part}.csv", record)
        for part in range(3)
        for record in (header, *records[part::3])
    ]
    return [
        {"record_no": i, "file_name": name, "record_text": text}
        for i, (name, text) in enumerate(file_records)
    ]


def _generate_feed(rng: Random, sample_ids: list[int]) -> list[dict]:
    messages = []
    for message_id in rng.sample(range(10_000), 300):
        change_kind = rng.choice(
            ["new", "new", "new", "correct", "correct", "withdraw", "Withdraw", ""]
        )
        time_offset = timedelta(hours=6 * rng.randrange(20), seconds=-rng.randrange(2))
        sent_at = datetime(2025, 1, 1, tzinfo=UTC) + time_offset
        delay = timedelta(
            seconds=rng.choice([-0.5, 0, 3.7, 86_400, 86_400.000001, 20 * 86_400])
        )
        header = {
            "message_id": message_id,
            "sample_id": (
                sample_ids[0] if rng.random() < 0.3 else rng.choice(sample_ids)
            ),
            "change_kind": change_kind,
            "sent_at": sent_at,
            "received_at": sent_at + delay,
        }
        messages.append(
            header | ({} if change_kind == "withdraw" else _random_sample(rng))
        )
    return messages + rng.choices(messages, k=30)


def _generate_staging_tables(rng: Random) -> dict[str, list[dict]]:
    def maybe_corrupt(value: object, *bad_values: object) -> object:
        return rng.choice(bad_values) if rng.random() < 0.02 else value

    labels = [
        {
            "member_id": member_id,
            "dim_name": dimension.table,
            "label_text": f"member {member_id}",
        }
        for dimension in DIMENSIONS[1:]
        for member_id in (1, 2, 3)
    ]
    labels += [
        {"member_id": 1, "dim_name": "dim_ocean", "label_text": None},
        {"member_id": None, "dim_name": "dim_region", "label_text": "🌊" * 256},
        {"member_id": 4, "dim_name": "dim_region", "label_text": "🌊" * 255},
        {
            "member_id": 4,
            "dim_name": "dim_unit",
            "label_text": "",
            "class_range": "9" * 65,
        },
        {"member_id": 4, "dim_name": "dim_date", "label_text": "x" * 300},
        {"member_id": 9, "dim_name": "dim_location", "label_text": None},
        {"member_id": 9, "dim_name": "DIM_OCEAN", "label_text": None},
    ]

    def generate_fact_rows(
        primary_key: str, foreign_keys: list[str], n_rows: int
    ) -> list[dict]:
        rows = [
            {primary_key: maybe_corrupt(i, None, 3)}
            | {"batch_id": rng.choice([0, rng.randrange(1, 70), rng.randrange(1, 70)])}
            | {
                column: maybe_corrupt(rng.choice([1, 1, 2, 3, None]), 4, 9)
                for column in foreign_keys
            }
            for i in range(n_rows)
        ]
        return [
            *rows,
            rows[10],
            {primary_key: None, "batch_id": 99, "location_id": 9},
            {primary_key: None, "batch_id": 99},
        ]

    return {
        "staged_labels": labels,
        "staged_locations": [
            {"location_id": location_id} for location_id in (1, 1, 1, 2, 3, None, None)
        ],
        "staged_sample_facts": generate_fact_rows(
            "unique_id", [dimension.key for dimension in DIMENSIONS], 200
        ),
        "staged_species_facts": generate_fact_rows("species_id", ["location_id"], 100),
    }
