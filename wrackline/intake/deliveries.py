"""Define the sample and species CSV deliveries and parse them into typed rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.fields import NUMERIC_FIELDS
from wrackline.functions.numbers import parse_count, parse_number
from wrackline.sources.csv_input import CsvFolder, read_header
from wrackline.sources.scratch import materialize


@dataclass(frozen=True)
class DeliverySpec:
    """A delivery format: its default header and a mapping from required fields to their header names."""

    name: str
    header: tuple[str, ...]
    required: Mapping[str, str]

    @property
    def quarantine_table(self) -> str:
        """Name of the table that holds this delivery's malformed records."""
        return f"malformed_{self.name}"


SAMPLES = DeliverySpec(
    name="samples",
    header=(
        "Latitude (degree)",
        "Longitude(degree)",
        "Ocean",
        "Region",
        "Country",
        "Marine Setting",
        "Water Sample Depth (m)",
        "Sampling Method",
        "Mesh size (mm)",
        "Volunteers Number",
        "Standardized Nurdle  Amount",
        "Microplastics measurement",
        "Unit",
        "Concentration class range",
        "Concentration class text",
        "ORGANIZATION",
        "KEYWORDS",
        "NCEI Accession No. Link",
        "Date (MM-DD-YYYY)",
        "GlobalID",
    ),
    required={
        "latitude": "Latitude (degree)",
        "longitude": "Longitude(degree)",
        "ocean": "Ocean",
        "region": "Region",
        "marine_setting": "Marine Setting",
        "sampling_method": "Sampling Method",
        "unit": "Unit",
        "concentration_class_range": "Concentration class range",
        "concentration_class_text": "Concentration class text",
        "organization": "ORGANIZATION",
        "full_date": "Date (MM-DD-YYYY)",
        "measurement": "Microplastics measurement",
        "water_sample_depth": "Water Sample Depth (m)",
    },
)

SPECIES = DeliverySpec(
    name="species",
    header=("C-Square Code", "Latitude", "Longitude", "Species Count"),
    required={
        "latitude": "Latitude",
        "longitude": "Longitude",
        "species_count": "Species Count",
    },
)

QUARANTINE_COLUMNS = ("file_name", "record_text", "fault")

_PARSERS = {**dict.fromkeys(NUMERIC_FIELDS, parse_number), "species_count": parse_count}


class ExtractResult(NamedTuple):
    """A delivery's typed rows, and its malformed records in the quarantine schema."""

    accepted: DataFrame
    malformed: DataFrame


def extract_files(
    spark: SparkSession, path: str, delivery: DeliverySpec, multi_line: bool = True
) -> ExtractResult:
    """:func:`extract` the CSV files under ``path``, detecting the header from the files."""
    return extract(
        spark,
        CsvFolder(path, read_header(spark, path) or delivery.header, multi_line),
        delivery,
    )


def extract(
    spark: SparkSession, folder: CsvFolder, delivery: DeliverySpec
) -> ExtractResult:
    """Read the required fields from a folder of CSV files, matching them by header name.

    Text is preserved exactly as received. Unparseable numbers become null and their rows are kept. Each
    row gets a ``record_id``, which is unique but not consecutive.
    """
    records = read_typed_records(spark, folder, delivery).withColumn(
        "record_id", F.monotonically_increasing_id()
    )
    records = materialize(records)
    return ExtractResult(
        accepted=records.filter("fault IS NULL").drop(*QUARANTINE_COLUMNS),
        malformed=records.filter("fault IS NOT NULL").select(*QUARANTINE_COLUMNS),
    )


def read_typed_records(
    spark: SparkSession, folder: CsvFolder, delivery: DeliverySpec, stream: bool = False
) -> DataFrame:
    """Read all records, renaming and parsing the required fields. Malformed records have a non-null ``fault``."""
    records = folder.read(spark, list(delivery.required.values()), stream)
    records = records.toDF(*delivery.required, *QUARANTINE_COLUMNS)
    return records.withColumns(
        {field: _parse_field(field) for field in delivery.required if field in _PARSERS}
    )


@cache
def _parse_field(field: str) -> Column:
    return _PARSERS[field](F.col(field))
