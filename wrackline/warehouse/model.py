"""Star schema definition: nine dimensions, a sample fact table and a species estimate fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wrackline.fields import MEASURE_FIELDS, NUMERIC_FIELDS, POSITION_FIELDS

Star = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its surrogate key, and the cleaned sample fields that form its natural key."""

    table: str
    key: str
    fields: tuple[str, ...]
    derived: tuple[str, ...] = ()


LOCATION = Dimension("dim_location", "location_id", POSITION_FIELDS)
REGION = Dimension("dim_region", "region_id", ("region",))
OCEAN = Dimension("dim_ocean", "ocean_id", ("ocean",))
SETTING = Dimension("dim_marine_setting", "marine_setting_id", ("marine_setting",))
METHOD = Dimension("dim_sampling_method", "method_id", ("sampling_method",))
UNIT = Dimension("dim_unit", "unit_id", ("unit",))
CONCENTRATION = Dimension(
    "dim_concentration_class",
    "concentration_id",
    ("concentration_class_range", "concentration_class_text"),
)
DATE = Dimension("dim_date", "date_id", ("full_date",), ("year", "month", "day"))
ORGANIZATION = Dimension("dim_organization", "organization_id", ("organization",))

DIMENSIONS = (
    LOCATION,
    REGION,
    OCEAN,
    SETTING,
    METHOD,
    UNIT,
    CONCENTRATION,
    DATE,
    ORGANIZATION,
)
LABEL_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension not in (LOCATION, DATE)
)

# The dimensions whose members must have a label.
LABEL_REQUIRED = (OCEAN, REGION)

SAMPLE_FACT = "fact_microplastics"
SPECIES_FACT = "fact_species"

# Partition column of the stored sample fact, derived from the date key.
YEAR = "sample_year"

# The dimensions each fact references. Foreign key columns have the same name as the dimension's key.
FOREIGN_KEYS = {SAMPLE_FACT: DIMENSIONS, SPECIES_FACT: (LOCATION,)}

# The columns of every table, primary key first. Dimensions come before the facts that reference them.
COLUMNS = {
    **{
        dimension.table: (dimension.key, *dimension.fields, *dimension.derived)
        for dimension in DIMENSIONS
    },
    SAMPLE_FACT: (
        "unique_id",
        *(dimension.key for dimension in DIMENSIONS),
        *MEASURE_FIELDS,
    ),
    SPECIES_FACT: ("species_id", LOCATION.key, "species_count"),
}

PRIMARY_KEYS = {table: columns[0] for table, columns in COLUMNS.items()}

_COLUMN_TYPES = {
    **dict.fromkeys(PRIMARY_KEYS.values(), "bigint"),
    **dict.fromkeys(NUMERIC_FIELDS, "double"),
    **dict.fromkeys((*DATE.derived, "species_count"), "int"),
    "full_date": "date",
}


def column_type(column: str) -> str:
    """Return the Spark type of a warehouse column."""
    return _COLUMN_TYPES.get(column, "string")


def table_schema(table: str) -> str:
    """Return a warehouse table's schema as a DDL string."""
    return ", ".join(f"{column} {column_type(column)}" for column in COLUMNS[table])
