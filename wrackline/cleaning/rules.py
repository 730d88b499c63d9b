"""Cleaning rules for raw samples.

All rules are row-level transformations, so cleaning needs no shuffle and also works on streams.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrackline.fields import LABEL_FIELDS, SAMPLE_FIELDS
from wrackline.functions.dates import parse_date
from wrackline.functions.geo import is_valid_position, wrap_longitude
from wrackline.functions.literals import typed_literal
from wrackline.functions.numbers import bucketize, finite_or_null
from wrackline.functions.text import null_if_in, replace_values, strip, title_case

TRIMMED_COLUMNS = (
    "ocean",
    "region",
    "marine_setting",
    "sampling_method",
    "organization",
    "country",
)

TITLE_CASE_COLUMNS = ("sampling_method", "concentration_class_text")

# Placeholder strings that represent a missing location.
NULL_PLACEHOLDERS = {
    "ocean": ("", "nan", "NaN", "None"),
    "region": ("", "nan", "NaN", "None"),
    "country": ("",),
}

# Known spelling variants mapped to their canonical values, applied after the rules above.
SPELLING_CORRECTIONS = {
    "region": {
        "Rio de la Plata": "Río de la Plata",
        "Rio de La Plata": "Río de la Plata",
        "Eastern China Sea": "East China Sea",
        "Barentsz Sea": "Barents Sea",
        "The Coastal Waters of Southeast Alaska and British Columbia": (
            "Coastal Waters of Southeast Alaska and British Columbia"
        ),
    },
    "sampling_method": {
        "Manta Net": "Manta net",
        "Neuston Net": "Neuston net",
        "Stainless-Steel Sampler": "Stainless steel sampler",
        "Stainless Steel Spatula": "Stainless steel spatula",
    },
    "unit": {
        "pieces kg-1 d.w.": "pieces/kg dry weight",
        "pieces/10 mins": "pieces/10 min",
        "pieces/10min": "pieces/10 min",
    },
    "concentration_class_range": {
        "0": "0-0.0005",
        ">10": ">=10",
        ">200": ">=200",
        ">40000": ">=40000",
    },
}

# Default depth in metres per sampling method, used to impute missing depths.
DEFAULT_DEPTHS = {"Hand Picking": 2.5, "Manta net": 0.2, "Pvc Cylinder": 0.1}

# Upper bounds (in metres) and labels of the depth bands.
DEPTH_EDGES = (5, 20, 50, 200)
DEPTH_BANDS = ("0–5m", "5–20m", "20–50m", "50–200m", "200m+")
UNKNOWN_DEPTH = "Unknown"


def _isolate_codegen(expr: Column) -> Column:
    """Repeat an expression, preserving its value, so subexpression elimination gives it its own generated method.

    Inlined into a single method, the rules exceed the JVM's JIT size limit and run three times slower.
    """
    return F.least(expr, expr)


@cache
def _label_cleaning_steps(label: str) -> tuple[Column, ...]:
    """Return a label's cleaning steps in order. Each reads the previous step's output from the same column."""
    text = F.col(label)
    steps = []
    if label in TRIMMED_COLUMNS:
        steps.append(strip(text))
    if label in NULL_PLACEHOLDERS:
        steps.append(null_if_in(text, NULL_PLACEHOLDERS[label]))
    if label in TITLE_CASE_COLUMNS:
        steps.append(_isolate_codegen(title_case(text)))
    if label in SPELLING_CORRECTIONS:
        steps.append(replace_values(text, SPELLING_CORRECTIONS[label]))
    return tuple(steps)


def clean_labels(df: DataFrame) -> DataFrame:
    """Standardize the label columns present in the DataFrame.

    Labels have low cardinality, so jobs that group by them call this after aggregating.
    """
    steps_by_label = {
        label: _label_cleaning_steps(label)
        for label in (*LABEL_FIELDS, "country")
        if label in df.columns
    }
    # Use one projection per step: in a single nested expression, each step would repeat the previous ones.
    for i in range(max(map(len, steps_by_label.values()), default=0)):
        df = df.withColumns(
            {
                label: steps[i]
                for label, steps in steps_by_label.items()
                if i < len(steps)
            }
        )
    return df


@cache
def clean_value(field: str) -> Column:
    """Return the expression that cleans a raw date, coordinate, measurement or depth field."""
    if field == "full_date":
        return _isolate_codegen(parse_date(F.col(field)))
    if field == "water_sample_depth":
        # Raw methods differ from the lookup keys only in case and padding, so title-casing is unnecessary.
        depth_lookup = typed_literal(
            {name.lower(): depth for name, depth in DEFAULT_DEPTHS.items()},
            "map<string,double>",
        )
        default_depth = F.try_element_at(
            depth_lookup, F.lower(strip(F.col("sampling_method")))
        )
        return _isolate_codegen(F.coalesce(finite_or_null(F.col(field)), default_depth))
    return finite_or_null(F.col(field))


def clean_values(
    raw_df: DataFrame,
    keep: tuple[str, ...] = (),
    fields: tuple[str, ...] = SAMPLE_FIELDS,
) -> DataFrame:
    """Clean samples like :func:`clean_samples`, but leave the label columns unchanged."""
    return raw_df.select(
        *keep,
        *[
            field if field in LABEL_FIELDS else clean_value(field).alias(field)
            for field in fields
        ],
    )


def clean_samples(
    raw_df: DataFrame,
    keep: tuple[str, ...] = (),
    fields: tuple[str, ...] = SAMPLE_FIELDS,
) -> DataFrame:
    """Return one row per raw sample: the unchanged ``keep`` columns followed by the cleaned ``fields``.

    Standardizes labels, parses dates, replaces NaN and infinities with null, and imputes missing depths
    by sampling method. Does not filter rows or convert units. All other columns are dropped.
    """
    return clean_labels(clean_values(raw_df, keep, fields))


def clean_species(raw_df: DataFrame) -> DataFrame:
    """Return each species estimate's coordinates (null if not finite) and ``species_count``."""
    return raw_df.select(
        clean_value("latitude").alias("latitude"),
        clean_value("longitude").alias("longitude"),
        "species_count",
    )


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and normalize longitudes to [-180, 180]."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return df.filter(is_valid_position(latitude, longitude)).withColumn(
        "longitude", wrap_longitude(longitude)
    )


def depth_band(depth: Column) -> Column:
    """Return the band label for a depth. Negative depths fall into the shallowest band."""
    return F.coalesce(bucketize(depth, DEPTH_EDGES, DEPTH_BANDS), F.lit(UNKNOWN_DEPTH))
