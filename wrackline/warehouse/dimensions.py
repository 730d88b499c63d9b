"""Build the label dimensions and the date dimension from raw samples.

The label dimensions are stacked and built together, so all seven require only a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_labels, clean_samples
from wrackline.functions.dates import date_key
from wrackline.functions.literals import typed_literal
from wrackline.operators.frames import drop_computed_nulls
from wrackline.operators.joins import null_safe_join
from wrackline.operators.ranking import number_rows
from wrackline.sources.scratch import materialize, materialize_partitions
from wrackline.warehouse.model import (
    COLUMNS,
    CONCENTRATION,
    DATE,
    LABEL_DIMENSIONS,
    Dimension,
    Star,
)

_MEMBER_ORDER = ("dim_name", "class_range", "label_text")


def build_label_members(samples: DataFrame) -> DataFrame:
    """Return the stacked members of the seven label dimensions, using one scan of the raw samples.

    The columns are ``dim_name``, ``member_id``, ``label_text`` and ``class_range``.
    """
    return _assign_member_ids(_spellings(samples, LABEL_DIMENSIONS))


def build_label_tables(
    samples: DataFrame, dimensions: Sequence[Dimension]
) -> tuple[Star, Star]:
    """Build the dimension tables and matching lookup tables with one row per raw spelling of a member.

    Joining samples to the lookup tables means each label is cleaned once rather than once per sample.
    """
    spellings = materialize(_spellings(samples, dimensions))
    members = _assign_member_ids(spellings)
    spellings_with_ids = null_safe_join(spellings, members, _MEMBER_ORDER, "inner")
    tables = [dimension.table for dimension in dimensions]
    # Materialize each lookup table separately so the broadcast decision is based on its own size.
    raw_lookups = materialize_partitions(
        spellings_with_ids.select("dim_name", "member_id", "raw.*"), "dim_name", tables
    )
    clean_members = {
        table: members.filter(F.col("dim_name") == table) for table in tables
    }
    return _split_by_dimension(clean_members, dimensions), _split_by_dimension(
        raw_lookups, dimensions
    )


def build_date_dimension(samples: DataFrame) -> DataFrame:
    """Build the date dimension with one row per sample date. Each distinct date string is parsed only once."""
    dates = clean_samples(samples.select("full_date").distinct(), fields=("full_date",))
    return with_calendar(drop_computed_nulls(dates, "full_date").distinct()).select(
        *COLUMNS[DATE.table]
    )


def with_calendar(dates: DataFrame) -> DataFrame:
    """Add the date dimension's key and derived columns for ``full_date``."""
    date_parts = {part: F.expr(f"{part}(full_date)") for part in DATE.derived}
    return dates.withColumns({DATE.key: date_key(F.col("full_date")), **date_parts})


def stack_distinct_values(
    samples: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return each dimension's distinct field values in one scan. In each row, other dimensions' fields are null."""
    grouping_sets = [dimension.fields for dimension in dimensions]
    return (
        samples.groupingSets(grouping_sets, *chain(*grouping_sets))
        .count()
        .drop("count")
    )


def with_dim_name(stacked_df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Keep the :func:`stack_distinct_values` rows that have a complete natural key, and prepend ``dim_name``."""
    when_clauses = [
        f"WHEN {' AND '.join(f'{field} IS NOT NULL' for field in dimension.fields)} THEN '{dimension.table}'"
        for dimension in dimensions
    ]
    return drop_computed_nulls(
        stacked_df.selectExpr(f"CASE {' '.join(when_clauses)} END AS dim_name", "*"),
        "dim_name",
    )


def _spellings(samples: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return each distinct ``raw`` spelling of a member with its cleaned label and class range."""
    label_columns = ", ".join(dimension.fields[-1] for dimension in dimensions)
    class_range = (
        CONCENTRATION.fields[0] if CONCENTRATION in dimensions else "string(NULL)"
    )
    label_exprs = [
        f"coalesce({label_columns}) AS label_text",
        f"{class_range} AS class_range",
    ]
    cleaned = clean_labels(
        stack_distinct_values(samples, dimensions).selectExpr(
            "*", f"struct({', '.join(label_exprs)}) AS raw"
        )
    )
    return with_dim_name(cleaned, dimensions).selectExpr(
        "dim_name", *label_exprs, "raw"
    )


def _assign_member_ids(spellings: DataFrame) -> DataFrame:
    """Deduplicate members and assign a sequential ``member_id`` starting at 1 within each dimension."""
    numbered = number_rows(
        spellings.select(*_MEMBER_ORDER).distinct(), _MEMBER_ORDER, "place"
    )
    min_row_numbers = typed_literal(
        dict(numbered.groupBy("dim_name").min("place").collect()), "map<string,bigint>"
    )
    member_id = F.col("place") - min_row_numbers[F.col("dim_name")] + 1
    return numbered.select(
        "dim_name", member_id.alias("member_id"), "label_text", "class_range"
    )


def _split_by_dimension(members: Star, dimensions: Sequence[Dimension]) -> Star:
    """Return one table per dimension, renaming the stacked columns to that dimension's key and fields."""
    tables = {}
    for dimension in dimensions:
        source_columns = [
            "member_id",
            *["class_range", "label_text"][-len(dimension.fields) :],
        ]
        tables[dimension.table] = (
            members[dimension.table]
            .selectExpr(*source_columns)
            .toDF(dimension.key, *dimension.fields)
        )
    return tables
