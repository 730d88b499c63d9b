"""Reconcile a stored star schema with its source data. Rows are compared by value, ignoring surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_samples, clean_species
from wrackline.fields import POSITION_FIELDS
from wrackline.operators.frames import sum_by_group, union_all
from wrackline.operators.joins import lookup_join
from wrackline.sources.scratch import materialize
from wrackline.warehouse.dimensions import with_calendar
from wrackline.warehouse.locations import join_by_position
from wrackline.warehouse.model import (
    COLUMNS,
    CONCENTRATION,
    DATE,
    DIMENSIONS,
    LOCATION,
    SAMPLE_FACT,
    SPECIES_FACT,
    Star,
)
from wrackline.warehouse.star import flatten

_COUNT_COLUMNS = ("n_stored", "n_expected", "n_missing", "n_surplus")


def reconcile(star: Star, samples: DataFrame, species: DataFrame) -> DataFrame:
    """Compare against the raw tables and count stored, expected, missing and surplus rows per ``table_name``.

    Duplicate rows contribute the difference between their stored and expected counts. ``star`` is not modified.
    """
    stored = _stored_contents(star)
    expected = _expected_contents(samples, species)

    def compare_table(table: str) -> DataFrame:
        dfs = [stored[table].withColumn("is_stored", F.lit(True)), expected[table]]
        count_exprs = F.count("is_stored").alias("n_stored"), F.count_if(
            F.isnull("is_stored")
        ).alias("n_expected")
        return (
            union_all(dfs)
            .groupBy(*stored[table].columns)
            .agg(*count_exprs)
            .selectExpr(
                f"'{table}' AS table_name",
                "n_stored",
                "n_expected",
                "greatest(n_expected - n_stored, 0) AS n_missing",
                "greatest(n_stored - n_expected, 0) AS n_surplus",
            )
        )

    return sum_by_group(
        union_all(map(compare_table, COLUMNS)),
        ["table_name"],
        [(table,) for table in COLUMNS],
        _COUNT_COLUMNS,
    )


def _stored_contents(star: Star) -> Star:
    estimates = lookup_join(
        star[SPECIES_FACT], star[LOCATION.table], [LOCATION.key], stored=True
    )
    facts = {
        SAMPLE_FACT: flatten(star, keep=()),
        SPECIES_FACT: estimates.select(*POSITION_FIELDS, "species_count"),
    }
    return {
        dimension.table: star[dimension.table].drop(dimension.key)
        for dimension in DIMENSIONS
    } | facts


def _expected_contents(samples: DataFrame, species: DataFrame) -> Star:
    cleaned = materialize(clean_samples(samples))
    members = {
        dimension.table: cleaned.select(*dimension.fields) for dimension in DIMENSIONS
    }
    members[LOCATION.table] = members[LOCATION.table].union(
        clean_species(species).select(*POSITION_FIELDS)
    )
    dimension_tables = {table: df.dropna().distinct() for table, df in members.items()}
    return dimension_tables | {
        DATE.table: with_calendar(dimension_tables[DATE.table]).drop(DATE.key),
        SAMPLE_FACT: _nullify_partial_key(
            _nullify_partial_key(cleaned, *POSITION_FIELDS), *CONCENTRATION.fields
        ),
        SPECIES_FACT: _nullify_partial_key(
            join_by_position(samples, species), *POSITION_FIELDS
        ),
    }


def _nullify_partial_key(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Set both natural key columns to null if either is null, since a partial key matches no dimension member."""
    return df.withColumns(
        {
            col_a: F.expr(f"nvl2({col_b}, {col_a}, NULL)"),
            col_b: F.expr(f"nvl2({col_a}, {col_b}, NULL)"),
        }
    )
