"""Helpers for building test DataFrames and comparing Spark results with reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.awkward_data import to_arrow_table
from wrackline.definitions import load_sql_definition
from wrackline.sources.tables import SCHEMAS

# Shuffle even small inputs into multiple partitions, and use a time zone with a large UTC offset.
SHUFFLE_CONFIG = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "16k",
    "spark.sql.session.timeZone": "Pacific/Kiritimati",
}

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            allow_module_level=True,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def run_reference_sql(data_dir: str, query_name: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(load_sql_definition(query_name)).df()


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, nulls first, rounding float sort keys to ignore floating-point error."""

    def sort_key(value: object) -> tuple:
        if value is None:
            return (0, 0)
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.10g}"))
        return (1, value)

    return sorted(rows, key=lambda row: list(map(sort_key, row)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert multiset equality. Doubles may differ due to summation order, or by one in the ninth decimal place."""

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.5e-9)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types))
    # Spark returns timestamps as naive datetimes in local time.
    rows = [
        [
            _to_naive_local(value) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in expected.fetchall()
    ]
    assert_same_rows(map(tuple, df.collect()), map(tuple, rows))


def _to_naive_local(timestamp: datetime) -> datetime:
    return timestamp.astimezone().replace(tzinfo=None)


def create_session(spark: SparkSession, config: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        to_arrow_table(
            [dict(zip(column_names, row, strict=True)) for row in rows], schema
        )
    )


def create_raw_samples(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of raw samples with IDs starting at 1 and omitted fields set to null."""
    return spark.createDataFrame(
        to_arrow_table(assign_sample_ids(rows), SCHEMAS["plastic_samples"])
    )


def assign_sample_ids(samples: Iterable[dict]) -> list[dict]:
    return [
        {"sample_id": sample_id} | sample
        for sample_id, sample in enumerate(samples, start=1)
    ]


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    input_df = create_df(
        spark, f"place int, value {data_type}", enumerate(values)
    ).repartition(1)
    return [
        row[1]
        for row in sorted(
            input_df.select("place", expression(F.col("value"))).collect()
        )
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
