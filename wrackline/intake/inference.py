"""Schema inference for CSV files, based on a full scan of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal
from wrackline.functions.numbers import parse_integer, parse_number
from wrackline.functions.text import quoted
from wrackline.operators.frames import union_all
from wrackline.sources.csv_input import CsvFolder, read_header
from wrackline.sources.scratch import materialize


def read_as_text(spark: SparkSession, folder: CsvFolder) -> DataFrame:
    """Read all fields of the well-formed records as string columns named after the header."""
    return (
        folder.read(spark, folder.header)
        .filter("_fault IS NULL")
        .drop("_fault", "_record", "_file")
    )


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest of ``bigint``, ``double`` and ``string`` that fits all values of each string column.

    All-null columns default to ``double``. ``n_filled`` and ``n_numeric`` count the non-null and numeric values.
    """
    values = raw_df.select(
        F.posexplode(F.array(*map(quoted, raw_df.columns))).alias("place", "text")
    ).dropna()
    column_positions = raw_df.sparkSession.range(
        0, len(raw_df.columns), 1, 1
    ).selectExpr("int(id) AS place")
    counts = (
        union_all([values, column_positions])
        .groupBy("place")
        .agg(
            F.count("text").alias("n_filled"),
            F.count(parse_number(F.col("text"))).alias("n_numeric"),
            F.count(parse_integer(F.col("text"))).alias("n_integers"),
        )
    )
    inferred_type = F.expr(
        "CASE WHEN n_numeric < n_filled THEN 'string' "
        "WHEN n_integers = n_filled AND n_filled > 0 THEN 'bigint' ELSE 'double' END"
    )
    return counts.select(
        F.expr("place + 1 AS field_no"),
        typed_literal(raw_df.columns, "array<string>")[F.col("place")].alias(
            "field_name"
        ),
        inferred_type.alias("inferred_type"),
        "n_filled",
        "n_numeric",
    )


def read_inferred(spark: SparkSession, folder: CsvFolder | str) -> DataFrame:
    """Read CSV files of unknown schema using the types from :func:`infer_types`. Missing values become null."""
    if not isinstance(folder, CsvFolder):
        header = read_header(spark, folder)
        if header is None:
            raise ValueError(f"there is no header to read in {folder}")
        folder = CsvFolder(folder, header)
    raw_df = materialize(read_as_text(spark, folder))
    types = {row.field_name: row.inferred_type for row in infer_types(raw_df).collect()}
    return raw_df.select(
        *[F.col(quoted(name)).cast(types[name]).alias(name) for name in raw_df.columns]
    )
