"""Strict CSV reader for batch and streaming input.

Spark's reader silently repairs malformed quoting and drops extra fields. This module also captures each
record's raw text and validates it against RFC 4180, so that malformed records can be quarantined.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.functions.literals import typed_literal
from wrackline.functions.text import quoted

# Strings that are read as null, in addition to the empty field.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_CSV_OPTIONS = {"escape": '"', "recursiveFileLookup": True}


def detect_record_error(record: Column, max_fields: int) -> Column:
    """Return a raw record's error code: ``broken_quoting``, ``too_many_fields``, or null if it is valid."""
    # Most records have no quotes or line breaks, and checking for those is much faster than a regex match.
    is_simple = ~record.contains('"') & ~record.contains("\n") & ~record.contains("\r")
    within_field_limit = F.substring_index(record, ",", max_fields) == record
    is_valid = (is_simple & within_field_limit) | record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{max_fields - 1}}}+\z"
    )
    has_broken_quoting = ~record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return (
        F.when(is_valid, None)
        .when(has_broken_quoting, "broken_quoting")
        .otherwise("too_many_fields")
    )


def _validate_records(records_df: DataFrame, columns: list[str]) -> DataFrame:
    """Split records that were merged by an unclosed quote, and add each record's error code as ``_fault``.

    After an unclosed quote, Spark consumes input through the line with the next quote, or to the end of
    the file. That text is split again into well-formed records where possible, and single lines otherwise.
    If the next quote opens a multiline field, Spark has split that record in two, and both parts are malformed.
    """
    records_df = records_df.withColumn(
        "_fault", detect_record_error(F.col("text"), len(columns))
    )
    fragments = F.regexp_extract_all(
        "text",
        F.lit(
            rf"(?=[^\r\n])(?:{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?![^\r\n])|[^\r\n]++)"
        ),
        0,
    )
    exploded_df = records_df.withColumn(
        "piece", F.explode_outer(F.when(F.col("_fault") == "broken_quoting", fragments))
    )
    fragment = F.col("piece")
    schema = ", ".join(f"{name} string" for name in columns)
    reparsed_cols = {name: F.col(f"parsed.{name}") for name in columns}
    reparsed_cols |= {
        "text": fragment,
        "_fault": detect_record_error(fragment, len(columns)),
    }
    return exploded_df.withColumn(
        "parsed", F.from_csv(fragment, schema, {"escape": '"'})
    ).withColumns(
        {
            name: F.when(fragment.isNull(), F.col(name)).otherwise(value)
            for name, value in reparsed_cols.items()
        }
    )


def read_header(spark: SparkSession, path: str) -> tuple[str, ...] | None:
    """Return the field names from the first non-empty line under ``path``, or None if there is none."""
    first_row = (
        spark.read.text(path, recursiveFileLookup=True).filter("value != ''").first()
    )
    return first_row and tuple(next(csv.reader([first_row.value])))


@dataclass(frozen=True)
class CsvFolder:
    """A CSV file, or a directory of CSV files with the same ``header``.

    A file with line breaks inside fields is not splittable and must be read by a single task. If the
    producer guarantees there are none, set ``multi_line`` to False to split large files across tasks.

    Header rows are detected regardless of quoting, and a header with a different field order fails the
    job. With ``exact_header``, only an exact text match counts as a header, and any other record is data.
    """

    path: str
    header: tuple[str, ...]
    multi_line: bool = True
    exact_header: bool = False

    def read(
        self, spark: SparkSession, fields: Sequence[str], stream: bool = False
    ) -> DataFrame:
        """Read one row per record, skipping empty records and headers.

        The requested ``fields`` are strings, and are null if the value is missing or the record is too short.
        They are followed by ``_file``, ``_record`` and ``_fault``, which are null unless the record is
        malformed.
        """
        missing_fields = [name for name in fields if name not in self.header]
        if missing_fields:
            raise ValueError(
                f"the header in {self.path} lacks {', '.join(missing_fields)}"
            )

        # Spark only populates the corrupt record column for records that do not match the schema. Adding
        # one extra column makes every valid record too short, so its raw text is retained.
        columns = [f"field_{index}" for index in range(len(self.header))]
        schema = ", ".join(f"{name} string" for name in (*columns, "surplus", "text"))
        reader = (spark.readStream if stream else spark.read).schema(schema)
        records_df = reader.options(
            **_CSV_OPTIONS,
            multiLine=self.multi_line,
            columnNameOfCorruptRecord="text",
            columnPruning=False,
        ).csv(self.path)

        # A record with exactly one extra field does match the schema, so its text has to be reconstructed.
        rebuilt_record_sql = (
            f"""to_csv(struct({', '.join(columns)}, surplus), map('escape', '"'))"""
        )
        null_markers_sql = ", ".join(map(repr, NULL_MARKERS))
        column_mapping = {name: columns[self.header.index(name)] for name in fields}
        validated_df = _validate_records(
            records_df.withColumn("_file", F.col("_metadata.file_path")), columns
        )
        return validated_df.filter(~self._is_header(column_mapping)).selectExpr(
            *[
                f"IF({column} IN ({null_markers_sql}), NULL, {column}) AS {quoted(name)}"
                for name, column in column_mapping.items()
            ],
            "nvl2(_fault, _file, NULL) AS _file",
            f"nvl2(_fault, coalesce(text, {rebuilt_record_sql}), NULL) AS _record",
            "_fault",
        )

    def _is_header(self, column_mapping: dict[str, str]) -> Column:
        if self.exact_header:
            return F.col("text").eqNullSafe(",".join(self.header))
        unquoted = F.replace("text", F.lit('"'), F.lit(""))
        required_fields = typed_literal(list(column_mapping), "array<string>")
        has_required_fields = (
            F.size(F.array_except(required_fields, F.split(unquoted, ","))) == 0
        )
        is_reordered = has_required_fields & (
            F.concat_ws(",", *column_mapping.values()) != ",".join(column_mapping)
        )
        error_message = F.concat(
            F.lit("the fields are ordered differently in "),
            F.col("_metadata.file_path"),
        )
        return (
            F.when(~F.col("text").contains(next(iter(column_mapping))), False)
            .when(is_reordered, F.raise_error(error_message))
            .otherwise(unquoted.eqNullSafe(",".join(self.header)))
        )
