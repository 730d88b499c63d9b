"""Map raw label values to their cleaned forms and to the canonical spellings used in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_labels
from wrackline.fields import LABEL_FIELDS
from wrackline.functions.text import spelling_key
from wrackline.operators.frames import melt, drop_computed_nulls


def canonical_spelling(column: str, *partition_cols: str) -> Column:
    """Return the lexicographically smallest spelling among values that match ignoring case and accents.

    This uses a window partitioned by label. Apply it to distinct spellings or per-label aggregates,
    never to sample-level rows.
    """
    return F.min(column).over(
        Window.partitionBy(*partition_cols, spelling_key(F.col(column)))
    )


def audit_label_recoding(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw value of each label column, with its cleaned value and row count."""
    long_df = melt(raw_df, LABEL_FIELDS, "raw_value").filter("raw_value IS NOT NULL")
    counts_df = long_df.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("n_rows")
    )
    label_exprs = [
        f"IF(column_name = '{label}', raw_value, NULL) AS {label}"
        for label in LABEL_FIELDS
    ]
    cleaned_df = clean_labels(counts_df.selectExpr("*", *label_exprs))
    return cleaned_df.select(
        "column_name",
        "raw_value",
        F.coalesce(*LABEL_FIELDS).alias("clean_value"),
        "n_rows",
    )


def build_spelling_map(raw_df: DataFrame) -> DataFrame:
    """Map each cleaned spelling in each label column to the canonical label used in reports."""
    spellings_df = (
        drop_computed_nulls(audit_label_recoding(raw_df), "clean_value")
        .groupBy("column_name", F.col("clean_value").alias("spelling"))
        .agg(F.sum("n_rows").alias("n_samples"))
    )
    canonical_label = canonical_spelling("spelling", "column_name").alias("shown_label")
    return spellings_df.select("column_name", "spelling", canonical_label, "n_samples")
