"""Sample version history (SCD Type 2), used to reproduce earlier reports after corrections.

Messages can be heavily skewed towards one sample, whose states a window would process in a single
task. States are therefore numbered in blocks and compared through a self-join on row number.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_samples
from wrackline.fields import SAMPLE_FIELDS
from wrackline.incremental.samples import get_latest_messages
from wrackline.operators.frames import union_all
from wrackline.operators.ranking import number_rows, running_total
from wrackline.sources.scratch import materialize

HISTORY_TABLE = "sample_history"


def build_sample_history(samples: DataFrame, feed: DataFrame) -> DataFrame:
    """Return one row per sample version, with ``version_no``, ``valid_from``, ``valid_to`` and the cleaned fields.

    ``valid_from`` is null for the initial export and the send time for a message. Only the last message
    per sample and timestamp is used. Messages that change no cleaned field create no version, and a
    withdrawal only closes one. ``valid_to`` is exclusive, and null for a current version.
    """
    messages = materialize(get_latest_messages(feed, per_moment=True))
    affected_ids = messages.select("sample_id").distinct()
    unaffected, affected = (
        samples.join(affected_ids, "sample_id", how)
        for how in ("left_anti", "left_semi")
    )

    states = clean_samples(
        union_all([affected, messages]),
        keep=("sample_id", "last_sent_at", "is_withdrawn"),
    )
    content_expr = (
        f"IF(is_withdrawn, NULL, struct({', '.join(SAMPLE_FIELDS)})) AS content"
    )
    states = states.selectExpr("sample_id", "last_sent_at AS valid_from", content_expr)
    changes = (
        _with_offset_value(states, "content", -1, "before")
        .filter("NOT content <=> before")
        .drop("before")
    )
    versions = _with_offset_value(changes, "valid_from", 1, "valid_to").dropna(
        subset="content"
    )
    running_counts = running_total(
        versions.withColumn("one", F.lit(1)),
        ["valid_from"],
        "one",
        within=["sample_id"],
    )
    numbered = running_counts.withColumn("version_no", F.expr("int(weight_before + 1)"))
    return union_all(
        [
            numbered.select(
                "sample_id", "version_no", "valid_from", "valid_to", "content.*"
            ),
            clean_samples(unaffected, keep=("sample_id",)).withColumn(
                "version_no", F.lit(1)
            ),
        ]
    )


def get_samples_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the cleaned samples as of ``timestamp``, from the output of :func:`build_sample_history`."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    has_not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter(has_started & has_not_ended).select(
        "sample_id", *SAMPLE_FIELDS
    )


def _with_offset_value(
    states: DataFrame, column: str, offset: int, output_column: str
) -> DataFrame:
    """Add the per-sample lead (positive ``offset``) or lag (negative) of ``column``, or null if there is none."""
    numbered = number_rows(states, ["sample_id", "valid_from"], "place")
    shifted = numbered.select(
        "sample_id",
        (F.col("place") - offset).alias("place"),
        F.col(column).alias(output_column),
    )
    return numbered.join(shifted, ["sample_id", "place"], "left").drop("place")
