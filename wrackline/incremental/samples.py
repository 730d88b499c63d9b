"""Maintain a table of current samples and its summary tables from change data capture (CDC) messages.

A sample's state comes from its message with the latest ``sent_at``, with ties broken by the highest
``message_id``. The table records both values and keeps tombstones for withdrawn samples, so merges
are idempotent and independent of message order.

Updates are spread across all files, so copy-on-write would rewrite the whole table on every merge.
Instead, new versions are appended to a change log, each referencing the version it replaces. The
log is compacted into the base table only once it is larger than that table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrackline.cleaning.rules import clean_samples
from wrackline.fields import SAMPLE_FIELDS
from wrackline.operators.frames import union_all
from wrackline.operators.joins import null_safe_join
from wrackline.operators.pruning import prune_by_value_ranges
from wrackline.operators.totals import update_totals
from wrackline.session import estimated_bytes
from wrackline.sources.scratch import materialize
from wrackline.sources.store import Transaction, Snapshot, to_nullable_ddl

NEW = "new"
WITHDRAW = "withdraw"

BASE_TABLE = "samples"
CHANGE_LOG_TABLE = "sample_changes"

# A change log smaller than this is not worth compacting.
MIN_FOLD_BYTES = 128 << 20

# Metadata from each sample's latest message. The column order makes later messages sort higher.
_CDC_COLUMNS = ("last_sent_at", "last_message_id", "is_withdrawn")


@dataclass(frozen=True)
class SummaryTable:
    """A stored ``table`` of sample counts and measurement totals per group.

    ``groups`` maps each grouping column to a SQL expression over a cleaned sample. Samples whose first
    grouping column is null are excluded.
    """

    table: str
    groups: dict[str, str]

    def update(self, txn: Transaction, deltas: DataFrame) -> None:
        """Add samples with ``sign`` 1 and subtract those with -1. Unaffected groups are left unchanged."""
        group_columns = list(self.groups)
        keyed_deltas = deltas.selectExpr(
            *[f"{sql} AS {name}" for name, sql in self.groups.items()],
            "measurement",
            "sign",
        )
        stored = txn.read(self.table) if self.table in txn.names else None
        totals = materialize(
            update_totals(
                stored, keyed_deltas.dropna(subset=group_columns[0]), group_columns
            )
        )
        txn.merge(
            self.table, totals.filter("n_samples > 0"), group_columns, outdated=totals
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return ``n_samples`` and ``total`` for each group."""
        return snapshot.read(self.table).drop("parts")


YEAR_TOTALS = SummaryTable("year_totals", {"year": "year(full_date)"})
REGION_TOTALS = SummaryTable("region_totals", {"region": "region", "ocean": "ocean"})


@dataclass(frozen=True)
class SampleTable:
    """A table of current samples, defined by the cleaned ``fields`` to store and the ``summaries`` to maintain."""

    fields: tuple[str, ...] = SAMPLE_FIELDS
    summaries: Sequence[SummaryTable] = ()

    def initialize(self, txn: Transaction, raw_samples: DataFrame) -> None:
        """Clear the store and load it from an export. Any message takes precedence over an exported row."""
        txn.clear()
        base_rows = clean_samples(
            raw_samples, keep=("sample_id",), fields=self.fields
        ).selectExpr(
            "*",
            "timestamp(NULL) AS last_sent_at",
            "bigint(NULL) AS last_message_id",
            "false AS is_withdrawn",
        )
        txn.replace(BASE_TABLE, _sort_by_id(base_rows))
        for summary in self.summaries:
            summary.update(txn, txn.read(BASE_TABLE).withColumn("sign", F.lit(1)))

    def merge(self, txn: Transaction, messages: DataFrame) -> None:
        """Upsert or withdraw samples from raw messages, ignoring stale and duplicate messages."""
        incoming = materialize(self._deciding(messages), txn.spark)
        is_initial_load = BASE_TABLE not in txn.names
        if is_initial_load:
            txn.create(BASE_TABLE, to_nullable_ddl(incoming))
        appended = txn.append_and_read(
            CHANGE_LOG_TABLE, _sort_by_id(self._later_than_stored(txn, incoming))
        )
        if is_initial_load or appended.inputFiles():
            retractions = appended.selectExpr("replaced.*", "-1 AS sign")
            deltas = union_all(
                [appended.withColumn("sign", F.lit(1)), retractions]
            ).filter("NOT is_withdrawn")
            for summary in self.summaries:
                summary.update(txn, deltas)
        if estimated_bytes(txn.read(CHANGE_LOG_TABLE)) > max(
            estimated_bytes(txn.read(BASE_TABLE)), MIN_FOLD_BYTES
        ):
            txn.replace(BASE_TABLE, _sort_by_id(_read_latest_versions(txn)))
            txn.drop(CHANGE_LOG_TABLE)

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Return the current samples with their ``last_message_id``, which is null if no message was applied."""
        return (
            _read_latest_versions(snapshot)
            .filter("NOT is_withdrawn")
            .drop("last_sent_at", "is_withdrawn")
        )

    def _later_than_stored(self, snapshot: Snapshot, incoming: DataFrame) -> DataFrame:
        """Return incoming versions that are new or newer than the stored one, which is attached as ``replaced``."""
        # The replaced version's field values are only needed to update summaries.
        replaced = F.max(
            F.struct(*_CDC_COLUMNS, *(self.fields if self.summaries else ()))
        ).alias("replaced")
        pruned = prune_by_value_ranges(
            _read_all_versions(snapshot), incoming, "sample_id"
        )
        stored = pruned.join(incoming.select("sample_id"), "sample_id", "left_semi")
        joined = incoming.join(
            stored.groupBy("sample_id").agg(replaced), "sample_id", "left"
        )
        return joined.filter(
            "(last_sent_at, last_message_id) > (replaced.last_sent_at, replaced.last_message_id)"
        )

    def _deciding(self, messages: DataFrame) -> DataFrame:
        cleaned = clean_samples(
            get_latest_messages(messages, self.fields),
            ("sample_id", *_CDC_COLUMNS),
            self.fields,
        )
        return cleaned.select("sample_id", *self.fields, *_CDC_COLUMNS)


def get_latest_messages(
    messages: DataFrame, fields: Sequence[str] = SAMPLE_FIELDS, per_moment: bool = False
) -> DataFrame:
    """Return each sample's latest message as ``last_sent_at``, ``last_message_id``, ``is_withdrawn`` and raw ``fields``.

    If ``per_moment`` is set, return one message per ``sample_id`` and ``sent_at`` instead.
    """
    struct_fields = ", ".join(
        ["sent_at", "message_id", f"change_kind = '{WITHDRAW}'", *fields]
    )
    # Unlike a window, partial aggregation shuffles only one message per sample from each task, even for hot keys.
    grouped = (
        messages.groupBy("sample_id", "sent_at")
        if per_moment
        else messages.groupBy("sample_id")
    )
    latest = grouped.agg(
        F.expr(f"max_by(struct({struct_fields}), (sent_at, message_id)) AS message")
    )
    return latest.select("sample_id", "message.*").toDF(
        "sample_id", *_CDC_COLUMNS, *fields
    )


def apply_latest_messages(samples: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Apply the output of :func:`get_latest_messages` to an export and return the resulting raw samples."""
    unchanged = samples.join(latest_messages, "sample_id", "left_anti")
    return union_all([unchanged, latest_messages.filter("NOT is_withdrawn")]).select(
        "sample_id", *SAMPLE_FIELDS
    )


def _sort_by_id(versions: DataFrame) -> DataFrame:
    """Sort each partition by ``sample_id`` so that a small merge can skip most pages of each file."""
    return versions.sortWithinPartitions("sample_id")


def _read_all_versions(snapshot: Snapshot) -> DataFrame:
    return union_all(
        snapshot.read(table).drop("replaced")
        for table in (BASE_TABLE, CHANGE_LOG_TABLE)
        if table in snapshot.names
    )


def _read_latest_versions(snapshot: Snapshot) -> DataFrame:
    if CHANGE_LOG_TABLE not in snapshot.names:
        return snapshot.read(BASE_TABLE)
    replaced = (
        snapshot.read(CHANGE_LOG_TABLE)
        .filter("replaced IS NOT NULL")
        .select("sample_id", "replaced.last_message_id")
    )
    return null_safe_join(
        _read_all_versions(snapshot), replaced, replaced.columns, "left_anti"
    )
