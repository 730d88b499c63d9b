"""Incrementally load the feed's new samples into a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wrackline.cleaning.rules import clean_samples
from wrackline.fields import MEASURE_FIELDS
from wrackline.incremental.dimensions import append_new_members
from wrackline.incremental.samples import NEW
from wrackline.sources.store import Transaction, Snapshot
from wrackline.streaming.feed import deduplicate_messages
from wrackline.streaming.sink import build_store_writer
from wrackline.warehouse.model import DIMENSIONS, SAMPLE_FACT
from wrackline.warehouse.star import flatten, with_dimension_keys

_ID_COLUMNS = ("message_id", "sample_id")


def append_to_star(feed: DataFrame, store: str) -> DataStreamWriter:
    """Append one fact row per ``new`` message, inserting any missing dimension members first."""
    messages = feed.filter(F.col("change_kind") == NEW)
    return build_store_writer(
        clean_samples(messages, keep=(*_ID_COLUMNS, "received_at")),
        store,
        _append_facts,
    )


def _append_facts(change: Transaction, batch: DataFrame) -> None:
    samples = deduplicate_messages(change, batch)
    append_new_members(change, DIMENSIONS, samples)
    facts = with_dimension_keys(
        samples,
        {dimension.table: change.read(dimension.table) for dimension in DIMENSIONS},
    )
    change.append(
        SAMPLE_FACT,
        facts.select(
            *_ID_COLUMNS, *[dimension.key for dimension in DIMENSIONS], *MEASURE_FIELDS
        ),
    )


def appended_samples(snapshot: Snapshot) -> DataFrame:
    """Return the stored fact table joined to its dimensions."""
    return flatten(
        {table: snapshot.read(table) for table in snapshot.names}, keep=_ID_COLUMNS
    )
