"""Replay archived input through a streaming job, for backfills or to test restart recovery.

Input is delivered in batches. After each batch, the job restarts from its checkpoint, processes all
available data and stops. An interrupted replay resumes when called again with the same store.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wrackline.intake.archive import get_malformed_records, unpack
from wrackline.intake.deliveries import SAMPLES
from wrackline.sources.csv_input import CsvFolder
from wrackline.sources.files import HadoopPath
from wrackline.sources.store import Snapshot, changing
from wrackline.streaming.csv_ingest import ingest_csv
from wrackline.streaming.feed import read_feed
from wrackline.streaming.sink import catch_up

# A streaming job over the feed. Takes the message stream and the path of the output store.
FeedJob = Callable[[DataFrame, str], DataStreamWriter]


def split_into_batches(
    df: DataFrame, arrival: Column, n_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive, equal-width ranges of ``arrival``, which must be numeric and non-null."""
    min_arrival, max_arrival = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        return [df]
    upper_bounds = [
        min_arrival + (max_arrival - min_arrival) * (i + 1) // n_batches
        for i in range(n_batches)
    ]
    remaining_batches = [
        df.filter((arrival > start) & (arrival <= end))
        for start, end in zip(upper_bounds, upper_bounds[1:])
    ]
    return [df.filter(arrival <= upper_bounds[0]), *remaining_batches]


def replay_feed(
    messages: DataFrame, job: FeedJob, store: str, n_batches: int = 3
) -> Snapshot:
    """Replay messages through ``job`` in arrival order and return the store's final snapshot."""
    spark = messages.sparkSession
    for batch_number, batch in enumerate(
        split_into_batches(messages, F.unix_micros("received_at"), n_batches)
    ):
        _deliver_batch_atomically(spark, store, batch_number, batch.write.parquet)
        catch_up(job(read_feed(spark, f"{store}/inbox"), store))
    return Snapshot(spark, store)


def replay_csv(archive: DataFrame, store: str, n_batches: int = 2) -> Snapshot:
    """Replay an archived sample delivery through :func:`ingest_csv` and return the store's final snapshot."""
    spark = archive.sparkSession
    source = CsvFolder(f"{store}/inbox", SAMPLES.header, exact_header=True)
    for batch_number, batch in enumerate(
        split_into_batches(archive, F.col("record_no"), n_batches)
    ):
        if batch_number >= Snapshot(spark, store).notes.get("quarantined_waves", 0):
            with changing(spark, store) as change:
                change.append(
                    SAMPLES.quarantine_table, get_malformed_records(batch, SAMPLES)
                )
                change.notes["quarantined_waves"] = batch_number + 1
        _deliver_batch_atomically(
            spark, store, batch_number, partial(unpack, batch, SAMPLES)
        )
        catch_up(ingest_csv(spark, source, store))
    return Snapshot(spark, store)


def _deliver_batch_atomically(
    spark: SparkSession, store: str, number: int, write: Callable[[str], None]
) -> None:
    """Stage a batch and atomically rename it into the input directory, unless it is already there."""
    target_path = HadoopPath(spark, f"{store}/inbox/wave-{number}")
    if not target_path.exists():
        staging_path = HadoopPath(spark, f"{store}/outbox/{uuid4().hex}")
        write(staging_path.location)
        staging_path.rename(target_path)
