"""Replay a data directory's feed or CSV delivery through a streaming job and return the output table.

Pass the ``store`` of an earlier call to resume from its checkpoint.
If it is omitted, the job writes to scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wrackline.sources.scratch import scratch_path
from wrackline.sources.store import Snapshot
from wrackline.sources.tables import raw_tables, read_table
from wrackline.streaming import alerts, feed, star
from wrackline.streaming.csv_ingest import CLEAN_SAMPLES
from wrackline.streaming.replay import FeedJob, replay_csv, replay_feed


def _replay_sample_feed(
    spark: SparkSession, data_dir: str, job: FeedJob, store: str | None
) -> Snapshot:
    return replay_feed(
        read_table(spark, data_dir, "sample_feed"),
        job,
        store or scratch_path(spark, "stream"),
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the CSV delivery file by file and return the cleaned samples."""
    store = store or scratch_path(spark, "stream")
    return replay_csv(read_table(spark, data_dir, "sample_csv"), store).read(
        CLEAN_SAMPLES
    )


def stream_star_append(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally load the feed's new samples into a star schema and return them denormalized."""
    return star.appended_samples(
        _replay_sample_feed(spark, data_dir, star.append_to_star, store)
    )


def stream_region_totals(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute running totals per region and ocean, applying corrections and withdrawals."""
    return feed.region_totals(
        _replay_sample_feed(spark, data_dir, feed.track_region_totals, store)
    )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count deliveries, distinct messages and late arrivals per send date and change kind."""
    return _replay_sample_feed(spark, data_dir, feed.track_daily_intake, store).read(
        feed.DAILY_INTAKE
    )


def stream_critical_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return alerts for messages that report high pollution at locations of high or low biodiversity."""
    store = store or scratch_path(spark, "stream")
    if alerts.UNIT_THRESHOLDS not in Snapshot(spark, store).names:
        alerts.store_thresholds(*raw_tables(spark, data_dir), store)
    return _replay_sample_feed(spark, data_dir, alerts.raise_alerts, store).read(
        alerts.ALERTS
    )
