"""Tables maintained incrementally from the change feed.

Messages can arrive a month late or be redelivered, and each must be processed exactly once. There is
therefore no watermark, and state grows without bound. Instead of using Spark's state store, jobs
keep their state in a table that is committed atomically with each batch's results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wrackline.functions.dates import SECONDS_PER_DAY, to_utc_date
from wrackline.incremental.samples import REGION_TOTALS, SampleTable
from wrackline.operators.frames import union_all
from wrackline.operators.pruning import prune_by_value_ranges
from wrackline.sources.scratch import materialize
from wrackline.sources.store import Transaction, Snapshot
from wrackline.sources.tables import SCHEMAS
from wrackline.streaming.sink import build_store_writer

DAILY_INTAKE = "daily_intake"
SEEN_MESSAGES = "seen_messages"

_MICROS_PER_SECOND = 1_000_000
_INTAKE_COUNTS = ("n_deliveries", "n_messages", "n_late")


def read_feed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a stream of change messages from the Parquet files under ``input_dir``."""
    return (
        spark.readStream.schema(SCHEMAS["sample_feed"])
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def deduplicate_messages(change: Transaction, batch: DataFrame) -> DataFrame:
    """Deduplicate messages within the batch and against earlier batches, recording the new IDs as seen.

    A redelivered message keeps its original ``received_at``. IDs are stored roughly in that order,
    so the scan is pruned to the time ranges covered by the batch.
    """
    with_arrival = batch.withColumn("arrival", F.unix_micros("received_at"))
    messages = materialize(with_arrival.dropDuplicates(["message_id"]), change.spark)
    if SEEN_MESSAGES in change.names:
        seen = prune_by_value_ranges(change.read(SEEN_MESSAGES), messages, "arrival")
        # Semi-join first so that a small batch can scan the stored IDs without shuffling them.
        duplicates = seen.join(messages, "message_id", "left_semi")
        messages = materialize(messages.join(duplicates, "message_id", "left_anti"))
    change.append(
        SEEN_MESSAGES,
        messages.select("message_id", "arrival").sortWithinPartitions("arrival"),
    )
    return messages


def track_region_totals(feed: DataFrame, store: str) -> DataStreamWriter:
    """Maintain each sample's current version and incrementally update totals per region and ocean."""
    sample_table = SampleTable(
        fields=("region", "ocean", "measurement"), summaries=[REGION_TOTALS]
    )
    return build_store_writer(feed, store, sample_table.merge)


def region_totals(snapshot: Snapshot) -> DataFrame:
    """Read the totals maintained by :func:`track_region_totals`."""
    totals = REGION_TOTALS.read(snapshot)
    return totals.selectExpr(
        "region", "ocean", "n_samples", "round(total, 6) AS sum_measurements"
    )


def track_daily_intake(feed: DataFrame, store: str) -> DataStreamWriter:
    """Maintain counts of deliveries, distinct messages and late arrivals per UTC send date and change kind.

    A message is late if its delay exceeds one day. Each batch increments the counts for its send dates.
    """
    return build_store_writer(
        feed.select("message_id", "change_kind", "sent_at", "received_at"),
        store,
        _update_daily_intake,
    )


def _update_daily_intake(change: Transaction, batch: DataFrame) -> None:
    keys = ["sent_day", "change_kind"]
    delay_micros = F.unix_micros("received_at") - F.unix_micros("sent_at")
    deliveries = materialize(
        batch.withColumns(
            {"sent_day": to_utc_date(F.col("sent_at")), "delay": delay_micros}
        ),
        change.spark,
    )
    partial_counts = [
        deliveries.selectExpr(*keys, "1L AS n_deliveries"),
        deduplicate_messages(change, deliveries).selectExpr(
            *keys,
            "1L AS n_messages",
            f"bigint(delay > {SECONDS_PER_DAY * _MICROS_PER_SECOND}) AS n_late",
            f"(delay - pmod(delay, {_MICROS_PER_SECOND})) DIV {_MICROS_PER_SECOND} AS max_delay_seconds",
        ),
    ]
    if DAILY_INTAKE in change.names:
        partial_counts.append(change.read(DAILY_INTAKE))
    count_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _INTAKE_COUNTS
    ]
    # The table has one row per day and change kind, so a full overwrite is cheaper than an upsert.
    daily_totals = (
        union_all(partial_counts)
        .groupBy(*keys)
        .agg(*count_exprs, F.max("max_delay_seconds").alias("max_delay_seconds"))
    )
    change.replace(DAILY_INTAKE, daily_totals)
