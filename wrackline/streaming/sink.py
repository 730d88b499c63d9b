"""An exactly-once streaming sink that writes to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wrackline.sources.scratch import scratch_scope
from wrackline.sources.store import Transaction


def build_store_writer(
    stream: DataFrame,
    store: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch as one version of ``store``. The caller sets the trigger.

    The batch ID is committed atomically with the tables. If the job fails before Spark updates its
    checkpoint, the replayed batch is therefore detected and skipped. The checkpoint is kept inside
    the store, since neither is usable without the other.

    The stream must be stateless: ``process_batch`` must keep any cross-batch state in the store.
    """
    spark = stream.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        change = Transaction(spark, store)
        if batch_id <= change.notes.get("last_batch", -1):
            return
        with scratch_scope(spark):
            process_batch(change, batch)
        change.notes["last_batch"] = batch_id
        change.publish()

    return stream.writeStream.option(
        "checkpointLocation", f"{store}/progress"
    ).foreachBatch(commit_batch)


def catch_up(writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
