"""Clean and store sample CSV files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wrackline.cleaning.rules import clean_samples
from wrackline.fields import SAMPLE_FIELDS
from wrackline.intake.deliveries import QUARANTINE_COLUMNS, SAMPLES, read_typed_records
from wrackline.sources.csv_input import CsvFolder
from wrackline.sources.store import Transaction
from wrackline.streaming.sink import build_store_writer

CLEAN_SAMPLES = "clean_samples"


def ingest_csv(spark: SparkSession, source: CsvFolder, store: str) -> DataStreamWriter:
    """Ingest each new file in ``source`` into the clean samples table, quarantining malformed records."""
    return build_store_writer(
        read_typed_records(spark, source, SAMPLES, stream=True), store, _append_samples
    )


def _append_samples(change: Transaction, records: DataFrame) -> None:
    target_table = F.when(F.col("fault").isNull(), CLEAN_SAMPLES).otherwise(
        SAMPLES.quarantine_table
    )
    columns_by_table = {
        CLEAN_SAMPLES: SAMPLE_FIELDS,
        SAMPLES.quarantine_table: QUARANTINE_COLUMNS,
    }
    change.append_split(
        clean_samples(records, keep=QUARANTINE_COLUMNS), target_table, columns_by_table
    )
