"""Read deliveries archived as a table with one ``record_text`` per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.intake.deliveries import (
    QUARANTINE_COLUMNS,
    SAMPLES,
    SPECIES,
    DeliverySpec,
    ExtractResult,
    extract,
)
from wrackline.operators.ranking import row_index_in_partition
from wrackline.session import estimated_bytes, shuffle_partitions
from wrackline.sources.csv_input import CsvFolder, detect_record_error
from wrackline.sources.scratch import scratch_path
from wrackline.sources.tables import read_table

ARCHIVE_TABLES = {SAMPLES.name: "sample_csv", SPECIES.name: "species_csv"}

# Each file is read by a single task. Within these limits, files are sized to give one per shuffle partition.
MIN_FILE_RECORDS = 5_000
MAX_FILE_RECORDS = 400_000
_ARCHIVED_RECORD_BYTES = 100


def extract_archive(
    spark: SparkSession, data_dir: str, delivery: DeliverySpec
) -> ExtractResult:
    """Unpack a data directory's archive into CSV files and :func:`extract` them."""
    accepted, malformed = extract(
        spark, unpack_to_scratch(spark, data_dir, delivery), delivery
    )
    archive = read_table(spark, data_dir, ARCHIVE_TABLES[delivery.name])
    return ExtractResult(
        accepted, malformed.unionByName(get_malformed_records(archive, delivery))
    )


def unpack_to_scratch(
    spark: SparkSession, data_dir: str, delivery: DeliverySpec
) -> CsvFolder:
    """:func:`unpack` a data directory's archive into scratch space."""
    path = scratch_path(spark, f"{delivery.name}-csv")
    unpack(read_table(spark, data_dir, ARCHIVE_TABLES[delivery.name]), delivery, path)
    return CsvFolder(path, delivery.header, exact_header=True)


def unpack(archive: DataFrame, delivery: DeliverySpec, folder: str) -> None:
    """Write the well-formed records to a new ``folder`` as CSV files with a header.

    The output is split into evenly sized files without a shuffle, regardless of the source file sizes.
    See :func:`get_malformed_records` for the rejected records.
    """
    records_per_partition = estimated_bytes(archive) // (
        _ARCHIVED_RECORD_BYTES * shuffle_partitions(archive.sparkSession)
    )
    records_per_file = min(
        max(records_per_partition, MIN_FILE_RECORDS), MAX_FILE_RECORDS
    )
    text = F.col("record_text")
    header = ",".join(delivery.header)
    records = archive.filter(
        detect_record_error(text, len(delivery.header)).isNull() & (text != header)
    )
    lines = F.when(
        row_index_in_partition() % records_per_file == 0,
        F.concat(F.lit(header + "\n"), text),
    ).otherwise(text)
    records.select(lines).write.option("maxRecordsPerFile", records_per_file).text(
        folder
    )


def get_malformed_records(archive: DataFrame, delivery: DeliverySpec) -> DataFrame:
    """Return the malformed records in the quarantine schema.

    They are excluded from the CSV files, where a stray quote or line break would corrupt adjacent records.
    """
    validated = archive.withColumn(
        "fault", detect_record_error(F.col("record_text"), len(delivery.header))
    )
    return validated.dropna(subset="fault").select(*QUARANTINE_COLUMNS)
