"""SparkSession helpers and tuned defaults. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh runs hundreds of small stages, many of them similar. By default the codegen cache
    # holds only 100 entries, and Spark recompiles the code for every restarted stream.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The sample fact table is partitioned by year. Above 32 directories, Spark would launch a job for every listing.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    memory: str | None = None,
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    ``memory`` sets the driver heap size of a local session. Unspecified settings are left to spark-submit.
    """
    builder = SparkSession.builder.appName("wrackline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if memory:
        builder = builder.config("spark.driver.memory", memory)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for this session."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which uses input file sizes and ignores filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether :func:`estimated_bytes` is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
