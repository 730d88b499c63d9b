"""Scratch space for intermediate tables, in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk or memory, so losing one only repeats its running tasks.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wrackline.sources.files import HadoopPath


class _ScratchFolder(HadoopPath):
    """A uniquely named temporary directory that this process owns and can safely delete."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{_checkpoint_dir(spark)}/wrackline-{uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


_application_folders: dict[str, _ScratchFolder] = {}
_scope_folder: ContextVar[_ScratchFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wrackline-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing :func:`scratch_scope` (if any) or the application ends."""
    scratch_dir = _scope_folder.get()
    if scratch_dir is None:
        app_id = spark.sparkContext.applicationId
        if app_id not in _application_folders:
            _application_folders[app_id] = _ScratchFolder(spark)
        scratch_dir = _application_folders[app_id]
    return f"{scratch_dir.location}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in long-running jobs."""
    scratch_dir = _ScratchFolder(spark)
    token = _scope_folder.set(scratch_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back, so that it is computed only once.

    Like a checkpoint, this truncates the lineage. Unlike a checkpoint, it allows column pruning
    downstream and gives Spark accurate size statistics. ``spark`` is the session used to read the
    result, and defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    # Dictionary encoding suits labels. IDs and measurements overflow the dictionary and have to be re-encoded.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype in ("bigint", "double")
    }
    df.write.options(**encoding_options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, partition_col: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Like :func:`materialize`, but partition ``df`` in one pass and return a DataFrame for each of ``values``.

    The results omit ``partition_col``, and the values must not need escaping in a path. Spark's size
    estimates ignore filter selectivity, so reading partitions separately gives each an accurate size.
    """
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, "tables")
    schema = df.drop(partition_col).schema
    df.write.partitionBy(partition_col).parquet(path)
    partition_dirs = {
        value: HadoopPath(spark, f"{path}/{partition_col}={value}") for value in values
    }
    for partition_dir in partition_dirs.values():
        partition_dir.make_folder()
    return {
        value: spark.read.schema(schema).parquet(partition_dir.location)
        for value, partition_dir in partition_dirs.items()
    }
