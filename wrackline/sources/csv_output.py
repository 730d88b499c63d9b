"""CSV tables stored at fixed paths, with lossless write and read round trips.

Null is written as an empty field and an empty string as ``""``. Surrounding whitespace, accents, commas,
quotes and line breaks are all preserved, which Spark's default options do not guarantee.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wrackline.sources.files import HadoopPath
from wrackline.sources.store import to_nullable_ddl

# Output subdirectories for staged runs and backups of replaced tables. Both may be deleted between runs.
DRAFTS, REPLACED = "_drafts", "_replaced"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_SCHEMA_FILE = "_schema.txt"


@dataclass(frozen=True)
class CsvTables:
    """CSV tables stored under ``<root>/<table_name>/``, each with a sidecar schema file."""

    spark: SparkSession
    root: str

    @property
    def names(self) -> list[str]:
        """The sorted names of all tables."""
        return sorted(
            path.split("/")[-2] for path in self.path().find(f"*/{_SCHEMA_FILE}")
        )

    def path(self, *parts: str) -> HadoopPath:
        """Build a path under the root directory."""
        return HadoopPath(self.spark, "/".join([self.root, *parts]))

    def write(
        self, table_name: str, df: DataFrame, sort_cols: Sequence[str] = ()
    ) -> None:
        """Write a new table. With ``sort_cols``, rows are globally sorted across files in file name order."""
        (df.orderBy(*sort_cols) if sort_cols else df).write.options(**_CSV_OPTIONS).csv(
            f"{self.root}/{table_name}"
        )
        self.path(table_name, _SCHEMA_FILE).write_text(to_nullable_ddl(df))

    def read(self, table_name: str) -> DataFrame:
        """Read a table with its original column types."""
        # By default ``""`` is also read as null. Setting a null marker that never occurs in the data prevents that.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex
        )
        return reader.schema(self.path(table_name, _SCHEMA_FILE).read_text()).csv(
            f"{self.root}/{table_name}"
        )


@contextmanager
def publishing(output: CsvTables) -> Iterator[CsvTables]:
    """Yield a staging area for tables, and rename them into place if the block succeeds.

    A table directory therefore never contains partial output or files from different runs. Nothing is
    deleted: replaced directories are moved under :data:`REPLACED`.
    """
    run_id = uuid4().hex
    staging = CsvTables(output.spark, f"{output.root}/{DRAFTS}/{run_id}")
    yield staging
    for table_name in staging.names:
        if output.path(table_name).exists():
            output.path(table_name).rename(output.path(REPLACED, run_id, table_name))
        staging.path(table_name).rename(output.path(table_name))
