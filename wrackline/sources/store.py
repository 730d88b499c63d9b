"""A versioned store of Parquet tables with atomic multi-table commits.

Data files are append-only: each write goes to a new directory under ``<root>/data``. A JSON manifest
in ``<root>/versions`` lists the directories of every table, and readers use the latest manifest.
Publishing the manifest is therefore the commit point; a job that fails earlier has no effect on
readers or retries. A store supports a single writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrackline.functions.text import quoted
from wrackline.operators.frames import literal_table
from wrackline.operators.joins import lookup_join
from wrackline.sources.files import HadoopPath


class ConcurrentChangeError(RuntimeError):
    """Raised when another writer committed a version while this transaction was open."""


class Snapshot:
    """A read-only view of a store's tables at one version, isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._newest_version()
        manifest = (
            json.loads(self._listing(self.version).read_text()) if self.version else {}
        )
        self.notes: dict = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @property
    def names(self) -> list[str]:
        """The sorted names of all tables."""
        return sorted(self._tables)

    def schema(self, name: str) -> str:
        """Return a table's schema as a DDL string."""
        return self._entry(name)["schema"]

    def paths(self, name: str) -> list[str]:
        """Return a table's data directories."""
        return [f"{self.root}/data/{path}" for path in self._entry(name)["paths"]]

    def read(self, name: str, if_absent: str | None = None) -> DataFrame:
        """Read a table. If it is missing and ``if_absent`` provides a schema, return an empty DataFrame."""
        if name not in self._tables and if_absent is not None:
            return literal_table(self.spark, [], if_absent)
        return self._read_paths(name, self._entry(name)["paths"])

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by this version. They are never deleted automatically.

        They are safe to remove once no job is writing or still reading an earlier version.
        """
        referenced = {
            tuple(path.split("/")[:2])
            for table in self._tables.values()
            for path in table["paths"]
        }
        folders = HadoopPath(self.spark, f"{self.root}/data").find("*/[^_.]*")
        return [
            folder
            for folder in folders
            if tuple(folder.split("/")[-2:]) not in referenced
        ]

    def _read_paths(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(
            *[f"{self.root}/data/{path}" for path in paths]
        )

    def _listing(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/versions/{version:012}.json")

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Versions are consecutive from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._listing(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise LookupError(f"no table {name} has been published in {self.root}")
        return self._tables[name]


class Transaction(Snapshot):
    """The pending next version of a store. It reads its own writes; other readers see them after commit.

    Different tables may be written from different threads.
    """

    def clear(self) -> None:
        """Drop all tables and clear the metadata in ``notes``."""
        self._tables, self.notes = {}, {}

    def drop(self, *names: str) -> None:
        """Drop the given tables from the new version, if they exist."""
        for name in names:
            self._tables.pop(name, None)

    def create(self, name: str, schema: str) -> None:
        """Create an empty table, replacing any existing table with that name."""
        self._tables[name] = {"schema": schema, "paths": []}

    def new_folder(self, name: str, schema: str) -> str:
        """Register a new data directory for a table and return its path for the caller to write to."""
        folder = f"{name}/{uuid4().hex}"
        self._tables.setdefault(name, {"schema": schema, "paths": []})["paths"].append(
            folder
        )
        return f"{self.root}/data/{folder}"

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if needed."""
        df.write.parquet(self.new_folder(name, to_nullable_ddl(df)))

    def append_split(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to its ``target_table`` in one pass. ``columns_by_table`` lists each table's columns."""
        folder = uuid4().hex
        df.withColumn("table", target_table).write.partitionBy("table").parquet(
            f"{self.root}/data/{folder}"
        )
        for name, columns in columns_by_table.items():
            if name not in self._tables:
                self.create(name, to_nullable_ddl(df.select(*columns)))
            if HadoopPath(
                self.spark, f"{self.root}/data/{folder}/table={name}"
            ).exists():
                self._tables[name]["paths"].append(f"{folder}/table={name}")

    def append_and_read(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table and read them back from the new files. Empty input adds no files."""
        n_existing_paths = len(self.paths(name)) if name in self._tables else 0
        self.append_split(df, F.lit(name), {name: df.columns})
        return self._read_paths(name, self._entry(name)["paths"][n_existing_paths:])

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table with ``df``. Partitioned tables only support full overwrites."""
        self.create(name, to_nullable_ddl(df))
        df.write.parquet(
            self.new_folder(name, to_nullable_ddl(df)), partitionBy=partition_by
        )

    def merge(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        outdated: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, deleting the existing rows whose keys appear in ``outdated``.

        ``outdated`` defaults to ``df``. Only directories containing a matching key are rewritten.
        Both DataFrames are evaluated more than once and should be backed by files.
        """
        if name in self._tables and self.paths(name):
            # Wrap composite keys in a struct so that the join is null-safe.
            join_key = (F.struct(*keys) if len(keys) > 1 else F.col(keys[0])).alias(
                "_key"
            )
            outdated = (df if outdated is None else outdated).select(join_key)
            folder = F.regexp_extract(
                "_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1
            ).alias("_folder")
            matches = lookup_join(
                self.read(name).select(join_key, folder),
                outdated,
                ["_key"],
                "left_semi",
                stored=True,
            )
            affected_folders = {
                row[0] for row in matches.select("_folder").distinct().collect()
            }
            if affected_folders:
                existing_rows = self._read_paths(name, sorted(affected_folders)).select(
                    "*", join_key
                )
                df = df.unionByName(
                    lookup_join(
                        existing_rows, outdated, ["_key"], "left_anti", stored=True
                    ).drop("_key")
                )
                self._tables[name]["paths"] = sorted(
                    set(self._entry(name)["paths"]) - affected_folders
                )
        self.append(name, df)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by small appends. Spark's reader combines small files into partitions."""
        if len(self.paths(name)) > 1:
            self.replace(name, self.read(name))

    def publish(self) -> None:
        """Commit all writes atomically."""
        manifest = {"notes": self.notes, "tables": self._tables}
        staging_path = HadoopPath(self.spark, f"{self.root}/draft-{uuid4().hex}.json")
        staging_path.write_text(json.dumps(manifest, indent=1))
        if not staging_path.rename_if_free(self._listing(self.version + 1)):
            raise ConcurrentChangeError(
                f"{self.root} has changed since version {self.version}"
            )


@contextmanager
def changing(spark: SparkSession, root: str) -> Iterator[Transaction]:
    """Open a transaction on the store at ``root`` and commit it if the block exits without an error."""
    transaction = Transaction(spark, root)
    yield transaction
    transaction.publish()


def to_nullable_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string with all columns nullable."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in df.dtypes)
