"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        self._system.mkdirs(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path.suffix(f"/{pattern}"))
            or ()
        ]

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a UTF-8 file. An existing file is never overwritten."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename_if_free(self, target: HadoopPath) -> bool:
        """Move this path to ``target`` in a single rename unless it exists, and return whether it succeeded."""
        self._system.mkdirs(target._path.getParent())
        return not target.exists() and self._system.rename(self._path, target._path)

    def rename(self, target: HadoopPath) -> None:
        """Like :meth:`rename_if_free`, but raise ``OSError`` on failure."""
        if not self.rename_if_free(target):
            raise OSError(f"{self.location} could not be renamed to {target.location}")
