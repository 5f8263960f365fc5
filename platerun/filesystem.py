"""A minimal wrapper around the Hadoop FileSystem API.

Delete and rename operations are intentionally omitted.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")(location)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _class(self, name: str):
        return getattr(self._jvm, name)

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def is_file(self) -> bool:
        return self._storage.isFile(self._path)

    def create_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._storage.mkdirs(self._path)

    def child_names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        statuses = self._storage.listStatus(self._path)
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        listing = self._class("scala.Predef").genericWrapArray(paths).mkString("\n")
        return [line.rpartition("/")[2] for line in listing.splitlines()]

    def usage(self) -> tuple[int, int]:
        """Return the path's recursive file count and total size in bytes."""
        summary = self._storage.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()


def as_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or glob."""
    return f"{path[:-1]}[{path[-1]}]" if StoragePath(spark, path).is_file() else path
