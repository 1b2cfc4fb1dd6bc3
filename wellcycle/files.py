"""Small-file I/O on any Hadoop-compatible file system, using the Spark session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# Writer options for many small files. By default, Hadoop adds a hidden checksum file for each on local or mounted paths.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.system = self.path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as Spark reports it: absolute and including the URI scheme."""
        return self.system.makeQualified(self.path(path)).toString().rstrip("/")

    def mounted(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is not on a local or mounted file system."""
        scheme, _, local_path = self.qualified(path).partition(":")
        return local_path if scheme == "file" else None

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self.system.exists(self.path(path))

    def names(self, pattern: str) -> Iterator[str]:
        """Return the names of the files matching a glob pattern, in descending sort order."""
        return (
            status.getPath().getName()
            for status in reversed(self.system.globStatus(self.path(pattern)) or ())
        )

    def read(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        with closing(self.system.open(self.path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, path: str, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self.path(f"{path}.{uuid.uuid4().hex}.pending")
        with closing(self.system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self.system.rename(temp_path, self.path(path)):
            raise OSError(f"could not create {path}")
