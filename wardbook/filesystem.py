"""Basic file and directory operations on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopPath:
    """A local, HDFS or object store path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self.hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self.filesystem = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including scheme and host."""
        return self.filesystem.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.filesystem.getContentSummary(self.hadoop_path).getLength()

    def make_folder(self) -> None:
        self.filesystem.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self.filesystem.listStatus(self.hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def entries(self) -> Iterator[tuple[str, bool]]:
        """Yield ``(name, is_directory)`` for each entry, paging through the listing lazily."""
        statuses = self.filesystem.listStatusIterator(self.hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), status.isDirectory()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        statuses = self.filesystem.globStatus((self / pattern).hadoop_path) or []
        return sorted(status.getPath().toString() for status in statuses)

    def folders_of(self, pattern: str) -> list[str]:
        """Return the parent directory of each path that matches a glob pattern."""
        return [path.rpartition("/")[0] for path in self.matches(pattern)]

    def read_text(self) -> str:
        stream = self.filesystem.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by renaming a temporary file. The target must not exist."""
        temp_path = HadoopPath(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self.filesystem.create(temp_path.hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self.filesystem.rename(
            temp_path.hadoop_path, self.hadoop_path
        ):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )
