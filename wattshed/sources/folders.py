"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, rel_path: str) -> str:
        return f"{self.root}/{rel_path}"

    def relative(self, path: str) -> str:
        return path.removeprefix(f"{self.root}/")

    def has(self, rel_path: str) -> bool:
        return self._files.exists(self._path(self.path(rel_path)))

    def size(self) -> int:
        """Return the total size in bytes of all files under the root."""
        return self._files.getContentSummary(self._path(self.root)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_root = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.root)
        matches = self._files.globStatus(self._path(f"{escaped_root}/{pattern}")) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def create_text(self, rel_path: str, text: str = "") -> None:
        """Create a text file, failing if it already exists."""
        stream = self._files.create(self._path(self.path(rel_path)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, rel_path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{rel_path}.{uuid.uuid4().hex}.draft"
        self.create_text(temp_path, text)
        if self.has(rel_path) or not self._files.rename(
            self._path(self.path(temp_path)), self._path(self.path(rel_path))
        ):
            raise FileExistsError(f"another writer has published {self.path(rel_path)}")

    def read_text(self, rel_path: str) -> str:
        stream = self._files.open(self._path(self.path(rel_path)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
