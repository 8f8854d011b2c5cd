"""Directory listings and small JSON file I/O on any file system that Spark can access."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from matflow.errors import ConflictError


class ClusterPath:
    """A path resolved through the session's Hadoop configuration: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> ClusterPath:
        return ClusterPath(self._spark, f"{self._text}/{child}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves to the same location outside Spark."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def move_to(self, target: ClusterPath) -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise ConflictError(f"{self} could not be moved to {target}.")

    def read_json(self) -> dict:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, record: dict) -> None:
        self.create(
            json.dumps(record, indent=1, ensure_ascii=False, default=str).encode()
        )

    def create(self, content: bytes) -> None:
        """Create the file atomically. Raises `ConflictError` if it already exists."""
        folder, _, name = self._text.rpartition("/")
        temp_path = ClusterPath(self._spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path._path, self._path):
            temp_path.remove()
            raise ConflictError(f"Another job has already written {self}.")
