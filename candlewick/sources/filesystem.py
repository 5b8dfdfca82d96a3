"""File operations that Spark does not expose, implemented with the cluster's Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark can write to. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if the path has no scheme."""
        return self._system.makeQualified(self._locate("")).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of a subdirectory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(subdir))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def make(self, subdir: str) -> None:
        self._system.mkdirs(self._locate(subdir))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
