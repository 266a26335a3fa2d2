"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class HadoopFolder:
    """A local, HDFS or object-store folder, accessed through the Hadoop FileSystem API with the session's config."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.path = os.fspath(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def create(self, name: str = "") -> None:
        """Create this folder, or a subfolder."""
        self._fs.mkdirs(self._entry(name))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted non-hidden entries of this folder or a subfolder, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._entry(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, by writing a temporary file and renaming it."""
        parent, separator, basename = name.rpartition("/")
        temp_path = self._entry(f"{parent}{separator}_{basename}")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.child(name)} was written by someone else")

    def move(self, source: str, target: str) -> None:
        """Move a subfolder, or resume an interrupted move, since renames may not be atomic on an object store."""
        if not self.has(source):
            return
        self._fs.mkdirs(self._entry(target).getParent())
        for basename in self.names(source) if self.has(target) else [""]:
            dest_path = f"{target}/{basename}"
            if not self.has(dest_path) and not self._fs.rename(
                self._entry(f"{source}/{basename}"), self._entry(dest_path)
            ):
                raise OSError(
                    f"could not move {self.child(source)} to {self.child(target)}"
                )

    def remove(self, name: str) -> None:
        self._fs.delete(self._entry(name), True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._entry(""))

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
