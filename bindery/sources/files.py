"""File utilities built on the Hadoop FileSystem API, so they work with any cluster storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._folder = self._files.makeQualified(hadoop_path)
        self.path: str = self._folder.toString()

    def _child(self, name: str):
        return self._new_path(self._folder, name)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._folder)

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with the given name."""
        return self._files.exists(self._child(name))

    def size_in_bytes(self) -> int:
        """Return the total size of all files in the directory, including subdirectories."""
        return self._files.getContentSummary(self._folder).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to the directory."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return [
            entry.getPath().toString().removeprefix(f"{self.path}/")
            for entry in matches
        ]

    def last(self, pattern: str) -> str | None:
        """Return the name that sorts last among the glob matches, or None if there are none."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically via rename; raise ``FileExistsError`` if it exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def child_until_exit(self, prefix: str) -> str:
        """Create an empty subdirectory that is deleted when the application exits."""
        subdir = self._new_child(prefix)
        self._files.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create an empty subdirectory that is deleted when the context exits."""
        subdir = self._new_child(prefix)
        try:
            yield subdir.toString()
        finally:
            self._files.delete(subdir, True)

    def _new_child(self, prefix: str):
        subdir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(subdir)
        return subdir
