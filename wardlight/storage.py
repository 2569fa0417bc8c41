"""Helpers for small files and directories on any file system that Spark supports."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``path``."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


class Location:
    """A file or directory accessed through the Spark session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._target = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._target.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Location:
        """Return the location of ``name`` within this directory."""
        child = object.__new__(Location)
        child.path, child._files = f"{self.path}/{name}", self._files
        child._target = self._target.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._target)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._files.isFile(self._target)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._target).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        matches = self._files.globStatus(self._target.suffix(f"/{pattern}")) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def create_until_exit(self) -> None:
        """Create a new temporary directory at this path, deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._target)
        self._files.deleteOnExit(self._target)

    def read_bytes(self) -> bytes:
        """Return the contents of this file."""
        stream = self._files.open(self._target)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, raising if it already exists."""
        stream = self._files.create(self._target, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename_to(self, destination: Location) -> None:
        """Rename this file, raising if the destination exists or the rename fails."""
        if destination.exists() or not self._files.rename(
            self._target, destination._target
        ):
            raise FileExistsError(destination.path)
