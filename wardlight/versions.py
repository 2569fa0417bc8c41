"""The pointer that says which folders make up a warehouse table.

Every write goes to new folders, ``_rows/write_id=N/<partition>``, and becomes visible when one
small file, ``_versions/<number>.json``, appears and lists them. Readers follow the newest such
file, so they see a write wholly or not at all, and a failed write needs no repair. A write may also
leave keys in ``_removals/write_id=N/<partition>``, which hide those keys' rows of earlier writes.
"""

from __future__ import annotations

import json
import secrets
from bisect import bisect_left
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from wardlight.storage import Location

ROWS = "_rows"
REMOVALS = "_removals"
VERSIONS = "_versions"
WRITE_COLUMN = "write_id"

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Layer(NamedTuple):
    """The rows or tombstones that a single write added to one partition."""

    kind: str
    write_id: int
    partition: str
    size: int

    @property
    def folder(self) -> str:
        """The layer's directory, relative to the table root."""
        return f"{self.kind}/{WRITE_COLUMN}={self.write_id}/{self.partition}"


class Version(NamedTuple):
    """A table snapshot. Version 0 represents a table with no committed writes."""

    number: int = 0
    layers: tuple[Layer, ...] = ()
    removal_keys: tuple[str, ...] = ()

    def within(self, partition_values: Iterable[object]) -> Version:
        """Return this snapshot pruned to the given date or bucket partitions."""
        names = {
            NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        selected = [
            layer
            for layer in self.layers
            if layer.partition.rpartition("=")[2] in names
        ]
        return self._replace(layers=tuple(selected))

    def new_write_id(self) -> int:
        """Generate an ID above all committed IDs, randomized to avoid reusing a failed write's."""
        return (self.number + 1) << 32 | secrets.randbits(32)


class VersionLog:
    """The commit log of the table stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def is_begun(self) -> bool:
        """Return whether any write to this table has started, including failed writes."""
        marker_dirs = map(self.folder.child, [VERSIONS, ROWS])
        return not self.folder.is_file() and any(
            marker.exists() for marker in marker_dirs
        )

    def current(self) -> Version:
        """Return the latest committed version.

        Version numbers are contiguous, so exponential search finds it without a directory listing.
        """
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound)
        latest = (
            bisect_left(candidates, True, upper_bound // 2 + 1, key=self._is_missing)
            - 1
        )
        if not latest:
            return Version()
        number, layers, removal_keys = json.loads(self._file(latest).read_bytes())
        return Version(number, tuple(map(Layer._make, layers)), tuple(removal_keys))

    def commit(self, version: Version) -> None:
        """Commit a version atomically. Fails if another writer has committed the same number."""
        temp_file = self.folder.child(f"{VERSIONS}/draft-{secrets.token_hex(8)}")
        temp_file.write_bytes(json.dumps(version).encode())
        temp_file.rename_to(self._file(version.number))

    def unused_folders(self) -> list[str]:
        """Return the paths of partition directories not referenced by the current version."""
        referenced = {layer.folder for layer in self.current().layers}
        depth = max((folder.count("/") for folder in referenced), default=1)
        existing = self.folder.find(f"{{{ROWS},{REMOVALS}}}" + "/*=*" * depth)
        return [
            f"{self.folder.path}/{folder}"
            for folder in existing
            if folder not in referenced
        ]

    def _file(self, number: int) -> Location:
        return self.folder.child(f"{VERSIONS}/{number}.json")

    def _is_missing(self, number: int) -> bool:
        return not self._file(number).exists()
