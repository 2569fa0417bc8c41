"""Upserts, partition overwrites and exactly-once appends on partitioned Parquet tables.

Each change is written to new folders and then committed as a new table version, so it is atomic and
retried tasks can reread their input. All merges are idempotent. A table supports one writer at a
time; a concurrent writer fails without changing the table.

Batch jobs use copy-on-write: they rewrite the affected day partitions, so reads remain plain scans.
Streaming jobs, and all changes to tables bucketed by key, use merge-on-read: they add a layer with
only the changed rows and keys. Layers are compacted once the newer ones together reach the size of
an older one, which keeps both write amplification and the layer count per partition logarithmic.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from wardlight.functions.times import utc_day
from wardlight.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    upsert_range_partitioned,
)
from wardlight.schemas import TableSpec
from wardlight.session import checkpoint, new_work_path, run_concurrently
from wardlight.sources.tables import read_tombstones, read_table, read_version
from wardlight.storage import Location
from wardlight.versions import REMOVALS, ROWS, WRITE_COLUMN, Layer, Version, VersionLog

log = logging.getLogger(__name__)

# The bucket count does not limit parallelism: many tasks write a large bucket, one file each.
KEY_BUCKETS = 4
# Limit on the keys pushed down to the Parquet reader, which uses them to skip non-matching pages.
MAX_PUSHDOWN_KEYS = 1000
# Compaction waits until at least this many writes can be merged at once.
MIN_MERGED_WRITES = 4
# An import skips the shuffle if it yields this few files per partition, or files of this many rows.
FEW_FILES, LARGE_FILE_ROWS = 16, 50_000

# Keys are random strings, which Snappy cannot compress. A codec set on the session takes priority.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"

Partition = date | int | None


@dataclass(frozen=True)
class Warehouse:
    """A folder of tables that any report can read in the same way as a data folder."""

    spark: SparkSession
    root: str
    in_layers: bool = False
    imports: Mapping[str, Future] = field(default_factory=dict)
    """In-progress imports by table name. Accessing a table blocks until its import finishes."""

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root``, or a new one in the cluster's shared folder."""
        return cls(spark, str(root) if root else new_work_path(spark, "warehouse"))

    def layered(self) -> Warehouse:
        """Return this warehouse in merge-on-read mode, so small writes avoid partition rewrites."""
        return replace(self, in_layers=True)

    def table(self, spec: TableSpec) -> Table:
        """Return the writable table for ``spec``, which is created on first write."""
        return Table(self, self._ready(spec))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table, which must exist."""
        return read_table(self.spark, self.root, self._ready(spec))

    def read_or(self, data_dir: str, spec: TableSpec) -> DataFrame:
        """Read a table from the warehouse if it exists, falling back to ``data_dir``."""
        exists = (
            VersionLog(self.spark, self._ready(spec).path(self.root)).current().number
            > 0
        )
        return read_table(self.spark, self.root if exists else data_dir, spec)

    def unused_folders(self) -> list[str]:
        """List folders of superseded, failed and running writes. The library never deletes them."""
        root = Location(self.spark, self.root)
        tables = [
            VersionLog(self.spark, root.child(name).path)
            for name in root.find("*.parquet")
        ]
        return [folder for table in tables for folder in table.unused_folders()]

    def _ready(self, spec: TableSpec) -> TableSpec:
        if spec.name in self.imports:
            self.imports[spec.name].result()
        return spec


class Table:
    """A warehouse table. Methods that merge rows return the number of rows written."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.path = spec.path(warehouse.root)
        self._root = warehouse.root
        self._in_layers = warehouse.in_layers or not spec.day_of
        self._column = spec.partition_column
        self._levels = [*spec.folders, self._column]
        self._log = VersionLog(self.spark, self.path)
        if self._log.folder.is_file() or self._log.folder.find("[^_.]*"):
            raise ValueError(
                f"{self.path} is no warehouse table; import it into a new warehouse"
            )

    def create_if_absent(self) -> None:
        """Create an empty table if none exists, so it can be read before any rows are written."""
        if not self._log.current().number:
            self._log.commit(Version(1))

    def has_partitions(self) -> bool:
        """Return whether the table has any data files."""
        return bool(self._log.current().layers)

    def read(self) -> DataFrame:
        """Read all rows. Raises if the table has never been written."""
        return read_table(self.spark, self._root, self.spec)

    def read_or_empty(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has never been written."""
        return self._read(self._log.current()).select(*self.spec.columns)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given day or bucket partitions without listing or opening other files."""
        return self._read(self._log.current().within(partitions)).select(
            *self.spec.columns
        )

    def partition_sizes(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df`` in each day or bucket partition."""
        return dict(df.groupBy(self._partition()).count().collect())

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions covered by ``df``."""
        return self.read_partitions(
            self.partition_sizes(df) if self.has_partitions() else []
        )

    def read_matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read existing rows that match ``df`` on ``keys``, within the partitions it covers."""
        candidates = self._near(self._log.current(), df, keys).select(
            *self.spec.columns
        )
        return lookup_join(candidates, df.select(*keys).distinct(), keys, "left_semi")

    def overwrite_partitions(
        self, df: DataFrame, sort_by: Sequence[str] = (), gather: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        With ``sort_by``, each file holds one sorted range of those columns. This is slower to
        write, but lets lookups use Parquet statistics instead of an index. If neither ``sort_by``
        nor ``gather`` is set, the rows are written without a shuffle, as in ``append``.
        """
        base = self._log.current()
        df = self._laid_out(df)
        sort_cols = [*self._levels, *sort_by]
        if sort_by:
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        elif gather:
            df = self._gathered(df)
        added = self._write(base, {ROWS: df})
        partitions = {layer.partition for layer in added}
        self._commit(
            base,
            added,
            [layer for layer in base.layers if layer.partition in partitions],
        )

    def load_once(self, df: DataFrame, from_files: bool = False) -> None:
        """Run the initial load, unless the table already has a committed version.

        Set ``from_files`` when ``df`` is file-backed and therefore cheap to scan twice. It is then
        written without a shuffle, unless a count shows that this would create many small files.
        """
        if not self._log.current().number:
            needs_rebalance = (
                not from_files or self._in_layers or self._is_scattered(df)
            )
            self.overwrite_partitions(df, gather=needs_rebalance)

    def upsert(self, df: DataFrame) -> int:
        """Upsert rows by table key. Nulls overwrite existing values, and keys must be unique."""
        return self.replace(df, self.spec.key)

    def replace(
        self, df: DataFrame, keys: Sequence[str], also_clear: DataFrame | None = None
    ) -> int:
        """Write ``df``, replacing existing rows with the same ``keys`` in the same partition.

        In a table partitioned by day, this replaces all of a key's rows for that day. Existing rows
        that match ``also_clear`` are deleted in the same way, even if they have no replacement.
        """
        base = self._log.current()
        if not base.layers:
            return self._fill(base, df)
        return self._merge(base, checkpoint(self._laid_out(df)), keys, also_clear)

    def replace_if_newer(
        self, df: DataFrame, keys: Sequence[str], version: Sequence[str]
    ) -> int:
        """Like ``replace``, but replace a key's rows only if the incoming ``version`` is greater.

        Existing rows whose first ``version`` column is null are treated as older than any others.
        """
        base = self._log.current()
        if not base.layers:
            return self._fill(base, df)
        df = checkpoint(self._laid_out(df))
        existing = self._near(base, df, keys).dropna(subset=version[0])
        if not self._in_layers and existing.isEmpty():
            return self._merge(base, df, keys)
        join_keys = [*keys, self._column]
        max_versions = existing.groupBy(*join_keys).agg(
            F.max(struct(*version)).alias("_held")
        )
        is_newer = col("_held").isNull() | (struct(*version) > col("_held"))
        updates = (
            lookup_join(df, max_versions, join_keys, "left")
            .filter(is_newer)
            .drop("_held")
        )
        return self._merge(base, checkpoint(updates), keys)

    def append(self, df: DataFrame, gather: bool = True) -> None:
        """Append ``df`` without checking for duplicates. This is the only non-idempotent write.

        With ``gather=False`` there is no shuffle, and each task writes one file per partition.
        """
        base, df = self._log.current(), self._laid_out(df)
        self._commit(
            base, self._write(base, {ROWS: self._gathered(df) if gather else df})
        )

    def append_missing(self, df: DataFrame) -> int:
        """Append only the rows whose key is not already in the table."""
        key = list(self.spec.key)
        return self._append_rest(
            df, key, lambda new, stored: new.join(stored, key, "left_anti")
        )

    def append_keeping_old(self, df: DataFrame) -> int:
        """Append keyless rows, preserving duplicates but subtracting copies already stored."""
        return self._append_rest(df, [], lambda new, stored: new.exceptAll(stored))

    def _append_rest(
        self,
        df: DataFrame,
        keys: Sequence[str],
        exclude_existing: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> int:
        base = self._log.current()
        if not base.layers:
            return self._fill(base, df)
        df = checkpoint(self._laid_out(df))
        inserts = exclude_existing(df, self._near(base, df, keys).select(df.columns))
        return self._merge(base, checkpoint(inserts))

    def _fill(self, base: Version, df: DataFrame) -> int:
        """Write ``df`` directly to an empty table, where no merge is needed."""
        self._commit(
            base, self._write(base, {ROWS: self._gathered(self._laid_out(df))})
        )
        return self._report(self.read().count())

    def _merge(
        self,
        base: Version,
        df: DataFrame,
        keys: Sequence[str] = (),
        also_clear: DataFrame | None = None,
    ) -> int:
        """Merge ``df`` with the layers being rewritten, dropping rows superseded on ``keys``."""
        row_counts = self.partition_sizes(df)
        partitions, delete_keys, extra_deletes = (
            set(row_counts),
            self._scope(df, keys),
            None,
        )
        if also_clear is not None:
            partitions |= self.partition_sizes(also_clear).keys()
            extra_deletes = self._scope(also_clear, keys)
            delete_keys = delete_keys.unionByName(extra_deletes)
        if not partitions:
            return self._report(0)

        to_rewrite = base.within(partitions)
        if self._in_layers and (not keys or base.removal_keys in ((), tuple(keys))):
            base = base._replace(removal_keys=tuple(keys) or base.removal_keys)
            to_rewrite = base._replace(
                layers=_select_layers_to_compact(to_rewrite.layers)
            )
        elif not keys:
            to_rewrite = base._replace(layers=())
        if not to_rewrite.layers:
            merged = self._gathered(df)
        elif self._in_layers or fits_broadcast(delete_keys):
            existing = self._read(to_rewrite)
            deletes = (
                delete_keys.distinct() if self._in_layers else broadcast(delete_keys)
            )
            existing = (
                lookup_join(existing, deletes, delete_keys.columns, "left_anti")
                if keys
                else existing
            )
            merged = self._gathered(df.unionByName(existing))
        else:
            merged = upsert_range_partitioned(
                self._read(to_rewrite), df, [self._column, *keys], extra_deletes
            )
        outputs = {ROWS: merged}

        # Tombstones are only needed in partitions that retain older layers.
        retained = base._replace(
            layers=tuple(set(base.layers) - set(to_rewrite.layers))
        )
        layered_partitions = [
            value for value in partitions if retained.within([value]).layers
        ]
        if layered_partitions and base.removal_keys:
            tombstones = read_tombstones(
                self.spark, self._root, self.spec, to_rewrite
            ).drop(WRITE_COLUMN)
            tombstones = tombstones.unionByName(delete_keys) if keys else tombstones
            required = tombstones.filter(
                col(self._column).isin(layered_partitions)
            ).distinct()
            outputs[REMOVALS] = self._gathered(required)
        self._commit(base, self._write(base, outputs), to_rewrite.layers)
        return self._report(sum(row_counts.values()))

    def _write(self, base: Version, outputs: Mapping[str, DataFrame]) -> list[Layer]:
        """Stage each output in new folders, which are invisible to readers until committed."""
        write_id = base.new_write_id()
        codec = self.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)

        def write_layers(kind: str) -> list[Layer]:
            folder = self._log.folder.child(f"{kind}/{WRITE_COLUMN}={write_id}")
            writer = outputs[kind].write.option("compression", codec)
            writer.partitionBy(*self._levels).parquet(folder.path)
            partitions = folder.find(self._partition_pattern())
            return [
                Layer(kind, write_id, name, folder.child(name).size())
                for name in partitions
            ]

        results = run_concurrently(
            self.spark, [partial(write_layers, kind) for kind in outputs]
        )
        return [layer for layers in results for layer in layers]

    def _commit(
        self, base: Version, added: list[Layer], replaced: Sequence[Layer] = ()
    ) -> None:
        if added or replaced or not base.number:
            layers = (*sorted(set(base.layers) - set(replaced)), *added)
            self._log.commit(Version(base.number + 1, layers, base.removal_keys))

    def _read(self, version: Version) -> DataFrame:
        return read_version(self.spark, self._root, self.spec, version)

    def _near(self, base: Version, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a superset of the existing rows that match ``df`` on partition and ``keys``."""
        existing = self._read(base.within(self.partition_sizes(df)))
        if not (self._in_layers and keys):
            return existing
        if self.spec.columns[keys[0]] == "string":
            values = [
                value
                for (value,) in df.select(keys[0]).distinct().take(MAX_PUSHDOWN_KEYS)
            ]
            if len(values) < MAX_PUSHDOWN_KEYS:
                existing = existing.filter(col(keys[0]).isin(values))
        return prefilter_by_keys(existing, df, keys)

    def _is_scattered(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle would create too many small files."""
        file_keys = df.select(
            spark_partition_id(), self._partition().alias(self._column)
        )
        file_sizes = file_keys.groupBy(file_keys.columns).count().groupBy(self._column)
        stats = file_sizes.agg(
            F.count("*").alias("files"), F.sum("count").alias("rows")
        ).collect()
        max_files = sum(max(FEW_FILES, stat.rows // LARGE_FILE_ROWS) for stat in stats)
        return sum(stat.files for stat in stats) > max_files

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get few files and large ones are split across tasks."""
        rebalanced = df.hint("rebalance", *self._levels)
        if self._in_layers and self.spec.key and self.spec.key[0] in df.columns:
            return rebalanced.sortWithinPartitions(*self._levels, self.spec.key[0])
        return rebalanced

    def _report(self, row_count: int) -> int:
        log.info("%s: wrote %d rows", self.spec.name, row_count)
        return row_count

    def _partition(self) -> Column:
        time_col = self.spec.day_of
        if time_col is None:
            return pmod(xxhash64(*self.spec.key), lit(KEY_BUCKETS)).cast("int")
        return (
            col(time_col)
            if self.spec.columns[time_col] == "date"
            else utc_day(time_col)
        )

    def _partition_pattern(self) -> str:
        return "/".join(f"{column}=*" for column in self._levels)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        ]
        return df.selectExpr(*casts).withColumn(self._column, self._partition())

    def _scope(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.select(*keys, self._partition().alias(self._column))


def _select_layers_to_compact(layers: Sequence[Layer]) -> tuple[Layer, ...]:
    """Select the layers to compact in each partition.

    The selection starts at the oldest write that is no larger than all newer writes combined and
    includes every later write. It must span at least ``MIN_MERGED_WRITES`` writes.
    """
    sizes_by_partition: dict[str, Counter] = defaultdict(Counter)
    for layer in layers:
        sizes_by_partition[layer.partition][layer.write_id] += layer.size
    start_write_ids = {}
    for partition, write_sizes in sizes_by_partition.items():
        newer_size = 0
        for count, write_id in enumerate(sorted(write_sizes, reverse=True), 1):
            if count >= MIN_MERGED_WRITES and write_sizes[write_id] <= newer_size:
                start_write_ids[partition] = write_id
            newer_size += write_sizes[write_id]
    eligible = [layer for layer in layers if layer.partition in start_write_ids]
    return tuple(
        layer
        for layer in eligible
        if layer.write_id >= start_write_ids[layer.partition]
    )
