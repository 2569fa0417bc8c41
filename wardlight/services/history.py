"""Import and downsample history tables, and report statistics on their daily partitions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    xxhash64,
)

from wardlight.functions.numbers import nan_to_null
from wardlight.functions.times import TimeRange, utc_day
from wardlight.plans.targets import select_targets
from wardlight.schemas import (
    DAY_COLUMN,
    GOSSIP_PEERS,
    HISTORY_TABLES,
    HOST,
    TRACED_HISTORY,
    VALIDATORS_STATE,
    TableSpec,
)
from wardlight.session import cached, in_background, run_concurrently
from wardlight.sinks.tables import Table, Warehouse
from wardlight.sources.tables import read_table

# Approximate number of rows per downsampling task, regardless of table size.
ROWS_PER_TASK = 500_000
# A 1-in-N sample of subjects is checked first, which finds most days that need downsampling.
SUBJECT_SAMPLE_SIZE = 64


def import_history(
    data_dir: str,
    warehouse: Warehouse,
    tables: Sequence[TableSpec] = HISTORY_TABLES,
    clean: bool = True,
) -> None:
    """Initialize warehouse tables from ``data_dir``, skipping tables that already exist.

    Legacy state rows use NaN for a missing skip rate. ``clean`` converts it to null, as in new rows.
    """

    def import_table(spec: TableSpec) -> None:
        df = read_table(warehouse.spark, data_dir, spec)
        if clean and "skip_rate" in spec.columns:
            df = df.withColumn("skip_rate", nan_to_null("skip_rate"))
        warehouse.table(spec).load_once(df, from_files=True)

    run_concurrently(warehouse.spark, [partial(import_table, spec) for spec in tables])


@contextmanager
def starting_from(
    data_dir: str, warehouse: Warehouse, spec: TableSpec
) -> Iterator[Warehouse]:
    """Yield the warehouse while ``import_history`` loads one table in the background."""
    run_import = partial(import_history, data_dir, warehouse, [spec])
    with in_background(warehouse.spark, run_import) as pending_import:
        yield replace(warehouse, imports={spec.name: pending_import})


def get_current_targets(
    data_dir: str, warehouse: Warehouse, limit: int | None = None
) -> DataFrame:
    """Select targets from the warehouse's peer and state tables, falling back to ``data_dir``."""
    peers, state = (
        warehouse.read_or(data_dir, spec) for spec in (GOSSIP_PEERS, VALIDATORS_STATE)
    )
    return select_targets(peers, state, limit)


def copy_history_tables(
    data_dir: str, warehouse: Warehouse, sort: bool = False
) -> None:
    """Copy history tables unchanged from ``data_dir``, overwriting matching warehouse partitions.

    ``sort`` orders each daily partition by identity to enable data skipping on identity lookups.
    Passing the warehouse root as ``data_dir`` also compacts the small files left by appends.
    """

    def copy_table(spec: TableSpec) -> None:
        df = read_table(warehouse.spark, data_dir, spec)
        warehouse.table(spec).overwrite_partitions(
            df, [_get_identity_column(spec), "ts"] if sort else []
        )

    run_concurrently(
        warehouse.spark, [partial(copy_table, spec) for spec in TRACED_HISTORY]
    )


def downsample_history(warehouse: Warehouse, cutoff: date) -> None:
    """Retain only each subject's last snapshot per day before ``cutoff`` and archive the rest.

    A subject is an identity in the snapshot tables and a host in the others. Only partitions with
    rows to archive are rewritten. The archive is written first and skips existing rows, so an
    interrupted run loses no data and a retry creates no duplicates.

    The affected partitions are shuffled once, and both writes reuse that partitioning.
    """
    before_cutoff = TimeRange(until=datetime.combine(cutoff, time.min))

    def downsample_table(spec: TableSpec) -> None:
        table = warehouse.table(spec)
        archive = warehouse.table(get_archive_spec(spec))
        candidates = read_table(warehouse.spark, warehouse.root, spec, before_cutoff)
        days = _find_days_with_multiple_snapshots(
            candidates, _get_subject_columns(spec)
        )
        if not days:
            archive.create_if_absent()
            return
        with cached(_with_last_snapshot_time(table, days)) as df:
            is_superseded = col("ts") < col("_closing")
            if archive.read_partitions(days).isEmpty():
                archive.append(df.filter(is_superseded), gather=False)
            else:
                archive.append_keeping_old(df.filter(is_superseded))
            sort_by, repartition = (), False
            table.overwrite_partitions(df.filter(~is_superseded), sort_by, repartition)

    run_concurrently(
        warehouse.spark, [partial(downsample_table, spec) for spec in TRACED_HISTORY]
    )


def get_archive_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of the archive table that stores rows removed by downsampling."""
    return replace(spec, name=f"{spec.name}_archive")


def describe_partitions(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct identity count and time range per history table and day."""
    tables = {
        spec.name: (warehouse.read(spec), [_get_identity_column(spec)])
        for spec in HISTORY_TABLES
    }
    return _group_by_table_and_day(tables).agg(
        count("*").alias("row_count"),
        count_distinct(col("who")[0]).alias("identities"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def describe_retention(warehouse: Warehouse) -> DataFrame:
    """Summarize the retained and archived rows per history table and day."""

    def read_with_archive(spec: TableSpec) -> DataFrame:
        retained = warehouse.read(spec)
        archived = warehouse.read(get_archive_spec(spec))
        return retained.withColumn("kept", lit(True)).union(
            archived.withColumn("kept", lit(False))
        )

    is_retained = col("kept")
    grouped = _group_by_table_and_day(
        {
            spec.name: (read_with_archive(spec), _get_subject_columns(spec))
            for spec in HISTORY_TABLES
        },
        "kept",
    )
    return grouped.agg(
        count_if(is_retained).alias("kept_rows"),
        count_if(~is_retained).alias("archived_rows"),
        count_distinct(when(is_retained, col("who"))).alias("subjects"),
        F.min(when(is_retained, col("ts"))).alias("first_kept_ts"),
        F.max(when(~is_retained, col("ts"))).alias("last_archived_ts"),
    )


def _find_days_with_multiple_snapshots(
    df: DataFrame, subject_cols: Sequence[str]
) -> list[date]:
    """Return the days on which any subject has multiple snapshots.

    A sample of subjects identifies most of these days, so only the rest need a full scan.
    Subjects are compared by hash; collisions can cause false positives but never false negatives.
    """
    hashed = df.select(
        xxhash64(*subject_cols).alias("who"), utc_day("ts").alias("day"), "ts"
    )

    def find_days(subset: DataFrame) -> list[date]:
        flagged = subset.groupBy("who", "day").agg(
            (F.min("ts") < F.max("ts")).alias("is_crowded")
        )
        return [
            day
            for (day,) in flagged.filter("is_crowded")
            .select("day")
            .distinct()
            .collect()
        ]

    days_from_sample = find_days(hashed.filter(col("who") % SUBJECT_SAMPLE_SIZE == 0))
    return days_from_sample + find_days(
        hashed.filter(~col("day").isin(days_from_sample))
    )


def _with_last_snapshot_time(table: Table, days: Sequence[date]) -> DataFrame:
    """Read ``days``, range-partition by day and subject, and add each group's latest timestamp."""
    df = table.read_partitions(days)
    keys = [DAY_COLUMN, *_get_subject_columns(table.spec)]
    parallelism = table.spark.sparkContext.defaultParallelism
    num_partitions = max(min(parallelism, len(days)), df.count() // ROWS_PER_TASK)
    partitioned = df.withColumn(DAY_COLUMN, utc_day("ts")).repartitionByRange(
        num_partitions, *keys
    )
    latest_ts = F.max("ts").over(Window.partitionBy(*keys))
    return partitioned.sortWithinPartitions(*keys, "ts").withColumn(
        "_closing", latest_ts
    )


def _group_by_table_and_day(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]], *extra_cols: str
) -> GroupedData:
    """Union the tables and group by table name and day, with key columns in the ``who`` array."""
    dfs = [
        df.select(
            lit(name).alias("table_name"), array(*keys).alias("who"), "ts", *extra_cols
        )
        for name, (df, keys) in tables.items()
    ]
    return reduce(DataFrame.union, dfs).groupBy(
        "table_name", utc_day("ts").alias(DAY_COLUMN)
    )


def _get_identity_column(spec: TableSpec) -> str:
    return "identity_key" if "identity_key" in spec.columns else "identity_pubkey"


def _get_subject_columns(spec: TableSpec) -> Sequence[str]:
    return [_get_identity_column(spec)] if "ts" in spec.key else HOST
