"""Batch and streaming readers for Parquet tables in a data directory or warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wardlight.functions.times import ALL_TIME, TimeRange
from wardlight.operators.joins import lookup_join
from wardlight.schemas import DAY_COLUMN, PARTITION_TYPES, TableSpec
from wardlight.storage import escape_glob
from wardlight.versions import REMOVALS, ROWS, WRITE_COLUMN, Version, VersionLog

# Fail on unreadable files: treating them as empty would give their hosts a perfect score.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def read_table(
    spark: SparkSession, base_dir: str, spec: TableSpec, period: TimeRange = ALL_TIME
) -> DataFrame:
    """Read a table's declared columns. A missing table raises instead of reading as empty.

    A warehouse table is read at its latest committed version, isolated from later writes.
    ``period`` filters the rows and prunes partitions if the table is partitioned by day.
    """
    version_log = VersionLog(spark, spec.path(base_dir))
    if not version_log.is_begun():
        df = (
            spark.read.schema(spec.ddl)
            .options(**STRICT_READ_OPTIONS)
            .parquet(spec.path(base_dir))
        )
    elif (version := version_log.current()).number:
        df = read_version(spark, base_dir, spec, version)
    else:
        raise AnalysisException(f"No write of {spec.path(base_dir)} has been completed")
    if period != ALL_TIME:
        df = df.filter(period.holds(spec.day_of))
        if DAY_COLUMN in df.columns:
            df = df.filter(period.touches_day(DAY_COLUMN))
    return df.select(*spec.columns)


def read_tables(
    spark: SparkSession, base_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables from one directory, in the order given."""
    return [read_table(spark, base_dir, spec) for spec in specs]


def read_version(
    spark: SparkSession, base_dir: str, spec: TableSpec, version: Version
) -> DataFrame:
    """Read a table version with its partition column, excluding rows deleted by later tombstones."""
    df = _read_layers(spark, base_dir, spec, version, ROWS, spec.columns)
    if any(layer.kind == REMOVALS for layer in version.layers):
        join_keys = [*version.removal_keys, spec.partition_column]
        grouped_tombstones = read_tombstones(spark, base_dir, spec, version).groupBy(
            *join_keys
        )
        latest_tombstones_df = grouped_tombstones.agg(
            F.max(WRITE_COLUMN).alias("_removed_by")
        )
        is_current = coalesce(col(WRITE_COLUMN) >= col("_removed_by"), lit(True))
        df = lookup_join(df, latest_tombstones_df, join_keys, "left").filter(is_current)
    return df.drop(WRITE_COLUMN, "_removed_by")


def read_tombstones(
    spark: SparkSession, base_dir: str, spec: TableSpec, version: Version
) -> DataFrame:
    """Read the keys deleted by a version's layers, with their partition and write columns."""
    return _read_layers(spark, base_dir, spec, version, REMOVALS, version.removal_keys)


def read_documents(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table like ``read_table``, with enough partitions to parse its text in parallel."""
    return ensure_min_partitions(read_table(spark, base_dir, spec))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure that newly read text input has at least one partition per core.

    Text compresses so well that a few files can take minutes to parse. Input with fewer splits
    than cores is therefore repartitioned; larger input is parsed without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def stream_table(
    spark: SparkSession,
    base_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an unversioned table, reading each new file once. Raise if the table is missing."""
    if VersionLog(spark, spec.path(base_dir)).is_begun():
        raise ValueError(
            f"{spec.path(base_dir)} is a warehouse table, whose files get replaced"
        )
    read_table(spark, base_dir, spec)
    reader = spark.readStream.schema(spec.ddl).options(
        **STRICT_READ_OPTIONS, recursiveFileLookup="true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    parent, _, name = spec.path(base_dir).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}").select(*spec.columns)


def _read_layers(
    spark: SparkSession,
    base_dir: str,
    spec: TableSpec,
    version: Version,
    kind: str,
    column_names: Iterable[str],
) -> DataFrame:
    column_types = {name: spec.columns[name] for name in column_names}
    column_types[WRITE_COLUMN] = "bigint"
    column_types[spec.partition_column] = PARTITION_TYPES[spec.partition_column]
    table_path = spec.path(base_dir)
    paths = [
        escape_glob(f"{table_path}/{layer.folder}")
        for layer in version.layers
        if layer.kind == kind
    ]
    if not paths:
        return spark.range(0).selectExpr(
            *[f"CAST(NULL AS {t}) AS {n}" for n, t in column_types.items()]
        )
    reader = spark.read.schema(", ".join(map(" ".join, column_types.items())))
    return reader.options(
        **STRICT_READ_OPTIONS, basePath=f"{table_path}/{kind}"
    ).parquet(*paths)
