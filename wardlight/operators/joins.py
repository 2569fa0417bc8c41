"""Join helpers for large inputs that have skewed keys or are expensive to shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType, TimestampType

BROADCAST_BYTES_SETTING = "spark.wardlight.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Estimated hash table size per row and per field, excluding variable-length values.
ROW_BYTES, FIELD_BYTES = 32, 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit.

    This triggers a Spark action, so ``df`` should already be materialized.
    """
    row_bytes = lit(ROW_BYTES + FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, TimestampType)):
            is_string_or_binary = isinstance(field.dataType, (StringType, BinaryType))
            value = (
                df[field.name]
                if is_string_or_binary
                else to_json(struct(df[field.name]))
            )
            row_bytes += coalesce(octet_length(value), lit(0))
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return estimated_bytes <= int(max_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limit; otherwise leave it to a shuffle join.

    Adaptive query execution (AQE) only switches to a broadcast join once the other side is being
    shuffled, which is too late if that side contains whole documents.
    """
    return broadcast(df) if fits_broadcast(df) else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose ``keys`` appear in ``keys_df``, using a broadcast semi-join.

    Returns ``df`` unfiltered if the keys are too large to broadcast. This only reduces the input
    to a later exact join, such as one that runs after documents are parsed into narrow rows.
    """
    keys_df = keys_df.select(*keys)
    if not fits_broadcast(keys_df):
        return df
    return df.join(broadcast(keys_df), list(keys), "left_semi").select(df.columns)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to a lookup table with few rows per key, allowing AQE skew handling.

    AQE only splits a skewed partition if both inputs come directly from a shuffle and no later
    step relies on the join's partitioning. Aggregating by ``keys`` just before or after the join
    silently prevents that. Adding a hash of the keys to the join key gives the join its own
    partitioning and lets it sort numbers instead of long strings. Spark still broadcasts
    ``lookup_df`` when it is small enough.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"The join keys {list(keys)} must have the same types on both sides"
        )
    key_hash = xxhash64(*keys)
    joined_df = df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), ["_route", *keys], how
    )
    lookup_columns = [
        name for name in joined_df.columns if name not in ("_route", *df.columns)
    ]
    return joined_df.select(*df.columns, *lookup_columns)


def upsert_range_partitioned(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    deletes_df: DataFrame | None = None,
) -> DataFrame:
    """Return ``updates_df`` plus the existing rows whose ``keys`` are neither updated nor deleted.

    A single shuffle both matches the rows and leaves them range-partitioned and sorted by
    ``keys``, ready to write; an anti-join would need a second shuffle. As in a join, null keys
    never match. All rows with the same key are processed by one task.
    """
    role = col("_role")
    df = existing_df.withColumn("_role", lit("old")).unionByName(
        updates_df.withColumn("_role", lit("new"))
    )
    if deletes_df is not None:
        tombstones_df = deletes_df.select(*keys, lit("mark").alias("_role"))
        df = df.unionByName(tombstones_df, allowMissingColumns=True)
    replaces_existing = role != "old"
    for key in keys:
        replaces_existing &= col(key).isNotNull()
    is_replaced = bool_or(replaces_existing).over(Window.partitionBy(*keys))
    flagged_df = df.repartitionByRange(*keys).withColumn("_replaced", is_replaced)
    should_keep = (role == "new") | ((role == "old") & ~col("_replaced"))
    return flagged_df.filter(should_keep).select(updates_df.columns)
