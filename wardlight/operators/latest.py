"""Deduplication and top-N operators for selecting the first or latest records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from wardlight.operators.joins import lookup_join


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark also applies the one-row limit before the shuffle, so a hot key contributes at most one
    row per input partition.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ts",)
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values."""
    return first_per_key(df, keys, *map(desc, order_by))


def latest_snapshot(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ts",)
) -> DataFrame:
    """Return all rows tied for each key's greatest non-null ``order_by``, including duplicates.

    Uses an aggregate and a join instead of a ranking window, because the tied rows of one key
    may themselves be too many for one task.
    """
    if len(order_by) == 1:
        latest_df = df.groupBy(*keys).agg(F.max(order_by[0]).alias(order_by[0]))
    else:
        latest_df = latest_per_key(df.select(*keys, *order_by), keys, order_by)
    return lookup_join(df, latest_df, [*keys, *order_by], "left_semi")


def take_ordered(
    df: DataFrame, order_by: Sequence[str], limit: int | None
) -> DataFrame:
    """Return the first ``limit`` rows in ascending order, or all rows unsorted if it is None."""
    return df if limit is None else df.orderBy(*order_by).limit(limit)
