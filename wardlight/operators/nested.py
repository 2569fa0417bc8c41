"""Helpers for expanding nested values into rows and columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, posexplode, struct


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed documents, evaluating each exactly once per row.

    Predicate pushdown copies an ordinary column's expression into every pushed filter. Spark
    cannot do that with generator output, so the values are wrapped in a single-row generator.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def explode_with_position(
    df: DataFrame, array_col: Column | str, position_col: str, item_col: str
) -> DataFrame:
    """Explode ``array_col`` into ``item_col``, with the 1-based position in ``position_col``."""
    exploded_df = df.select("*", posexplode(array_col).alias(position_col, item_col))
    return exploded_df.withColumn(position_col, col(position_col) + 1)
