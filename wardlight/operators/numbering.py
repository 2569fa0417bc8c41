"""Consecutive global row numbers without moving all data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from wardlight.session import get_shuffle_partitions, materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with a 0-based row number in the given sort order.

    The rows are range-partitioned, sorted and materialized. Only partition sizes are collected to
    the driver. Ties share a partition, so ``order_by`` should end with a high-cardinality column.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = from_json(lit(str(list(offsets))), "array<long>")[partition_id]
    return indexed_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )
