"""Skew-tolerant window functions over ordered groups of any size.

A standard window sends all rows for a key to one task. ``OrderedGroups`` splits oversized groups
into consecutive slices, evaluates the window within each slice, and carries values across slice
boundaries using a one-row summary per slice. The result is identical to that of a standard
window, regardless of where the boundaries fall.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    lag,
    last,
    lit,
    max_by,
    min_by,
    named_struct,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardlight.operators.joins import lookup_join
from wardlight.session import checkpoint, get_shuffle_partitions

# Groups of up to this many rows are never split.
MIN_SLICE_ROWS_SETTING = "spark.wardlight.minSliceRows"
MIN_SLICE_ROWS = 10_000

# These limits bound all data sent to the driver: the slice boundaries and slice summaries.
MAX_SLICES = 4096
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four phases so it can be evaluated per slice."""

    inside: Callable[[WindowSpec], Column]
    """Compute the local value using only the rows of the current slice."""
    summary: Callable[[Column], Column]
    """Given the sort key, aggregate the slice into the summary that other slices need."""
    across: Callable[[Column, WindowSpec], Column]
    """Compute the value carried into a slice from the summaries of the other slices."""
    combine: Callable[[Column, Column], Column]
    """Merge the local value with the carried value, which may be null."""


def previous(value: Column | str) -> SlicedWindowFunction:
    """Return ``value`` from the previous row of the group (lag), or null for the first row."""
    return _offset_function(value, lag, max_by)


def lead(value: Column | str) -> SlicedWindowFunction:
    """Return ``value`` from the next row of the group, or null for the last row."""
    return _offset_function(value, F.lead, min_by)


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null ``value`` up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        inside=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
        combine=coalesce,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of ``value`` up to and including the current row."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=lambda sort_key: F.sum(value),
        across=lambda total, window: F.sum(total).over(_cumulative_frame(window, -1)),
        combine=lambda local, carry: coalesce(local + carry, local, carry),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted in ascending order of ``order_by``.

    Without keys, all rows form one group. Slice boundaries are computed from ``df`` on
    construction and can be reused for any DataFrame with these columns and no larger groups, such
    as an aggregate of ``df``. Rows tied on ``order_by`` share a slice, so pre-aggregate if many
    rows have the same sort key.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._cuts = _plan_slice_boundaries(df, xxhash64(lit(0), *keys), order_by)

    @property
    def is_sliced(self) -> bool:
        """Whether any group was large enough to be split into slices."""
        return self._cuts is not None

    def annotate(
        self, df: DataFrame, *steps: Mapping[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Add a column for each window function. A step may reference columns from earlier steps.

        Sliced data is checkpointed between steps, so ``df`` should contain only required columns.
        """
        if self._cuts is None:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            for functions in steps:
                df = _evaluate_window_functions(
                    df, window, functions, lambda name: lit(None)
                )
            return df

        df = self._cuts.with_slice_numbers(df)
        slice_key = struct(*self._keys, "_slice")
        window = Window.partitionBy(*self._keys, "_slice").orderBy(*self._order)
        for functions in steps:
            # Each step reads its input twice: once for the summaries and once for the window.
            df = checkpoint(df)
            carry_df = broadcast(self._inherited(df, slice_key, functions))
            joined_df = df.join(carry_df, slice_key == col("_slice_key"), "left")
            df = _evaluate_window_functions(
                joined_df, window, functions, col("_inherited").getField
            )
            df = df.drop("_slice_key", "_inherited")
        return df.drop("_slice")

    def _inherited(
        self,
        sliced_df: DataFrame,
        slice_key: Column,
        functions: Mapping[str, SlicedWindowFunction],
    ) -> DataFrame:
        """Return the carried values per slice of each split group: at most two rows per boundary."""
        sort_key = struct(*self._order)
        summaries_df = (
            sliced_df.filter(self._cuts.applies)
            .groupBy(*self._keys, "_slice")
            .agg(
                *[
                    func.summary(sort_key).alias(name)
                    for name, func in functions.items()
                ]
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        values = [
            func.across(col(name), window).alias(name)
            for name, func in functions.items()
        ]
        return summaries_df.select(
            slice_key.alias("_slice_key"), struct(*values).alias("_inherited")
        )


def annotate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **functions: SlicedWindowFunction,
) -> DataFrame:
    """Add window function columns to ``df``, computing slice boundaries from the same data."""
    return OrderedGroups(df, keys, order_by).annotate(df, functions)


def with_descending_rank(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows with a greater ``value_col``.

    Null values get a null rank. Only distinct values are sorted, so any number of rows may tie.
    """
    counts_df = (
        df.dropna(subset=value_col)
        .groupBy(value_col)
        .count()
        .withColumn("descending", -col(value_col))
    )
    cumulative_df = annotate(
        counts_df, [], ["descending"], so_far=running_sum(col("count"))
    )
    ranks_df = cumulative_df.select(
        value_col, (col("so_far") - col("count") + 1).alias(rank_col)
    )
    return lookup_join(df, ranks_df, [value_col], "left")


@dataclass(frozen=True)
class _SliceBoundaries:
    """Range boundaries that split large groups into slices.

    ``points`` is a sorted array of ``count`` values of the sort key ``position``. The predicate
    ``applies`` selects the rows of the groups being split.
    """

    points: Column
    count: int
    position: Column
    applies: Column

    def with_slice_numbers(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries before each row, found by binary search."""
        slice_index = col("_slice")
        df = df.withColumns(
            {"_at": when(self.applies, self.position), "_slice": lit(0)}
        )
        for bit in reversed(range(self.count.bit_length())):
            candidate = slice_index + (1 << bit)
            is_past_boundary = col("_at") > try_element_at(self.points, candidate)
            df = df.withColumn(
                "_slice", when(is_past_boundary, candidate).otherwise(slice_index)
            )
        return df.drop("_at")


def _plan_slice_boundaries(
    df: DataFrame, group_key: Column, order_by: Sequence[str]
) -> _SliceBoundaries | None:
    """Compute slice boundaries for large groups, or return None if no group needs splitting.

    As in a range partitioner, the boundaries come from a random sample of bounded size. Sampling
    only affects load balancing, never the result.
    """
    total_rows = df.count()
    slice_rows = _target_slice_rows(df.sparkSession, total_rows)
    if total_rows <= slice_rows:
        return None
    sort_key = struct(group_key.alias("_group"), *order_by)
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    sample_df = df.sample(stride / slice_rows, seed=0).select(sort_key.alias("cut"))
    row_num = F.row_number().over(Window.partitionBy("cut._group").orderBy("cut"))
    boundaries_df = sample_df.withColumn("place", row_num).filter(
        col("place") % stride == 0
    )
    boundary_count, split_groups, boundaries_json = boundaries_df.agg(
        F.count("*"),
        collect_set("cut._group"),
        to_json(sort_array(collect_list("cut"))),
    ).first()
    if not boundary_count:
        return None
    points = from_json(
        lit(boundaries_json), ArrayType(sample_df.schema["cut"].dataType)
    )
    return _SliceBoundaries(
        points, boundary_count, sort_key, applies=group_key.isin(split_groups)
    )


def _target_slice_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per slice: about a quarter of an average shuffle partition."""
    num_slices = min(4 * get_shuffle_partitions(spark), MAX_SLICES)
    return max(
        int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))),
        total_rows // num_slices,
    )


def _evaluate_window_functions(
    df: DataFrame,
    window: WindowSpec,
    functions: Mapping[str, SlicedWindowFunction],
    get_carry: Callable[[str], Column],
) -> DataFrame:
    partial_df = df.withColumns(
        {name: func.inside(window) for name, func in functions.items()}
    )
    return partial_df.withColumns(
        {
            name: func.combine(col(name), get_carry(name))
            for name, func in functions.items()
        }
    )


def _offset_function(
    value: Column | str,
    offset_func: Callable[[Column], Column],
    boundary_agg: Callable[[Column, Column], Column],
) -> SlicedWindowFunction:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = named_struct(lit("value"), value)
    return SlicedWindowFunction(
        inside=lambda window: offset_func(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        across=lambda summary, window: offset_func(summary).over(window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
