"""Per-key time series operators: run detection, snapshot diffs and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from wardlight.functions.times import floor_time, shift_time
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordered import (
    OrderedGroups,
    annotate,
    lead,
    last_non_null,
    previous,
)


def with_runs(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Identify runs of consecutive rows with the same non-null ``value_col`` within each key.

    ``df`` must have one row per key and ``ts``. Adds ``run_start`` (the first ``ts`` of the run),
    ``previous_value`` (from the previous row) and ``next_ts`` (from the next row).
    """
    is_run_start = ~col(value_col).eqNullSafe(col("previous_value"))
    return OrderedGroups(df, keys, ["ts"]).annotate(
        df,
        {"previous_value": previous(value_col), "next_ts": lead("ts")},
        {"run_start": last_non_null(when(is_run_start, col("ts")))},
    )


def compare_snapshots(
    df: DataFrame, keys: Sequence[str], item_columns: Sequence[str]
) -> DataFrame:
    """Compare each snapshot (a key's items at one ``ts``) with that key's previous snapshot.

    Returns one row per key, ``ts`` and item found in either snapshot, with ``previous_ts`` and
    the flags ``is_present`` and ``was_present``. Each item is emitted for both its own snapshot
    and the next, which avoids collecting a snapshot into an array.
    """
    snapshots_df = OrderedGroups(df, keys, ["ts"]).annotate(
        df.select(*keys, "ts").distinct(),
        {"previous_ts": previous("ts"), "next_ts": lead("ts")},
    )
    observations_df = lookup_join(
        df.select(*keys, "ts", *item_columns), snapshots_df, [*keys, "ts"]
    )
    current_snapshot = struct("ts", "previous_ts", lit(True).alias("own"))
    next_snapshot = struct(
        col("next_ts").alias("ts"),
        col("ts").alias("previous_ts"),
        lit(False).alias("own"),
    )
    return (
        observations_df.select(
            *keys, *item_columns, inline(array(current_snapshot, next_snapshot))
        )
        .filter(col("ts").isNotNull())
        .groupBy(*keys, *item_columns, "ts", "previous_ts")
        .agg(
            bool_or("own").alias("is_present"),
            bool_or(~col("own")).alias("was_present"),
        )
    )


def as_of_join(df: DataFrame, history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to the latest ``history_df`` row for its key at or before its ``ts``.

    The added columns are null if there is no match. The inputs are unioned and forward-filled,
    so the cost grows with the sum of their sizes rather than the product.
    """
    left_columns = [name for name in df.columns if name not in (*keys, "ts")]
    history_columns = [name for name in history_df.columns if name not in (*keys, "ts")]
    # History sorts first on ties; the hash allows slice boundaries between rows with the same ts.
    left_df = df.withColumn("_turn", F.hash(lit(0), *left_columns))
    right_df = history_df.select(*keys, "ts", struct(*history_columns).alias("_state"))
    timeline_df = left_df.unionByName(right_df, allowMissingColumns=True)
    filled_df = annotate(
        timeline_df, keys, ["ts", "_turn"], _known=last_non_null(col("_state"))
    )
    return filled_df.filter(col("_turn").isNotNull()).select(*df.columns, "_known.*")


def merge_periods(
    periods_df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's periods that overlap or are at most ``max_gap`` apart.

    Input and output have the columns ``first_seen``, ``last_seen`` and ``sightings``. Periods that
    start in the same ``max_gap``-wide time bucket always merge, so they are pre-aggregated. The
    window therefore processes one row per bucket, regardless of how many rows a key has.
    """
    aggregations = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sightings").alias("sightings"),
    )
    time_bucket = floor_time("first_seen", max_gap).alias("stretch")
    window = Window.partitionBy(*keys).orderBy("stretch")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_df.groupBy(*keys, time_bucket)
        .agg(*aggregations)
        .withColumn("after_gap", col("first_seen") > shift_time(previous_end, max_gap))
        .withColumn("period", count_if("after_gap").over(window))
        .groupBy(*keys, "period")
        .agg(*aggregations)
        .drop("period")
    )
