"""Validator state history: time series, versions, outages and vote accounts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    min_by,
    try_divide,
    unix_micros,
    when,
)

from wardlight.functions.numbers import STAKE_TOTAL_TYPE, nan_to_null
from wardlight.functions.text import is_present
from wardlight.functions.times import HOUR, floor_time, seconds_between
from wardlight.operators.ordered import (
    OrderedGroups,
    annotate,
    lead,
    last_non_null,
    previous,
    row_number,
    with_descending_rank,
)
from wardlight.operators.timelines import with_runs
from wardlight.session import checkpoint

IDENTITY = ["identity_key"]

TIMELINE_COLUMNS = (
    *(
        "identity_key",
        "kind",
        "ts",
        "valid_to",
        "version",
        "previous_version",
        "samples",
    ),
    *("activated_stake", "average_skip_rate", "was_delinquent"),
    *("ip_address", "port", "protocol", "change"),
)


def hourly_points(state: DataFrame) -> DataFrame:
    """Aggregate snapshots by validator and UTC hour, omitting hours with no snapshots."""
    return state.groupBy(
        "identity_key", floor_time("ts", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("samples"),
        max_by("version", "ts").alias("version"),
        max_by("activated_stake", "ts").alias("activated_stake"),
        avg(nan_to_null("skip_rate")).alias("average_skip_rate"),
        (count_if("is_delinquent") > 0).alias("was_delinquent"),
    )


def version_periods(state: DataFrame) -> DataFrame:
    """Return the validity intervals of each validator's versions, ignoring null versions."""
    runs = with_runs(
        state.select("identity_key", "ts", "version").dropna(), IDENTITY, "version"
    )
    return (
        runs.groupBy("identity_key", col("run_start").alias("valid_from"), "version")
        .agg(
            max_by("next_ts", "ts").alias("valid_to"),
            min_by("previous_value", "ts").alias("previous_version"),
            count("*").alias("samples"),
        )
        .select(
            "identity_key",
            "valid_from",
            "valid_to",
            "version",
            "previous_version",
            "samples",
        )
    )


def build_timeline(
    hourly_stats: DataFrame, versions: DataFrame, port_changes: DataFrame
) -> DataFrame:
    """Union hourly points, version periods and port changes, labelling each row by ``kind``."""
    dfs_by_kind = {
        "hour": hourly_stats.withColumnRenamed("hour_start", "ts"),
        "version": versions.withColumnRenamed("valid_from", "ts"),
        "port": port_changes,
    }
    tagged_dfs = [df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()]
    timeline = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return timeline.select(*TIMELINE_COLUMNS)


def performance_scorecard(state: DataFrame) -> DataFrame:
    """Compute uptime, skip rate, credits earned, commission raises and stake change per validator.

    Each snapshot's state applies until the next snapshot. Null values are ignored.
    """
    metric_columns = (
        "is_delinquent",
        "skip_rate",
        "credits",
        "activated_stake",
        "commission",
    )
    snapshots = state.select("identity_key", "ts", *metric_columns)
    annotated = OrderedGroups(snapshots, IDENTITY, ["ts"]).annotate(
        snapshots,
        {"next_ts": lead("ts"), "stated_before": previous("commission")},
        {"known_before": last_non_null(col("stated_before"))},
    )

    def get_latest_non_null(name: str) -> Column:
        return max_by(name, when(col(name).isNotNull(), col("ts")))

    def compute_net_change(name: str) -> Column:
        first_value = min_by(name, when(col(name).isNotNull(), col("ts")))
        return when(
            count(name) > 1,
            get_latest_non_null(name).cast(STAKE_TOTAL_TYPE) - first_value,
        )

    duration_micros = unix_micros("next_ts") - unix_micros("ts")
    uptime_micros = when(col("is_delinquent"), 0).otherwise(duration_micros)
    scorecards = annotated.groupBy("identity_key").agg(
        count("*").alias("samples"),
        try_divide(F.sum(uptime_micros), F.sum(duration_micros)).alias("uptime"),
        avg(nan_to_null("skip_rate")).alias("average_skip_rate"),
        compute_net_change("credits").alias("credits_earned"),
        compute_net_change("activated_stake").alias("stake_change"),
        get_latest_non_null("commission").alias("commission"),
        count_if(col("commission") > col("known_before")).alias("commission_raises"),
    )
    return with_descending_rank(
        checkpoint(scorecards), "credits_earned", "credits_rank"
    )


def delinquency_episodes(state: DataFrame) -> DataFrame:
    """Group consecutive delinquent snapshots into episodes with recovery time and peak stake."""
    snapshots = state.select("identity_key", "ts", "is_delinquent", "activated_stake")
    runs = with_runs(
        snapshots.fillna({"is_delinquent": False}), IDENTITY, "is_delinquent"
    )
    recovered_at = max_by("next_ts", "ts")
    return (
        runs.filter("is_delinquent")
        .groupBy("identity_key", col("run_start").alias("started_at"))
        .agg(
            F.max("ts").alias("last_delinquent_at"),
            recovered_at.alias("recovered_at"),
            count("*").alias("samples"),
            floor(seconds_between(F.min("ts"), recovered_at)).alias("duration_seconds"),
            F.max("activated_stake").alias("peak_stake"),
        )
    )


def vote_account_holders(state: DataFrame) -> DataFrame:
    """List the holders of vote accounts with multiple identities, numbered by first appearance."""
    holders = checkpoint(
        state.filter(is_present(col("vote_account")))
        .groupBy("vote_account", "identity_key")
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    ranked_holders = annotate(
        holders,
        ["vote_account"],
        ["first_seen", "identity_key"],
        holder_no=row_number(),
        previous_identity=previous("identity_key"),
        next_identity=lead("identity_key"),
    )
    return ranked_holders.dropna(
        how="all", subset=["previous_identity", "next_identity"]
    ).select(
        "vote_account",
        "identity_key",
        col("holder_no").cast("int"),
        "first_seen",
        "last_seen",
        "previous_identity",
    )
