"""Streaming jobs that track hourly version adoption and each node's presence on the network."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.display import or_unknown
from wardlight.functions.times import HOUR, floor_time
from wardlight.operators.joins import lookup_join
from wardlight.operators.timelines import merge_periods
from wardlight.schemas import TableSpec
from wardlight.session import checkpoint
from wardlight.sinks.tables import Warehouse
from wardlight.streaming.runtime import start_merge_stream

# A node that is not seen for longer than this is considered to have left the network.
PRESENCE_GAP = timedelta(hours=6)

HOURLY_VERSIONS = TableSpec(
    "hourly_versions",
    {
        "hour_start": "timestamp",
        "version": "string",
        "samples": "bigint",
        "delinquent_samples": "bigint",
        "validators": "bigint",
    },
    key=("hour_start", "version"),
    day_of="hour_start",
)

# Per-batch hourly sample counts for each validator; exact distinct counts need the identity keys.
HOURLY_MEMBERS = TableSpec(
    "hourly_version_members",
    {
        "hour_start": "timestamp",
        "version": "string",
        "identity_key": "string",
        "batch_id": "bigint",
        "samples": "bigint",
        "delinquent_samples": "bigint",
    },
    key=("hour_start", "version", "identity_key", "batch_id"),
    day_of="hour_start",
)

# All of a node's periods are stored in one bucket, with the ID of the batch that last changed them.
PEER_PRESENCE = TableSpec(
    "peer_presence",
    {
        "identity_key": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "sightings": "bigint",
        "batch_id": "bigint",
    },
    key=("identity_key",),
)


def start_hourly_versions(
    state_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain sample and validator counts per hour and version, recomputing them for late rows."""
    key_columns, warehouse = HOURLY_VERSIONS.key, warehouse.layered()
    members_table = warehouse.table(HOURLY_MEMBERS)
    samples_df = state_df.select(
        floor_time("ts", HOUR).alias("hour_start"),
        or_unknown("version").alias("version"),
        "identity_key",
        "is_delinquent",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = batch_df.groupBy(*key_columns, "identity_key").agg(
            lit(batch_id).alias("batch_id"),
            count("*").alias("samples"),
            count_if("is_delinquent").alias("delinquent_samples"),
        )
        members_table.append_missing(batch_counts_df)
        changed_keys_df = checkpoint(batch_df.select(*key_columns).distinct())
        affected_members_df = members_table.read_matching(changed_keys_df, key_columns)
        hourly_counts_df = affected_members_df.groupBy(*key_columns).agg(
            F.sum("samples").alias("samples"),
            F.sum("delinquent_samples").alias("delinquent_samples"),
            count_distinct("identity_key").alias("validators"),
        )
        warehouse.table(HOURLY_VERSIONS).upsert(hourly_counts_df)

    return start_merge_stream(
        "hourly_versions", samples_df, merge_batch, warehouse, [HOURLY_VERSIONS], every
    )


def start_peer_presence(
    peers_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Sessionize each node's observations into presence periods; a late row may merge two."""
    key_columns = list(PEER_PRESENCE.key)
    presence_table = warehouse.table(PEER_PRESENCE)
    observations_df = peers_df.select(
        *key_columns,
        col("ts").alias("first_seen"),
        col("ts").alias("last_seen"),
        lit(1).alias("sightings"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods_df = merge_periods(batch_df, key_columns, PRESENCE_GAP)
        if presence_table.has_partitions():
            new_df = checkpoint(periods_df)
            existing_df = checkpoint(presence_table.read_matching(new_df, key_columns))
            # On replay, skip nodes already written with this batch ID to avoid double counting.
            processed_keys_df = (
                existing_df.filter(col("batch_id") == batch_id)
                .select(key_columns)
                .distinct()
            )
            combined_df = lookup_join(
                new_df.unionByName(existing_df.drop("batch_id")),
                processed_keys_df,
                key_columns,
                "left_anti",
            )
            periods_df = merge_periods(combined_df, key_columns, PRESENCE_GAP)
        presence_table.replace(
            periods_df.withColumn("batch_id", lit(batch_id)), key_columns
        )

    return start_merge_stream(
        "peer_presence", observations_df, merge_batch, warehouse, [PEER_PRESENCE], every
    )
