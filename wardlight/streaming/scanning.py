"""Streaming jobs that maintain scan targets, session progress and current security scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by
from pyspark.sql.streaming import StreamingQuery

from wardlight.operators.latest import latest_snapshot
from wardlight.plans.scores import score_from_counts
from wardlight.plans.sessions import session_progress
from wardlight.plans.targets import MIN_STAKE
from wardlight.schemas import HOST, TableSpec
from wardlight.session import checkpoint
from wardlight.sinks.tables import Warehouse
from wardlight.streaming.runtime import start_merge_stream

LIVE_TARGETS = TableSpec(
    "live_targets",
    {
        "identity_key": "string",
        "ip_address": "string",
        "activated_stake": "bigint",
        "address_ts": "timestamp",
        "state_ts": "timestamp",
    },
    key=("identity_key",),
)
SESSION_PROGRESS = TableSpec(
    "session_progress",
    {
        "session_id": "string",
        "status": "string",
        "total_ips": "int",
        "completed_ips": "int",
        "failed_ips": "int",
        "total_vulnerabilities": "int",
        "percent_done": "double",
        "last_event_time": "timestamp",
    },
    key=("session_id",),
)
LIVE_SCORES = TableSpec(
    "live_scores",
    {
        "ip_address": "string",
        "identity_key": "string",
        "open_ports_count": "int",
        "vulnerabilities_count": "int",
        "security_score": "int",
        "updated_at": "timestamp",
    },
    key=HOST,
)

# Inputs to the live scores: the ports and finding IDs from each host's latest scans.
SCORE_EVIDENCE = TableSpec(
    "live_score_evidence",
    {
        "ip_address": "string",
        "identity_key": "string",
        "is_finding": "boolean",
        "ts": "timestamp",
        "port": "int",
        "protocol": "string",
        "id": "bigint",
    },
    key=HOST,
)


def start_target_list(
    peers_df: DataFrame,
    state_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the scan target list, removing validators whose stake falls below ``MIN_STAKE``."""
    addresses_df = peers_df.select(
        "identity_key", "ip_address", col("ts").alias("address_ts")
    )
    stakes_df = state_df.select(
        "identity_key", "activated_stake", col("ts").alias("state_ts")
    )
    latest_df = (
        addresses_df.unionByName(stakes_df, allowMissingColumns=True)
        .groupBy("identity_key")
        .agg(
            max_by("ip_address", "address_ts").alias("ip_address"),
            max_by("activated_stake", "state_ts").alias("activated_stake"),
            F.max("address_ts").alias("address_ts"),
            F.max("state_ts").alias("state_ts"),
        )
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_df = checkpoint(batch_df)
        targets_df = changed_df.filter(col("activated_stake") >= MIN_STAKE).dropna(
            subset="ip_address"
        )
        warehouse.table(LIVE_TARGETS).replace(
            targets_df, LIVE_TARGETS.key, also_clear=changed_df
        )

    return start_merge_stream(
        "target_list", latest_df, merge_batch, warehouse, [LIVE_TARGETS], every
    )


def start_session_progress(
    events_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each session's progress. Updates are held in state until the create event arrives."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(SESSION_PROGRESS).upsert(batch_df)

    progress_df = session_progress(events_df)
    return start_merge_stream(
        "session_progress",
        progress_df,
        merge_batch,
        warehouse,
        [SESSION_PROGRESS],
        every,
    )


def start_live_scores(
    ports_df: DataFrame,
    findings_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each scanned host's score, even when one scan's rows span several micro-batches."""
    combined_df = ports_df.select(*HOST, "ts", "port", "protocol").unionByName(
        findings_df.select(*HOST, "ts", "id"), allowMissingColumns=True
    )
    evidence_table = warehouse.table(SCORE_EVIDENCE)

    def get_latest_evidence(df: DataFrame) -> DataFrame:
        return checkpoint(latest_snapshot(df, [*HOST, "is_finding"]).distinct())

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_evidence(
            batch_df.withColumn("is_finding", col("id").isNotNull())
        )
        if evidence_table.has_partitions():
            latest_df = get_latest_evidence(
                latest_df.unionByName(evidence_table.read_matching(latest_df, HOST))
            )
        counts_df = latest_df.groupBy(*HOST).agg(
            count("port").alias("open_ports_count"),
            count("id").alias("vulnerabilities_count"),
            F.max("ts").alias("updated_at"),
        )
        evidence_table.replace(latest_df, HOST)
        warehouse.table(LIVE_SCORES).upsert(counts_df.select("*", score_from_counts()))

    return start_merge_stream(
        "live_scores", combined_df, merge_batch, warehouse, [LIVE_SCORES], every
    )
