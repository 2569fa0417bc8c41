"""Derive scan session state from create events and partial updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    max_by,
    min_by,
    struct,
    to_json,
    try_divide,
    when,
)

from wardlight.functions.scan_profiles import PLANNED_SECONDS
from wardlight.functions.times import seconds_between
from wardlight.operators.latest import first_per_key
from wardlight.schemas import SCAN_SESSIONS

# Fields that an update can set, with their defaults for a new session.
PROGRESS_DEFAULTS = {
    "completed_ips": 0,
    "failed_ips": 0,
    "total_vulnerabilities": 0,
    "status": "running",
}

# Terminal session statuses.
FINAL_STATUSES = ("completed", "failed", "cancelled")


def aggregate_events(events: DataFrame) -> DataFrame:
    """Combine each session's first create event and latest field updates; unset fields are null.

    Only min and max aggregates are used. They are unaffected by row order and duplicates, support
    partial aggregation before the shuffle, and also work on streaming input.
    """
    event_order = struct("event_time", "event_id")
    is_update = col("kind") == "update"
    create_fields = struct("event_time", "scan_type", "total_ips", "max_threads")
    is_final = is_update & col("status").isin(*FINAL_STATUSES)
    aggregated = events.groupBy("session_id").agg(
        min_by(create_fields, when(col("kind") == "create", event_order)).alias(
            "created"
        ),
        *[
            max_by(name, when(is_update & col(name).isNotNull(), event_order)).alias(
                name
            )
            for name in PROGRESS_DEFAULTS
        ],
        F.max(when(is_final, col("event_time"))).alias("end_time"),
        F.max("event_time").alias("last_event_time"),
    )
    scan_type = col("created.scan_type")
    max_threads = col("created.max_threads")
    has_parameters = scan_type.isNotNull() & max_threads.isNotNull()
    return aggregated.withColumns(
        {
            "scan_type": scan_type,
            "start_time": col("created.event_time"),
            "total_ips": col("created.total_ips"),
            "max_threads": max_threads,
            "scan_parameters": when(
                has_parameters, to_json(struct(scan_type, max_threads))
            ),
        }
    ).drop("created")


def compact_events(events: DataFrame) -> DataFrame:
    """Compact the event log to the events that determine each session's state (at most six).

    Retains the first create event, the latest update to each field, and the latest terminal update.
    Combined with any further events, these produce the same state as the full log.
    """
    is_update = col("kind") == "update"
    role_filters = {
        name: is_update & col(name).isNotNull() for name in PROGRESS_DEFAULTS
    }
    role_filters["end"] = is_update & col("status").isin(*FINAL_STATUSES)
    role_filters["create"] = col("kind") == "create"
    roles = array_compact(
        array(*[when(cond, name) for name, cond in role_filters.items()])
    )
    event_order = struct("event_time", "event_id")
    by_role = events.withColumn("role", explode(roles))
    retained = first_per_key(
        by_role,
        ["session_id", "role"],
        when(is_update, event_order).desc(),
        event_order,
    )
    return retained.drop("role").distinct()


def created_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions that have been created, filling unset progress fields with defaults."""
    return sessions.dropna(subset="start_time").fillna(PROGRESS_DEFAULTS)


def session_states(events: DataFrame) -> DataFrame:
    """Build the sessions table from ``events`` alone."""
    return created_sessions(aggregate_events(events)).select(*SCAN_SESSIONS.columns)


def upsert_sessions(
    stored: DataFrame, updates: DataFrame, overwrite_cols: Sequence[str]
) -> DataFrame:
    """Return the session rows that ``updates`` insert or change.

    Fields that are missing or null in an update keep their stored values. ``overwrite_cols`` are
    only written by an update with a ``start_time``, which overwrites them even with null.
    """
    fields = [name for name in SCAN_SESSIONS.columns if name != "session_id"]
    stored_row = col("before")

    def merge_field(name: str) -> Column:
        if name not in updates.columns:
            return stored_row[name]
        if name in overwrite_cols:
            return when(col("start_time").isNotNull(), col(name)).otherwise(
                stored_row[name]
            )
        return coalesce(name, stored_row[name])

    existing = stored.select("session_id", struct(*fields).alias("before"))
    merged = updates.join(existing, "session_id", "left").withColumns(
        {n: merge_field(n) for n in fields}
    )
    changed = created_sessions(merged).filter(~struct(*fields).eqNullSafe(stored_row))
    return changed.select(*SCAN_SESSIONS.columns)


def session_progress(events: DataFrame) -> DataFrame:
    """Return the progress counters and completion percentage of each created session."""
    return created_sessions(aggregate_events(events)).select(
        "session_id",
        "status",
        "total_ips",
        "completed_ips",
        "failed_ips",
        "total_vulnerabilities",
        try_divide(100.0 * _processed_host_count(), "total_ips").alias("percent_done"),
        "last_event_time",
    )


def time_estimates(events: DataFrame) -> DataFrame:
    """Return each session's planned time, elapsed time, and remaining time at its average rate.

    Remaining time is 0 for a finished session, and otherwise null until a host has been processed.
    """
    elapsed = seconds_between("start_time", "last_event_time")
    seconds_per_ip = try_divide(elapsed, _processed_host_count())
    remaining_ips = col("total_ips") - _processed_host_count()
    is_finished = col("status").isin(*FINAL_STATUSES) | (remaining_ips <= 0)
    return created_sessions(aggregate_events(events)).select(
        "session_id",
        "status",
        "total_ips",
        _processed_host_count().alias("done_ips"),
        try_divide(col("total_ips") * PLANNED_SECONDS, "max_threads").alias(
            "planned_seconds"
        ),
        elapsed.alias("elapsed_seconds"),
        seconds_per_ip.alias("seconds_per_ip"),
        when(is_finished, 0.0)
        .otherwise(seconds_per_ip * remaining_ips)
        .alias("remaining_seconds"),
    )


def with_stored_finding_count(
    sessions: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``stored_findings``, the number of ``findings`` rows per session ID."""
    by_session = findings.groupBy(col("scan_session_id").alias("session_id"))
    counts = by_session.agg(count("*").alias("stored_findings"))
    return sessions.join(counts, "session_id", how).fillna(0, "stored_findings")


def audit_findings(sessions: DataFrame, findings: DataFrame) -> DataFrame:
    """Reconcile each session's reported finding count with its stored finding count."""
    reported = sessions.select(
        "session_id", "status", col("total_vulnerabilities").alias("reported_findings")
    )
    count_diff = col("stored_findings") - col("reported_findings")
    verdict = (
        when(count_diff.isNull(), "no_session")
        .when(count_diff < 0, "fewer_stored")
        .when(count_diff > 0, "more_stored")
        .otherwise("match")
    )
    joined = with_stored_finding_count(reported, findings, "full")
    return joined.withColumn("verdict", verdict)


def _processed_host_count() -> Column:
    return col("completed_ips").cast("bigint") + col("failed_ips")
