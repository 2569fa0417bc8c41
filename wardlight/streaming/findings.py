"""Streaming jobs that alert on new findings and confirm findings against port scans."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_sub, explode, inline, struct
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions.times import DAY, shift_time, utc_day
from wardlight.operators.joins import prefilter_by_keys
from wardlight.plans.vulnerability_scans import with_findings
from wardlight.schemas import HOST, TableSpec
from wardlight.session import checkpoint, run_concurrently
from wardlight.sinks.tables import Warehouse
from wardlight.streaming.runtime import start_merge_stream

FINDING_ALERTS = TableSpec(
    "finding_alerts",
    {
        "ip_address": "string",
        "identity_key": "string",
        "vulnerability_id": "string",
        "first_seen": "timestamp",
        "report_id": "bigint",
    },
    key=(*HOST, "vulnerability_id"),
)
CONFIRMED_FINDINGS = TableSpec(
    "confirmed_findings",
    {
        "id": "bigint",
        "port_ts": "timestamp",
        "ip_address": "string",
        "identity_key": "string",
        "vulnerability_id": "string",
        "affected_port": "int",
        "finding_ts": "timestamp",
    },
    key=("id", "port_ts"),
    day_of="finding_ts",
)

# Both sides of the confirmation join are stored, partitioned by day, so late rows can still match.
SEEN_FINDINGS = TableSpec(
    "findings_to_confirm",
    {
        name: sql_type
        for name, sql_type in CONFIRMED_FINDINGS.columns.items()
        if name != "port_ts"
    },
    key=("id",),
    day_of="finding_ts",
)
SEEN_PORTS = TableSpec(
    "confirming_ports",
    {
        "ip_address": "string",
        "identity_key": "string",
        "affected_port": "int",
        "port_ts": "timestamp",
    },
    key=(*HOST, "affected_port", "port_ts"),
    day_of="port_ts",
)


def start_finding_alerts(
    reports_df: DataFrame,
    known_findings_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per host and high-severity vulnerability not in ``known_findings_df``.

    A late report with an earlier scan time updates the existing alert instead of creating another.
    """
    key_columns = list(FINDING_ALERTS.key)
    earliest = F.min(struct(col("scanned_at").alias("first_seen"), "report_id"))
    first_seen_df = (
        with_findings(reports_df)
        .select(*HOST, "scanned_at", "report_id", inline("findings"))
        .filter(col("severity") == "high")
        .groupBy(*key_columns)
        .agg(earliest.alias("earliest"))
        .select(*key_columns, "earliest.*")
    )
    known_keys_df = checkpoint(known_findings_df.select(*key_columns).distinct())

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(FINDING_ALERTS).upsert(
            batch_df.join(known_keys_df, key_columns, "left_anti")
        )

    return start_merge_stream(
        "finding_alerts", first_seen_df, merge_batch, warehouse, [FINDING_ALERTS], every
    )


def start_confirmation(
    findings_df: DataFrame,
    ports_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row for each port scan that found a finding's port open in the preceding 24 hours.

    New rows on either side join only the two daily partitions of the other side that can match.
    """
    affected_port = col("port").alias("affected_port")
    port_findings_df = findings_df.dropna(subset="affected_port").withColumnRenamed(
        "ts", "finding_ts"
    )
    combined_df = port_findings_df.select(*SEEN_FINDINGS.columns).unionByName(
        ports_df.select(*HOST, affected_port, col("ts").alias("port_ts")),
        allowMissingColumns=True,
    )
    warehouse = warehouse.layered()
    findings_table = warehouse.table(SEEN_FINDINGS)
    ports_table = warehouse.table(SEEN_PORTS)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = checkpoint(batch_df.distinct())
        new_findings_df = deduplicated_df.dropna(subset="finding_ts").select(
            *SEEN_FINDINGS.columns
        )
        new_ports_df = deduplicated_df.dropna(subset="port_ts").select(
            *SEEN_PORTS.columns
        )
        port_days = _with_adjacent_days(
            findings_table.partition_sizes(new_findings_df), -DAY
        )
        finding_days = _with_adjacent_days(
            ports_table.partition_sizes(new_ports_df), DAY
        )
        existing_findings_df = prefilter_by_keys(
            findings_table.read_partitions(finding_days), new_ports_df, HOST
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: findings_table.append_missing(new_findings_df),
                lambda: ports_table.append_missing(new_ports_df),
            ],
        )
        candidate_ports_df = prefilter_by_keys(
            ports_table.read_partitions(port_days), new_findings_df, HOST
        )
        matches_df = _join_findings_to_ports(
            new_findings_df, candidate_ports_df
        ).unionByName(_join_findings_to_ports(existing_findings_df, new_ports_df))
        warehouse.table(CONFIRMED_FINDINGS).append_missing(matches_df.distinct())

    return start_merge_stream(
        "confirmation", combined_df, merge_batch, warehouse, [CONFIRMED_FINDINGS], every
    )


def _with_adjacent_days(days: Iterable[date], offset: timedelta) -> set[date]:
    return {candidate_day for day in days for candidate_day in (day, day + offset)}


def _join_findings_to_ports(findings_df: DataFrame, ports_df: DataFrame) -> DataFrame:
    """Range-join findings to ports using an equi-join on the finding's day and the previous day."""
    day = utc_day("finding_ts")
    exploded_df = findings_df.withColumn("day", explode(array(date_sub(day, 1), day)))
    joined_df = exploded_df.join(
        ports_df.withColumn("day", utc_day("port_ts")), [*HOST, "affected_port", "day"]
    )
    in_range = col("port_ts").between(shift_time("finding_ts", -DAY), col("finding_ts"))
    return joined_df.filter(in_range).select(*CONFIRMED_FINDINGS.columns)
