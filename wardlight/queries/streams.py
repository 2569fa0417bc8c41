"""Structured Streaming jobs over the tables in a data directory.

Each job consumes all unprocessed files and returns its output table. If ``every`` is set to a
trigger interval, such as ``"1 minute"``, the job instead runs until it is stopped.
``files_per_batch`` limits the size of a micro-batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlight import schemas
from wardlight.services.feeds import FEEDS
from wardlight.sinks.tables import Warehouse
from wardlight.sources.feeds import GOSSIP, METADATA, VALIDATORS
from wardlight.sources.tables import read_table, stream_table
from wardlight.streaming import findings, ingest, network, scanning

# Representative column used to summarize each feed's snapshot rows.
FEED_CONTENT = {GOSSIP: "ip_address", VALIDATORS: "activated_stake", METADATA: "name"}


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming feed files and return a summary of each stored row with its file ID."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    files = stream_table(spark, data_dir, schemas.FEED_FILES, files_per_batch)
    ingest.start_feed_ingest(files, warehouse, every).awaitTermination()

    def summarize_feed(feed_name: str) -> DataFrame:
        table = FEEDS[feed_name].table
        return warehouse.read(table).select(
            lit(feed_name).alias("feed"),
            col(table.key[0]).alias("identity_key"),
            "ts",
            "file_id",
            col(FEED_CONTENT[feed_name]).cast("string").alias("content"),
        )

    return reduce(DataFrame.unionByName, map(summarize_feed, FEEDS))


def stream_port_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each host's daily open ports as port reports arrive."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    reports = stream_table(spark, data_dir, schemas.PORT_REPORTS, files_per_batch)
    ingest.start_port_ingest(reports, warehouse, every).awaitTermination()
    return warehouse.read(schemas.OPEN_PORTS)


def stream_new_finding_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit one alert for each high-severity vulnerability newly detected on a host."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    reports = stream_table(spark, data_dir, schemas.VULN_REPORTS, files_per_batch)
    known_findings = read_table(spark, data_dir, schemas.FINDINGS)
    findings.start_finding_alerts(
        reports, known_findings, warehouse, every
    ).awaitTermination()
    return warehouse.read(findings.FINDING_ALERTS)


def stream_session_progress(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track scan session progress from session events."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    events = stream_table(spark, data_dir, schemas.SESSION_EVENTS, files_per_batch)
    scanning.start_session_progress(events, warehouse, every).awaitTermination()
    return warehouse.read(scanning.SESSION_PROGRESS)


def stream_scan_targets(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the scan target list as peer and state snapshots arrive."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    peers = stream_table(spark, data_dir, schemas.GOSSIP_PEERS, files_per_batch)
    state = stream_table(spark, data_dir, schemas.VALIDATORS_STATE, files_per_batch)
    scanning.start_target_list(peers, state, warehouse, every).awaitTermination()
    return warehouse.read(scanning.LIVE_TARGETS)


def stream_live_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each scanned host's security score as port rows and findings arrive."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    ports_stream = stream_table(spark, data_dir, schemas.OPEN_PORTS, files_per_batch)
    findings_stream = stream_table(spark, data_dir, schemas.FINDINGS, files_per_batch)
    scanning.start_live_scores(
        ports_stream, findings_stream, warehouse, every
    ).awaitTermination()
    return warehouse.read(scanning.LIVE_SCORES)


def stream_hourly_versions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate version adoption by hour as state snapshots arrive."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    state = stream_table(spark, data_dir, schemas.VALIDATORS_STATE, files_per_batch)
    network.start_hourly_versions(state, warehouse, every).awaitTermination()
    return warehouse.read(network.HOURLY_VERSIONS)


def stream_peer_presence(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the periods during which each node stays visible in gossip."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    peers = stream_table(spark, data_dir, schemas.GOSSIP_PEERS, files_per_batch)
    network.start_peer_presence(peers, warehouse, every).awaitTermination()
    return warehouse.read(network.PEER_PRESENCE).drop("batch_id")


def stream_confirmed_findings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Confirm incoming findings against recent scans that reported the affected port as open."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    findings_stream = stream_table(spark, data_dir, schemas.FINDINGS, files_per_batch)
    ports_stream = stream_table(spark, data_dir, schemas.OPEN_PORTS, files_per_batch)
    findings.start_confirmation(
        findings_stream, ports_stream, warehouse, every
    ).awaitTermination()
    return warehouse.read(findings.CONFIRMED_FINDINGS)
