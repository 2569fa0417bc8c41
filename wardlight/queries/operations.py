"""End-to-end pipeline runs and health checks for scanning and storage."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardlight import schemas
from wardlight.plans import directory, scan_health, sessions, table_rules
from wardlight.queries.scores import EXAMPLE_RUN_TIME
from wardlight.queries.validators import scan_targets
from wardlight.services import history
from wardlight.services.runner import Run
from wardlight.services.vulnerabilities import apply_session_events
from wardlight.sinks.tables import Warehouse
from wardlight.sources.tables import read_documents, read_table, read_tables

EXAMPLE_CUTOFF = datetime(2025, 3, 23, tzinfo=timezone.utc)
EXAMPLE_RETENTION_CUTOFF = date(2025, 3, 15)


def run_all_services(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_time: datetime = EXAMPLE_RUN_TIME,
) -> DataFrame:
    """Run the six services from raw files to scores, and return the new scores with names."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    history.import_history(data_dir, warehouse)
    run = Run(data_dir, warehouse, run_time)
    run.execute()
    return directory.with_names(run.scores, warehouse.read(schemas.VALIDATOR_INFO))


def history_day_layout(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    sort: bool = False,
) -> DataFrame:
    """Partition the six history tables by day and return a summary of each partition."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    history.copy_history_tables(data_dir, warehouse, sort)
    return history.describe_partitions(warehouse)


def history_retention(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = EXAMPLE_RETENTION_CUTOFF,
) -> DataFrame:
    """Downsample to end-of-day snapshots before ``cutoff`` and count retained rows per day."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    history.import_history(data_dir, warehouse, clean=False)
    history.downsample_history(warehouse, cutoff)
    return history.describe_retention(warehouse)


def history_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each required-field and size-limit constraint per history table."""
    tables = {
        spec.name: read_table(spark, data_dir, spec) for spec in schemas.HISTORY_TABLES
    }
    return table_rules.audit_tables(tables)


def scan_session_state(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the sessions table from create events and partial updates, and return it."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    apply_session_events(read_table(spark, data_dir, schemas.SESSION_EVENTS), warehouse)
    return warehouse.read(schemas.SCAN_SESSIONS)


def session_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned, elapsed and remaining time for each scan session."""
    return sessions.time_estimates(read_table(spark, data_dir, schemas.SESSION_EVENTS))


def session_findings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each session's reported finding count with the findings stored under its ID."""
    events, findings = read_tables(
        spark, data_dir, schemas.SESSION_EVENTS, schemas.FINDINGS
    )
    return sessions.audit_findings(sessions.session_states(events), findings)


def stale_port_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that have closed all ports but are still penalised for them."""
    reports = read_documents(spark, data_dir, schemas.PORT_REPORTS)
    return scan_health.stale_penalties(
        reports, read_table(spark, data_dir, schemas.OPEN_PORTS)
    )


def scan_coverage_gaps(
    spark: SparkSession, data_dir: str, cutoff: datetime = EXAMPLE_CUTOFF
) -> DataFrame:
    """Find targets whose score is not backed by a successful scan since ``cutoff``."""
    return scan_health.coverage_gaps(
        scan_targets(spark, data_dir),
        read_table(spark, data_dir, schemas.PORT_REPORTS),
        read_documents(spark, data_dir, schemas.VULN_REPORTS),
        cutoff,
    )


def approx_scan_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate duration percentiles per scan type, for setting timeouts."""
    reports = read_tables(spark, data_dir, schemas.PORT_REPORTS, schemas.VULN_REPORTS)
    return scan_health.duration_percentiles(*reports)
