"""Vulnerability scan queries: report parsing and findings ingestion."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlight.functions.times import TimeRange
from wardlight.plans import vulnerability_scans as scans
from wardlight.plans.sessions import with_stored_finding_count
from wardlight.queries.scores import EXAMPLE_RUN_TIME
from wardlight.schemas import FINDINGS, SCAN_SESSIONS, TRACED_FINDINGS, VULN_REPORTS
from wardlight.services import vulnerabilities
from wardlight.services.history import get_current_targets, starting_from
from wardlight.sinks.tables import Warehouse
from wardlight.sources.tables import read_documents, read_table

EXAMPLE_STOP = datetime(2025, 3, 22, tzinfo=timezone.utc)
EXAMPLE_FAILURE = datetime(2025, 3, 22, 5, tzinfo=timezone.utc)


def vuln_script_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the scanned host's port-level and host-level script outputs from each report."""
    return scans.script_outputs(read_documents(spark, data_dir, VULN_REPORTS))


def script_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's vulnerability script outputs that are only errors or status messages."""
    return scans.error_counts(read_documents(spark, data_dir, VULN_REPORTS))


def script_output_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each script output is a valid finding, with the reason."""
    return scans.validate_script_outputs(read_documents(spark, data_dir, VULN_REPORTS))


def script_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, title, severity and advisory links for each valid script output."""
    return scans.classified_outputs(read_documents(spark, data_dir, VULN_REPORTS))


def vuln_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classified findings from all reports without saving them."""
    reports = read_documents(spark, data_dir, VULN_REPORTS)
    return scans.findings(scans.vulnerability_scans(reports))


def vuln_findings_with_host_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings in the legacy format, which duplicates port findings at the host level."""
    reports = read_documents(spark, data_dir, VULN_REPORTS)
    return scans.findings(scans.vulnerability_scans(reports, host_copies=True))


def vuln_report_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per vulnerability scan with nested findings, including failed scans."""
    reports = read_documents(spark, data_dir, VULN_REPORTS)
    return scans.scan_results(scans.vulnerability_scans(reports))


def scan_profile_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved profile and usage metrics for each requested scan type."""
    return scans.profile_usage(read_table(spark, data_dir, VULN_REPORTS))


def vuln_report_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Append findings from the targets' reports and return the findings table without ``id``."""
    with starting_from(
        data_dir, Warehouse.open(spark, warehouse_dir), FINDINGS
    ) as warehouse:
        reports = read_documents(spark, data_dir, VULN_REPORTS)
        targets = get_current_targets(data_dir, warehouse, limit)
        vulnerabilities.ingest_vulnerability_reports(reports, warehouse, targets)
    return warehouse.read(FINDINGS).drop("id")


def vuln_session_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Finalize each vulnerability scan session with its counters and return the sessions table."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    reports = read_documents(spark, data_dir, VULN_REPORTS)
    outcomes = scans.report_outcomes(scans.vulnerability_scans(reports))
    vulnerabilities.record_sessions(outcomes, warehouse)
    return warehouse.read(SCAN_SESSIONS).drop("scan_parameters")


def vuln_ingest_resume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_at: datetime = EXAMPLE_STOP,
) -> DataFrame:
    """Load reports up to ``stop_at``, resume with all, and count stored findings per report."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    reports = read_documents(spark, data_dir, VULN_REPORTS)
    vulnerabilities.ReportLoad(reports, warehouse).save_findings(
        TimeRange(until=stop_at)
    )
    vulnerabilities.ingest_vulnerability_reports(reports, warehouse)
    return scans.findings_per_report(warehouse.read(TRACED_FINDINGS))


def vuln_session_lifecycle(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    stop_at: datetime = EXAMPLE_FAILURE,
    run_time: datetime = EXAMPLE_RUN_TIME,
) -> DataFrame:
    """Simulate an interrupted and restarted load, and return the session state at each phase."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    warehouse.table(FINDINGS).create_if_absent()
    reports = read_documents(spark, data_dir, VULN_REPORTS)

    def snapshot_sessions(phase: str) -> DataFrame:
        sessions = warehouse.read(SCAN_SESSIONS).drop("scan_parameters")
        snapshot = with_stored_finding_count(sessions, warehouse.read(FINDINGS))
        return snapshot.select(
            "session_id", lit(phase).alias("phase"), *snapshot.columns[1:]
        )

    first_run = vulnerabilities.ReportLoad(reports, warehouse, run_time=run_time)
    with suppress(InterruptedError), first_run:
        started = snapshot_sessions("started")
        first_run.save(TimeRange(until=stop_at))
        raise InterruptedError(f"Stopped before the reports of {stop_at}")
    interrupted = snapshot_sessions("interrupted")
    vulnerabilities.ingest_vulnerability_reports(reports, warehouse, run_time=run_time)
    return started.union(interrupted).union(snapshot_sessions("resumed"))
