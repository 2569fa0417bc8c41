"""Parse and ingest port scan reports, and report on stored open ports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import open_ports, port_scans
from wardlight.queries.validators import scan_targets
from wardlight.schemas import OPEN_PORTS, PORT_REPORTS
from wardlight.services import ports
from wardlight.services.history import get_current_targets, starting_from
from wardlight.sinks.tables import Warehouse
from wardlight.sources.tables import read_documents, read_table


def open_port_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract open ports from each port report's XML, falling back to its JSON."""
    scans = port_scans.port_scans(read_documents(spark, data_dir, PORT_REPORTS))
    return port_scans.explode_open_ports(scans)


def port_report_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per port scan with nested open ports, including failed scans."""
    scans = port_scans.port_scans(read_documents(spark, data_dir, PORT_REPORTS))
    return port_scans.scan_results(scans)


def port_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successes, failures, ports found and throughput for each port scan run."""
    return port_scans.run_summaries(read_documents(spark, data_dir, PORT_REPORTS))


def port_report_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    limit: int | None = None,
    keep_old: bool = False,
    clear_closed: bool = False,
) -> DataFrame:
    """Ingest the targets' port reports, overwriting by host and day, and return the ports table."""
    with starting_from(
        data_dir, Warehouse.open(spark, warehouse_dir), OPEN_PORTS
    ) as warehouse:
        reports = read_documents(spark, data_dir, PORT_REPORTS)
        targets = get_current_targets(data_dir, warehouse, limit)
        ports.ingest_port_reports(reports, targets, warehouse, keep_old, clear_closed)
    return warehouse.read(OPEN_PORTS)


def port_batch_replace_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    keep_old: bool = False,
) -> DataFrame:
    """Save each port scan run as one batch with a shared timestamp, and return the ports table."""
    with starting_from(
        data_dir, Warehouse.open(spark, warehouse_dir), OPEN_PORTS
    ) as warehouse:
        ports.save_port_batches(
            read_documents(spark, data_dir, PORT_REPORTS), warehouse, keep_old
        )
    return warehouse.read(OPEN_PORTS)


def latest_open_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open ports from each host's latest stored scan."""
    return open_ports.current_ports(read_table(spark, data_dir, OPEN_PORTS))


def port_uniqueness_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with the same address, port, protocol and timestamp."""
    return open_ports.uniqueness_violations(read_table(spark, data_dir, OPEN_PORTS))


def exposed_service_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ports open on targets, with the most common service for each port."""
    port_history = read_table(spark, data_dir, OPEN_PORTS)
    return open_ports.exposure_ranking(scan_targets(spark, data_dir), port_history)


def frequent_port_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of open ports across hosts."""
    return open_ports.frequent_port_sets(read_table(spark, data_dir, OPEN_PORTS))
