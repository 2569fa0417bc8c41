"""Ports service: ingest scan reports and overwrite the open ports for each host and day."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from wardlight.functions.times import ALL_TIME, TimeRange
from wardlight.operators.joins import lookup_join, prefilter_by_keys
from wardlight.plans import port_scans, report_files
from wardlight.schemas import HOST, TRACED_PORTS, TableSpec
from wardlight.session import checkpoint
from wardlight.sinks.tables import Warehouse
from wardlight.sources.files import read_report_files

log = logging.getLogger(__name__)

PORT_FILES = TableSpec(
    "port_report_files",
    {
        "report_id": "bigint",
        "path": "string",
        "scanned_at": "timestamp",
        "ip_address": "string",
        "format": "string",
        "outcome": "string",
        "open_ports": "array<struct<port: int, protocol: string, service: string>>",
    },
    key=("report_id",),
    day_of="scanned_at",
)


def ingest_port_reports(
    reports: DataFrame,
    targets: DataFrame,
    warehouse: Warehouse,
    keep_old: bool = False,
    clear_closed: bool = False,
) -> dict:
    """Overwrite each target's rows for a day with the open ports from its latest scan that day.

    Scans with no open ports are ignored unless ``clear_closed`` is set, in which case they clear
    the host's rows for that day. ``keep_old`` appends the ports from every scan and deletes nothing.
    """
    targets = checkpoint(targets.select(*HOST))
    parsed = port_scans.port_scans(prefilter_by_keys(reports, targets, HOST))
    scans = checkpoint(lookup_join(parsed, targets, HOST, "left_semi"))
    return _save_scans(scans, warehouse, keep_old, clear_closed)


def load_port_report_folder(
    path: str,
    targets: DataFrame,
    warehouse: Warehouse,
    run_time: datetime | None = None,
    keep_old: bool = False,
    period: TimeRange = ALL_TIME,
) -> dict:
    """Like ``ingest_port_reports``, for a folder of ``<address>.xml`` and ``<address>.json`` files.

    Scans are timestamped with ``run_time``, falling back to the file timestamp, and filtered to
    ``period``. Each file's outcome is recorded in the ``port_report_files`` table.
    """
    files = read_report_files(warehouse.spark, path, run_time).filter(
        period.holds("scanned_at")
    )
    outcomes = checkpoint(report_files.port_file_outcomes(files, targets))
    metrics = _save_scans(
        report_files.port_scans_from_files(outcomes, targets), warehouse, keep_old
    )
    warehouse.table(PORT_FILES).upsert(outcomes)
    return metrics | {
        "files": dict(sorted(outcomes.groupBy("outcome").count().collect()))
    }


def describe_port_files(warehouse: Warehouse) -> DataFrame:
    """Return each recorded file with its outcome, open ports and stored row count."""
    counts = (
        warehouse.read(TRACED_PORTS)
        .groupBy("report_id")
        .agg(count("*").alias("rows_saved"))
    )
    files_with_counts = warehouse.read(PORT_FILES).join(counts, "report_id", "left")
    return files_with_counts.drop("report_id").fillna(0, "rows_saved")


def save_port_batches(
    reports: DataFrame, warehouse: Warehouse, keep_old: bool = False
) -> int:
    """Write each run as a batch with a single timestamp and return the number of rows written.

    A batch overwrites that day's rows for every host it reached, even hosts with no open ports.
    The net result of all batches is computed first and written in one job to avoid partial batches.
    """
    batched = port_scans.batched_scans(checkpoint(port_scans.port_scans(reports)))
    table = warehouse.table(TRACED_PORTS)
    if keep_old:
        return table.append_keeping_old(port_scans.port_rows(batched, "ts"))
    latest_scans = checkpoint(port_scans.last_batch_per_day(batched))
    return table.replace(
        port_scans.port_rows(latest_scans, "ts"), HOST, also_clear=latest_scans
    )


def _save_scans(
    scans: DataFrame, warehouse: Warehouse, keep_old: bool, clear_closed: bool = False
) -> dict:
    open_port_scans = port_scans.filter_scans_with_open_ports(scans)
    table = warehouse.table(TRACED_PORTS)
    if keep_old:
        written_count = table.append_keeping_old(port_scans.port_rows(open_port_scans))
    else:
        latest_scans = port_scans.last_scan_per_day(
            scans.filter("is_usable") if clear_closed else open_port_scans
        )
        scanned_days = (
            latest_scans.withColumnRenamed("scanned_at", "ts") if clear_closed else None
        )
        written_count = table.replace(
            port_scans.port_rows(latest_scans), HOST, also_clear=scanned_days
        )

    counts = scans.agg(
        count_if("success").alias("hosts_scanned"),
        count_if(~col("success")).alias("hosts_failed"),
    )
    metrics = counts.first().asDict() | {"ports_saved": written_count}
    log.info("port reports: %s", metrics)
    return metrics
