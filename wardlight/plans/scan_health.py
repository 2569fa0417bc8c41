"""Scan health reports: stale penalties, overdue targets and scan durations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    percentile_approx,
    size,
    when,
)

from wardlight.functions.scoring import PORT_PENALTY
from wardlight.functions.times import timestamp_literal
from wardlight.operators.latest import latest_per_key
from wardlight.plans.scores import port_counts
from wardlight.schemas import HOST
from wardlight.sources.scan_reports import (
    parse_port_reports,
    parse_vulnerability_reports,
)

DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def stale_penalties(port_reports: DataFrame, ports: DataFrame) -> DataFrame:
    """Return hosts still penalized for open ports although their latest usable scan found none.

    A scan with no open ports writes no rows, so an earlier scan remains the latest one stored.
    """
    scans = (
        parse_port_reports(port_reports)
        .filter("is_usable")
        .select(
            *HOST,
            "report_id",
            "scanned_at",
            (size("open_ports") == 0).alias("is_clean"),
        )
    )
    clean_scans = latest_per_key(scans, HOST, ["scanned_at", "report_id"]).filter(
        "is_clean"
    )
    return (
        clean_scans.join(port_counts(ports), list(HOST))
        .filter(col("ports_ts") < col("scanned_at"))
        .select(
            *HOST,
            "report_id",
            col("scanned_at").alias("clean_at"),
            col("ports_ts").alias("stored_at"),
            col("open_ports_count").alias("stale_ports"),
            (col("open_ports_count") * PORT_PENALTY).alias("stale_penalty"),
        )
    )


def coverage_gaps(
    targets: DataFrame,
    port_reports: DataFrame,
    vuln_reports: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Return targets missing a successful port scan or vulnerability scan since ``cutoff``."""

    def get_last_scan(reports: DataFrame, output_col: str) -> DataFrame:
        return reports.groupBy(*HOST).agg(F.max("scanned_at").alias(output_col))

    usable_vuln_reports = parse_vulnerability_reports(vuln_reports).filter("is_usable")
    port_scan_due, vuln_scan_due = (
        coalesce(col(name) < timestamp_literal(cutoff), lit(True))
        for name in ("last_port_scan", "last_vuln_scan")
    )
    gap = (
        when(port_scan_due & vuln_scan_due, "both")
        .when(port_scan_due, "ports")
        .when(vuln_scan_due, "vulnerabilities")
    )
    return (
        targets.join(
            get_last_scan(port_reports.filter("success"), "last_port_scan"),
            list(HOST),
            "left",
        )
        .join(get_last_scan(usable_vuln_reports, "last_vuln_scan"), list(HOST), "left")
        .select(*targets.columns, "last_port_scan", "last_vuln_scan", gap.alias("gap"))
        .dropna(subset="gap")
    )


def duration_percentiles(port_reports: DataFrame, vuln_reports: DataFrame) -> DataFrame:
    """Return the maximum duration and percentiles per scan kind, using a mergeable quantile sketch."""
    all_reports = port_reports.withColumn("scan_kind", lit("port")).unionByName(
        vuln_reports.withColumn("scan_kind", concat(lit("vuln:"), "scan_type")),
        allowMissingColumns=True,
    )
    durations = (
        all_reports.select("scan_kind", "report_id", "scan_seconds").dropna().distinct()
    )
    percentiles = percentile_approx(
        "scan_seconds", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return durations.groupBy("scan_kind").agg(
        count("*").alias("scans"),
        F.max("scan_seconds").alias("max_seconds"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(DURATION_QUANTILES)
        ],
    )
