"""Transform port scan reports into open-port rows and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from wardlight.functions.arrays import or_empty
from wardlight.functions.times import seconds_between, utc_day
from wardlight.operators.joins import lookup_join
from wardlight.operators.latest import latest_per_key, latest_snapshot
from wardlight.operators.nested import explode_with_position
from wardlight.schemas import HOST, OPEN_PORTS
from wardlight.sources.scan_reports import parse_port_reports

# Maximum number of failed addresses listed in a run summary.
MAX_LISTED_FAILURES = 10


def port_scans(reports: DataFrame) -> DataFrame:
    """Parse reports into scans with an ``open_ports`` array, deduplicated by ``report_id``."""
    return parse_port_reports(reports).dropDuplicates(["report_id"])


def explode_open_ports(scans: DataFrame) -> DataFrame:
    """Explode each scan into one row per open port, numbered in document order."""
    entries = explode_with_position(scans, "open_ports", "entry_no", "entry")
    return entries.select("report_id", "entry_no", *HOST, "source", "entry.*")


def scan_results(scans: DataFrame) -> DataFrame:
    """Return one result record per scan, including failed and empty scans."""
    return scans.select(
        "report_id",
        *HOST,
        col("success").alias("scan_success"),
        when(~col("success"), col("error_text")).alias("error_text"),
        "open_ports",
        size("open_ports").alias("ports_found"),
    )


def port_rows(scans: DataFrame, timestamp_col: str = "scanned_at") -> DataFrame:
    """Build ``ip_open_ports`` rows plus ``report_id``, taking ``ts`` from ``timestamp_col``."""
    rows = scans.select(
        *HOST, inline("open_ports"), col(timestamp_col).alias("ts"), "report_id"
    )
    return rows.select(*OPEN_PORTS.columns, "report_id")


def filter_scans_with_open_ports(scans: DataFrame) -> DataFrame:
    """Return the scans that found at least one open port."""
    return scans.filter(size("open_ports") > 0)


def last_scan_per_day(scans: DataFrame) -> DataFrame:
    """Return the latest scan per host and UTC day."""
    with_day = scans.withColumn("day", utc_day("scanned_at"))
    return latest_per_key(with_day, [*HOST, "day"], ["scanned_at", "report_id"]).drop(
        "day"
    )


def batched_scans(scans: DataFrame) -> DataFrame:
    """Return successful scans from runs that found any open port, with the run's end as ``ts``."""
    runs = (
        scans.groupBy("run_id")
        .agg(
            F.max("scanned_at").alias("ts"),
            F.max(size("open_ports")).alias("most_ports"),
        )
        .filter(col("most_ports") > 0)
        .drop("most_ports")
    )
    return lookup_join(scans.filter("success"), runs, ["run_id"])


def last_batch_per_day(batches: DataFrame) -> DataFrame:
    """Return the latest batch per host and UTC day, as if each had overwritten the previous one."""
    with_day = batches.withColumn("day", utc_day("ts"))
    return latest_snapshot(with_day, [*HOST, "day"], ["ts", "run_id"]).drop("day")


def run_summaries(reports: DataFrame) -> DataFrame:
    """Summarize each run: successes, failures, ports found, timing and first failed addresses."""
    success_count = count_if("success")
    total_seconds = seconds_between(F.min("scanned_at"), F.max("scanned_at"))
    totals = (
        port_scans(reports)
        .groupBy("run_id")
        .agg(
            success_count.alias("succeeded"),
            count_if(~col("success")).alias("failed"),
            (100.0 * success_count / count("*")).alias("success_rate"),
            F.sum(size("open_ports")).alias("ports_found"),
            total_seconds.alias("total_seconds"),
            try_divide(total_seconds, success_count).alias("seconds_per_success"),
        )
    )
    summaries = totals.join(_first_failures(reports), "run_id", "left")
    return summaries.withColumn("first_failures", or_empty(col("first_failures")))


def _first_failures(reports: DataFrame) -> DataFrame:
    """Collect each run's earliest failed addresses, filtering by rank first to bound array size."""
    sort_cols = ("scanned_at", "report_id", "ip_address")
    failures = reports.filter(~col("success")).select("run_id", *sort_cols).distinct()
    rank = row_number().over(Window.partitionBy("run_id").orderBy(*sort_cols))
    return (
        failures.withColumn("place", rank)
        .filter(col("place") <= MAX_LISTED_FAILURES)
        .groupBy("run_id")
        .agg(
            sort_array(collect_list(struct(*sort_cols)))["ip_address"].alias(
                "first_failures"
            )
        )
    )
