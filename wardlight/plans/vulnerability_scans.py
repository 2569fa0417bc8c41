"""Transform vulnerability reports into script outputs, findings and session records.

Duplicate reports are counted once. Deduplication runs last, when the rows are narrowest.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from wardlight.functions import scan_profiles, script_rules
from wardlight.functions.numbers import nan_to_null
from wardlight.functions.times import timestamp_literal
from wardlight.operators.nested import explode_with_position, with_computed
from wardlight.plans.finding_batches import derive_finding_id, with_finding_defaults
from wardlight.schemas import HOST, TRACED_FINDINGS
from wardlight.sources.scan_reports import parse_vulnerability_reports

SCRIPT_KEY = ["report_id", "script_no"]

# Metadata columns available without parsing the report body.
REPORT_HEADER_COLUMNS = ["report_id", "session_id", "scan_type", "scanned_at"]


def script_outputs(reports: DataFrame) -> DataFrame:
    """Return one row per script that ran against the scanned host."""
    scripts = _explode_scripts(reports).distinct()
    return scripts.withColumn(
        "is_candidate", script_rules.is_candidate(*_id_and_output())
    )


def validate_script_outputs(reports: DataFrame) -> DataFrame:
    """Flag whether each script's output indicates a finding, with the reason in ``verdict``."""
    verdict = script_rules.output_verdict(col("script_output"))
    verdicts = (
        _explode_scripts(reports)
        .select(*SCRIPT_KEY, verdict.alias("verdict"))
        .distinct()
    )
    return verdicts.withColumn(
        "is_valid", col("verdict").isin(*script_rules.VALID_VERDICTS)
    )


def classified_outputs(reports: DataFrame) -> DataFrame:
    """Derive the ID, title, severity and advisories of each valid output, for all script types."""
    valid_outputs = _explode_scripts(reports).filter(
        script_rules.is_valid_output(col("script_output"))
    )
    return valid_outputs.select(
        *SCRIPT_KEY, *script_rules.classify(*_id_and_output())
    ).distinct()


def error_counts(reports: DataFrame) -> DataFrame:
    """Count each report's vulnerability script outputs and those filtered out as errors."""
    outputs = F.filter(
        "scripts", lambda script: script_rules.is_candidate(*_id_and_output(script))
    )["script_output"]
    parsed = with_computed(parse_vulnerability_reports(reports), outputs=outputs)
    counts = parsed.select(
        "report_id",
        *HOST,
        size("outputs").alias("candidates"),
        size(F.filter("outputs", script_rules.is_script_error)).alias("filtered"),
    )
    return counts.distinct().withColumn("passed", col("candidates") - col("filtered"))


def vulnerability_scans(reports: DataFrame, host_copies: bool = False) -> DataFrame:
    """Return one row per distinct report, with ``is_usable`` and a ``findings`` array."""
    return with_findings(reports, host_copies).dropDuplicates(["report_id"])


def with_findings(reports: DataFrame, host_copies: bool = False) -> DataFrame:
    """Replace each report body with ``is_usable`` and ``findings``; row-wise and streaming-safe."""

    def build_finding(script: Column, index: Column) -> Column:
        finding = struct(
            (index + 1).alias("script_no"),
            *script_rules.classify(*_id_and_output(script)),
            script["port"].alias("affected_port"),
            script["service"].alias("affected_service"),
            script["protocol"].alias("protocol"),
            script["script_output"].alias("script_output"),
        )
        return when(script_rules.is_finding(*_id_and_output(script)), finding)

    parsed = parse_vulnerability_reports(reports, host_copies)
    scans = parsed.withColumn(
        "findings", array_compact(transform("scripts", build_finding))
    )
    return scans.drop("scripts")


def findings(scans: DataFrame) -> DataFrame:
    """Explode scans into one row per finding, with the affected port and service."""
    exploded = scans.select("report_id", *HOST, inline("findings"))
    return exploded.select(
        *SCRIPT_KEY, *[name for name in exploded.columns if name not in SCRIPT_KEY]
    )


def scan_results(scans: DataFrame) -> DataFrame:
    """Return one record per scan with nested findings, including failed and clean scans."""
    return scans.select(
        "report_id",
        "session_id",
        *HOST,
        "scan_type",
        scan_profiles.profile_details(col("scan_type"))["description"].alias(
            "scan_description"
        ),
        "scan_seconds",
        col("is_usable").alias("scan_success"),
        "findings",
        size("findings").alias("findings_count"),
    )


def finding_rows(scans: DataFrame) -> DataFrame:
    """Convert findings to ``vulnerability_scans`` table rows with report and script lineage."""
    exploded = scans.select("*", inline("findings")).withColumns(
        {
            "id": derive_finding_id("report", *SCRIPT_KEY),
            "description": col("script_output"),
            "scan_session_id": col("session_id"),
            "ts": col("scanned_at"),
        }
    )
    return with_finding_defaults(exploded).select(*TRACED_FINDINGS.columns)


def report_outcomes(scans: DataFrame) -> DataFrame:
    """Select the per-report fields needed to build session records."""
    return scans.select(
        *REPORT_HEADER_COLUMNS, "is_usable", size("findings").alias("findings")
    )


def session_records(
    outcomes: DataFrame, failed_at: datetime | None = None
) -> DataFrame:
    """Aggregate report outcomes by session; a null ``is_usable`` marks a pending report.

    A session with pending reports is marked as running, or as failed at ``failed_at`` if set.
    A malformed report counts as a failed host and does not fail the session.
    """
    is_complete = count("is_usable") == count("*")
    status, end_time = (
        ("failed", timestamp_literal(failed_at))
        if failed_at
        else ("running", lit(None))
    )
    return outcomes.groupBy("session_id").agg(
        min_by("scan_type", "report_id").alias("scan_type"),
        F.min("scanned_at").alias("start_time"),
        when(is_complete, F.max("scanned_at")).otherwise(end_time).alias("end_time"),
        count("*").cast("int").alias("total_ips"),
        count_if("is_usable").cast("int").alias("completed_ips"),
        count_if(~col("is_usable")).cast("int").alias("failed_ips"),
        coalesce(F.sum("findings"), lit(0)).cast("int").alias("total_vulnerabilities"),
        when(is_complete, "completed").otherwise(status).alias("status"),
    )


def findings_per_report(stored_findings: DataFrame) -> DataFrame:
    """Count total and high-severity stored findings per report."""
    return (
        stored_findings.dropna(subset="report_id")
        .groupBy("report_id", col("scan_session_id").alias("session_id"), *HOST)
        .agg(
            count("*").alias("findings"),
            count_if(col("severity") == "high").alias("high_findings"),
        )
    )


def profile_usage(reports: DataFrame) -> DataFrame:
    """Return the resolved profile, usage counts and average duration per requested scan type."""
    scan_type = col("scan_type")
    return (
        reports.select("report_id", "session_id", "scan_type", "scan_seconds")
        .distinct()
        .groupBy(scan_type)
        .agg(
            scan_profiles.profile_of(scan_type).alias("profile"),
            scan_profiles.profile_details(scan_type)["scanner_args"].alias(
                "scanner_args"
            ),
            count("*").alias("reports"),
            count_distinct("session_id").alias("sessions"),
            avg(nan_to_null("scan_seconds")).alias("average_seconds"),
        )
    )


def _explode_scripts(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per script, without deduplicating."""
    parsed = with_computed(parse_vulnerability_reports(reports), listed=col("scripts"))
    return explode_with_position(parsed, "listed", "script_no", "script").select(
        *SCRIPT_KEY, "script.*"
    )


def _id_and_output(script: Column | None = None) -> tuple[Column, Column]:
    """Return the script ID and output from a struct or, by default, from top-level columns."""
    get_field = col if script is None else script.getField
    return get_field("script_id"), get_field("script_output")
