"""Reports on the stored history of vulnerability findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    grouping_id,
    lit,
    product,
    sha2,
    struct,
    when,
)

from wardlight.functions.display import or_unknown
from wardlight.functions.times import DAY, seconds_between, utc_day
from wardlight.operators.joins import lookup_join
from wardlight.operators.latest import latest_snapshot
from wardlight.operators.timelines import as_of_join, compare_snapshots
from wardlight.schemas import HOST
from wardlight.session import checkpoint
from wardlight.sources.scan_reports import HOST_SERVICE


def current_findings(findings_df: DataFrame) -> DataFrame:
    """Return all findings from each host's latest stored scan, which its score is based on."""
    projected_df = findings_df.select(
        "id", *HOST, "vulnerability_id", "severity", "cvss_score", "ts"
    )
    return latest_snapshot(projected_df, HOST)


def duplicate_findings(findings_df: DataFrame) -> DataFrame:
    """Return duplicates within a scan: repeated findings and host-level copies of port findings.

    Script outputs can be large, so they are compared by SHA-256 digest and never shuffled.
    """
    port = col("affected_port")
    service = col("affected_service")
    # Wrap the join keys in structs for null-safe equality.
    finding_key = struct(
        *HOST, "ts", "vulnerability_id", sha2("script_output", 256).alias("output")
    )
    location = struct(port, service).alias("place")
    keyed_df = checkpoint(
        findings_df.select("id", finding_key.alias("what"), location, port, service)
    )
    first_ids_df = keyed_df.groupBy("what", "place").agg(F.min("id").alias("first_id"))
    port_ids_df = (
        keyed_df.filter(port.isNotNull())
        .groupBy("what")
        .agg(F.min("id").alias("port_id"))
    )
    joined_df = lookup_join(
        lookup_join(keyed_df, first_ids_df, ["what", "place"]),
        port_ids_df,
        ["what"],
        "left",
    )

    is_host_copy = (
        service.eqNullSafe(HOST_SERVICE) & port.isNull() & col("port_id").isNotNull()
    )
    return joined_df.filter(is_host_copy | (col("id") > col("first_id"))).select(
        "id",
        *[col("what")[name].alias(name) for name in (*HOST, "ts")],
        when(is_host_copy, "host_copy").otherwise("repeat").alias("reason"),
        when(is_host_copy, col("port_id"))
        .otherwise(col("first_id"))
        .alias("original_id"),
    )


def severity_totals(findings_df: DataFrame) -> DataFrame:
    """Count findings and affected hosts by day and severity, with subtotals and a grand total."""
    grouping_levels = lit(["day_severity", "day", "severity", "all"])
    return (
        findings_df.withColumn("day", utc_day("ts"))
        .cube("day", "severity")
        .agg(
            get(grouping_levels, grouping_id().cast("int")).alias("level"),
            count("*").alias("findings"),
            count_distinct(*HOST).alias("hosts"),
            count_distinct("vulnerability_id").alias("vulnerabilities"),
            count_if("verified").alias("verified_findings"),
        )
        .select(
            "level",
            "day",
            "severity",
            "findings",
            "hosts",
            "vulnerabilities",
            "verified_findings",
        )
    )


def lifetimes(findings_df: DataFrame) -> DataFrame:
    """Return the days open, fix time and recurrence count for each host and vulnerability."""
    is_present, ts = col("is_present"), col("ts")
    first_seen = F.min(ts)
    last_seen = F.max(when(is_present, ts))
    fixed_at = when(F.max(ts) > last_seen, F.max(ts))
    return (
        compare_snapshots(findings_df, HOST, ["vulnerability_id"])
        .groupBy(*HOST, "vulnerability_id")
        .agg(
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            count_if(is_present).alias("scans_seen"),
            fixed_at.alias("fixed_at"),
            (seconds_between(first_seen, F.max(ts)) / DAY.total_seconds()).alias(
                "days_open"
            ),
            (count_if(is_present & ~col("was_present")) - 1).alias("relapses"),
        )
    )


def survival_curves(findings_df: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier estimates of the share of cases still open, by severity and age in days.

    A case is one vulnerability on one host, classified by its highest recorded severity. Cases
    with no observed fix are right-censored at their age. The windows process one row per day.
    """
    case_keys = [*HOST, "vulnerability_id"]
    severity_order = "high", "medium", "low"
    observed_levels = [
        when(bool_or(col("severity") == level), level) for level in severity_order
    ]
    max_severity_df = findings_df.groupBy(*case_keys).agg(
        coalesce(*observed_levels, lit("info")).alias("severity")
    )
    age_counts_df = (
        lifetimes(findings_df)
        .join(max_severity_df, case_keys)
        .groupBy("severity", floor("days_open").cast("int").alias("age_days"))
        .agg(count("*").alias("cases"), count("fixed_at").alias("fixed_cases"))
    )
    severity_window = Window.partitionBy("severity")
    at_risk = F.sum("cases").over(severity_window.orderBy(desc("age_days")))
    conditional_survival = 1 - col("fixed_cases") / col("at_risk")
    return age_counts_df.withColumn("at_risk", at_risk).select(
        "severity",
        "age_days",
        "at_risk",
        "fixed_cases",
        (col("cases") - col("fixed_cases")).alias("censored_cases"),
        product(conditional_survival)
        .over(severity_window.orderBy("age_days"))
        .alias("open_share"),
    )


def count_findings_by_version(findings_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Count findings by severity and the validator's software version at scan time."""
    scan_counts_df = findings_df.groupBy("identity_key", "ts", "severity").count()
    versions_df = state_df.select("identity_key", "ts", "version")
    return (
        as_of_join(checkpoint(scan_counts_df), versions_df, ["identity_key"])
        .groupBy(or_unknown("version").alias("version"), "severity")
        .agg(
            F.sum("count").alias("findings"),
            count_distinct("identity_key").alias("validators"),
        )
    )
