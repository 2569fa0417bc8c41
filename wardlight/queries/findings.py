"""Save and export spot-check findings, and report on the findings history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.display import format_finding_label
from wardlight.plans import finding_batches, findings
from wardlight.schemas import FINDINGS, SCAN_RESULTS, VALIDATORS_STATE
from wardlight.services.history import starting_from
from wardlight.services.vulnerabilities import save_finding_batches
from wardlight.session import new_work_path
from wardlight.sinks import exports
from wardlight.sinks.tables import Warehouse
from wardlight.sources.tables import read_table, read_tables


def finding_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return required-field and size-limit violations in pending findings."""
    return finding_batches.constraint_violations(
        read_table(spark, data_dir, SCAN_RESULTS)
    )


def vuln_batch_replace_day(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    keep_old: bool = False,
) -> DataFrame:
    """Save valid result batches and return the findings table without the ``id`` column."""
    with starting_from(
        data_dir, Warehouse.open(spark, warehouse_dir), FINDINGS
    ) as warehouse:
        save_finding_batches(
            read_table(spark, data_dir, SCAN_RESULTS), warehouse, keep_old
        )
    return warehouse.read(FINDINGS).drop("id")


def finding_json_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export pending findings as JSON to a new directory, then read them back and add labels."""
    output_dir = output_dir or new_work_path(spark, "export")
    results = read_table(spark, data_dir, SCAN_RESULTS).dropDuplicates(["result_id"])
    exports.write_finding_records(finding_batches.explode_findings(results), output_dir)
    return exports.read_finding_records(spark, output_dir).select(
        "result_id",
        "finding_no",
        format_finding_label().alias("label"),
        *exports.RECORD_FIELDS,
    )


def latest_vulnerabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings from each host's latest stored scan."""
    return findings.current_findings(read_table(spark, data_dir, FINDINGS))


def duplicate_finding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate stored findings, which penalise their host more than once."""
    return findings.duplicate_findings(read_table(spark, data_dir, FINDINGS))


def severity_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings and affected hosts by day and severity, with subtotals."""
    return findings.severity_totals(read_table(spark, data_dir, FINDINGS))


def vulnerability_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vulnerability's lifetime per host and whether it was fixed or recurred."""
    return findings.lifetimes(read_table(spark, data_dir, FINDINGS))


def time_to_fix_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves by severity: the share of vulnerabilities open after N days."""
    return findings.survival_curves(read_table(spark, data_dir, FINDINGS))


def findings_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by the validator's software version at scan time."""
    return findings.count_findings_by_version(
        *read_tables(spark, data_dir, FINDINGS, VALIDATORS_STATE)
    )
