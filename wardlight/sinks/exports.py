"""Export findings as JSON records for systems that do not read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.schemas import FINDING_FIELDS, TableSpec

# Fields of an exported finding, in output order.
RECORD_FIELDS = (
    "vulnerability_id",
    "title",
    "description",
    "severity",
    "cvss_score",
    "solution",
    "reference_urls",
    "script_output",
    "confidence_level",
    "affected_port",
    "affected_service",
    "protocol",
)

FINDING_RECORDS = TableSpec(
    "finding_records",
    {"result_id": "bigint", "finding_no": "int"}
    | {name: FINDING_FIELDS[name] for name in RECORD_FIELDS},
)


def write_finding_records(findings: DataFrame, folder: str) -> None:
    """Write findings as JSON Lines, including null fields. ``folder`` must not already exist."""
    findings.select(*FINDING_RECORDS.columns).write.json(folder, ignoreNullFields=False)


def read_finding_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported findings; a malformed record fails the job."""
    return spark.read.schema(FINDING_RECORDS.ddl).json(folder, mode="FAILFAST")
