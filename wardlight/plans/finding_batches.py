"""Flatten and validate nested spot-check results for loading into the findings table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, xxhash64

from wardlight.functions.times import utc_day
from wardlight.operators.constraints import violations
from wardlight.operators.joins import lookup_join
from wardlight.operators.latest import latest_snapshot
from wardlight.operators.nested import explode_with_position
from wardlight.plans.table_rules import TABLE_RULES
from wardlight.schemas import FINDINGS, HOST

# Default values for optional finding columns that are missing or null in the source.
FINDING_DEFAULTS = {
    "cvss_score": None,
    "description": "",
    "solution": "",
    "reference_urls": [],
    "script_output": "",
    "confidence_level": "medium",
    "verified": False,
}


def derive_finding_id(source: str, *key_columns: str) -> Column:
    """Derive a deterministic finding ID. It is always negative, unlike imported serial IDs."""
    return xxhash64(lit(source), *key_columns).bitwiseOR(-(2**63))


def with_finding_defaults(df: DataFrame) -> DataFrame:
    """Fill missing or null optional finding columns with their defaults."""

    def fill_default(name: str, default: object) -> Column:
        source_columns = [name] if name in df.columns else []
        return coalesce(*source_columns, lit(default)).try_cast(FINDINGS.columns[name])

    return df.withColumns(
        {name: fill_default(name, value) for name, value in FINDING_DEFAULTS.items()}
    )


def explode_findings(results_df: DataFrame) -> DataFrame:
    """Explode results into one row per finding, with ``finding_no`` and the parent's columns."""
    exploded_df = explode_with_position(
        results_df, "vulnerabilities", "finding_no", "finding"
    )
    return exploded_df.select("*", "finding.*").drop("vulnerabilities", "finding")


def constraint_violations(results_df: DataFrame) -> DataFrame:
    """Return all violations of the findings table's constraints among pending findings."""
    id_columns = ["result_id", "finding_no", "batch_id"]
    violations_df = violations(
        explode_findings(results_df), TABLE_RULES[FINDINGS.name], id_columns
    ).distinct()
    return violations_df.select(
        "result_id", "finding_no", "column_name", "batch_id", "violation"
    )


def validate_batches(results_df: DataFrame) -> DataFrame:
    """Return each batch's ``ts`` and ``violations`` count. Any violation rejects the whole batch."""
    batches_df = results_df.groupBy("batch_id").agg(F.max("saved_at").alias("ts"))
    violations_by_batch = constraint_violations(results_df).groupBy("batch_id")
    return batches_df.join(
        violations_by_batch.agg(count("*").alias("violations")), "batch_id", "left"
    ).fillna(0)


def accepted_batch_rows(
    results_df: DataFrame, validation_df: DataFrame, keep_old: bool = False
) -> DataFrame:
    """Return the findings table rows from batches that passed validation.

    A batch overwrites that day's rows for every host it has findings for, so only the latest
    batch per host and day is kept, unless ``keep_old`` is set.
    """
    valid_batches_df = validation_df.filter(col("violations") == 0).drop("violations")
    non_empty_df = results_df.filter(size("vulnerabilities") > 0).dropDuplicates(
        ["result_id"]
    )
    accepted_df = lookup_join(non_empty_df, valid_batches_df, ["batch_id"]).withColumn(
        "day", utc_day("ts")
    )
    if not keep_old:
        accepted_df = latest_snapshot(accepted_df, [*HOST, "day"], ["ts", "batch_id"])
    findings_df = explode_findings(accepted_df).withColumn(
        "id", derive_finding_id("result", "result_id", "finding_no")
    )
    return with_finding_defaults(findings_df).select(*FINDINGS.columns)
