"""Constraint definitions and data quality audits for the history tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlight import schemas
from wardlight.operators.constraints import Constraints, count_violations
from wardlight.schemas import HOST

_HOST_LENGTHS = {
    "ip_address": schemas.MAX_ADDRESS_LENGTH,
    "identity_key": schemas.MAX_IDENTITY_LENGTH,
}

# Required columns and size limits. A score of 99.95 would overflow its three-digit precision.
TABLE_RULES = {
    schemas.GOSSIP_PEERS.name: Constraints(
        required=(*HOST, "ts"), max_length=_HOST_LENGTHS
    ),
    schemas.VALIDATORS_STATE.name: Constraints(required=schemas.VALIDATORS_STATE.key),
    schemas.VALIDATOR_INFO.name: Constraints(required=schemas.VALIDATOR_INFO.key),
    schemas.OPEN_PORTS.name: Constraints(
        required=(*HOST, "protocol", "port", "ts"),
        max_length={**_HOST_LENGTHS, "protocol": 10, "service": 100},
    ),
    schemas.FINDINGS.name: Constraints(
        required=(
            *HOST,
            "vulnerability_id",
            "severity",
            "title",
            "scan_session_id",
            "scan_type",
            "ts",
        ),
        max_length={
            **_HOST_LENGTHS,
            "vulnerability_id": 100,
            "severity": 20,
            "title": 500,
            "affected_service": 100,
            "confidence_level": 20,
            "scan_type": 50,
        },
        below={"cvss_score": 99.95},
    ),
    schemas.SECURITY_SCORES.name: Constraints(
        required=tuple(schemas.SECURITY_SCORES.columns), max_length=_HOST_LENGTHS
    ),
}


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count checked rows and violations for each table and constraint."""
    audits = [
        count_violations(df, TABLE_RULES[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, audits)
