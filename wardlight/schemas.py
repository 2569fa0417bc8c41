"""Names, schemas and partitioning of the tables that the services read and write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Composite key for a host. Identities can change addresses and share them.
HOST = ("ip_address", "identity_key")

# Maximum lengths of stored identity keys and addresses.
MAX_IDENTITY_LENGTH = 44
MAX_ADDRESS_LENGTH = 50

DAY_COLUMN = "snapshot_date"
BUCKET_COLUMN = "key_bucket"
PARTITION_TYPES = {DAY_COLUMN: "date", BUCKET_COLUMN: "int"}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (column names to SQL types) and partitioning.

    History tables are partitioned by the UTC date of their ``day_of`` column. Current-state
    tables have no such column and are partitioned by a hash of their ``key``. ``folders`` lists
    additional partition columns that precede the date or bucket in the directory layout.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    day_of: str | None = None
    folders: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def partition_column(self) -> str:
        """The derived column used to partition the table in a warehouse."""
        return DAY_COLUMN if self.day_of else BUCKET_COLUMN

    def path(self, base_dir: str) -> str:
        """Return the path of the table's Parquet file or directory under ``base_dir``."""
        return f"{str(base_dir).rstrip('/')}/{self.name}.parquet"

    def with_columns(self, **columns: str) -> TableSpec:
        """Return a copy with additional columns, which read as null from files that lack them."""
        return replace(self, columns={**self.columns, **columns})


def struct_ddl(fields: Mapping[str, str]) -> str:
    """Return the DDL type string for a struct with the given fields."""
    return (
        "struct<"
        + ", ".join(f"{name}: {sql_type}" for name, sql_type in fields.items())
        + ">"
    )


# Raw input tables awaiting ingestion.

FEED_FILES = TableSpec(
    "feed_files",
    {
        "file_id": "bigint",
        "collector_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("file_id",),
    day_of="fetched_at",
)

PORT_REPORTS = TableSpec(
    "port_reports",
    {
        "report_id": "bigint",
        "run_id": "bigint",
        "ip_address": "string",
        "identity_key": "string",
        "scanned_at": "timestamp",
        "scan_seconds": "double",
        "success": "boolean",
        "xml_data": "string",
        "json_data": "string",
        "error_text": "string",
    },
    key=("report_id",),
    day_of="scanned_at",
)

VULN_REPORTS = TableSpec(
    "vuln_reports",
    {
        "report_id": "bigint",
        "session_id": "string",
        "ip_address": "string",
        "identity_key": "string",
        "scan_type": "string",
        "scanned_at": "timestamp",
        "scan_seconds": "double",
        "xml_data": "string",
    },
    key=("report_id",),
    day_of="scanned_at",
)

FINDING_FIELDS = {
    "vulnerability_id": "string",
    "severity": "string",
    "cvss_score": "double",
    "title": "string",
    "description": "string",
    "solution": "string",
    "reference_urls": "array<string>",
    "affected_service": "string",
    "affected_port": "int",
    "protocol": "string",
    "script_output": "string",
    "confidence_level": "string",
    "verified": "boolean",
}

SCAN_RESULTS = TableSpec(
    "scan_results",
    {
        "result_id": "bigint",
        "batch_id": "bigint",
        "saved_at": "timestamp",
        "ip_address": "string",
        "identity_key": "string",
        "scan_session_id": "string",
        "scan_type": "string",
        "vulnerabilities": f"array<{struct_ddl(FINDING_FIELDS)}>",
    },
    key=("result_id",),
    day_of="saved_at",
)

SESSION_EVENTS = TableSpec(
    "session_events",
    {
        "event_id": "bigint",
        "session_id": "string",
        "event_time": "timestamp",
        "kind": "string",
        "scan_type": "string",
        "total_ips": "int",
        "max_threads": "int",
        "completed_ips": "int",
        "failed_ips": "int",
        "total_vulnerabilities": "int",
        "status": "string",
    },
    key=("event_id",),
    day_of="event_time",
)

# History tables.

GOSSIP_PEERS = TableSpec(
    "gossip_peers",
    {
        "identity_key": "string",
        "ip_address": "string",
        "gossip_port": "int",
        "tpu_port": "int",
        "tpu_quic_port": "int",
        "ts": "timestamp",
    },
    key=("identity_key", "ts"),
    day_of="ts",
)

VALIDATORS_STATE = TableSpec(
    "validators_state",
    {
        "identity_key": "string",
        "vote_account": "string",
        "commission": "int",
        "version": "string",
        "is_delinquent": "boolean",
        "skip_rate": "double",
        "activated_stake": "bigint",
        "credits": "bigint",
        "last_vote": "bigint",
        "root_slot": "bigint",
        "epoch_credits": "bigint",
        "ts": "timestamp",
    },
    key=("identity_key", "ts"),
    day_of="ts",
)

VALIDATOR_INFO = TableSpec(
    "validator_info",
    {
        "identity_pubkey": "string",
        "info_pubkey": "string",
        "name": "string",
        "details": "string",
        "website": "string",
        "icon_url": "string",
        "keybase_username": "string",
        "ts": "timestamp",
    },
    key=("identity_pubkey", "ts"),
    day_of="ts",
)

OPEN_PORTS = TableSpec(
    "ip_open_ports",
    {
        "ip_address": "string",
        "identity_key": "string",
        "protocol": "string",
        "port": "int",
        "service": "string",
        "ts": "timestamp",
    },
    day_of="ts",
)

FINDINGS = TableSpec(
    "vulnerability_scans",
    {
        "id": "bigint",
        "ip_address": "string",
        "identity_key": "string",
        "vulnerability_id": "string",
        "severity": "string",
        "cvss_score": "decimal(3,1)",
        "title": "string",
        "description": "string",
        "solution": "string",
        "reference_urls": "array<string>",
        "affected_service": "string",
        "affected_port": "int",
        "script_output": "string",
        "confidence_level": "string",
        "verified": "boolean",
        "scan_session_id": "string",
        "scan_type": "string",
        "ts": "timestamp",
    },
    day_of="ts",
)

SECURITY_SCORES = TableSpec(
    "security_scores",
    {
        "ip_address": "string",
        "identity_key": "string",
        "security_score": "int",
        "open_ports_count": "int",
        "vulnerabilities_count": "int",
        "open_ports_penalty": "int",
        "vulnerabilities_penalty": "int",
        "base_score": "int",
        "ts": "timestamp",
    },
    day_of="ts",
)

HISTORY_TABLES = (
    GOSSIP_PEERS,
    VALIDATORS_STATE,
    VALIDATOR_INFO,
    OPEN_PORTS,
    FINDINGS,
    SECURITY_SCORES,
)

# Write-side history schemas. Lineage columns record each row's source file or report so that reruns
# and late-arriving data can be detected. These columns are null for imported rows.
_FILE_LINEAGE_COLUMNS = {"fetched_at": "timestamp", "file_id": "bigint"}
TRACED_PEERS = GOSSIP_PEERS.with_columns(**_FILE_LINEAGE_COLUMNS)
TRACED_STATE = VALIDATORS_STATE.with_columns(**_FILE_LINEAGE_COLUMNS)
TRACED_INFO = VALIDATOR_INFO.with_columns(**_FILE_LINEAGE_COLUMNS)
TRACED_PORTS = OPEN_PORTS.with_columns(report_id="bigint")
TRACED_FINDINGS = replace(
    FINDINGS.with_columns(report_id="bigint", script_no="int"),
    key=("report_id", "script_no"),
)
TRACED_HISTORY = (
    TRACED_PEERS,
    TRACED_STATE,
    TRACED_INFO,
    TRACED_PORTS,
    TRACED_FINDINGS,
    SECURITY_SCORES,
)

SCAN_SESSIONS = TableSpec(
    "vulnerability_scan_sessions",
    {
        "session_id": "string",
        "scan_type": "string",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "total_ips": "int",
        "completed_ips": "int",
        "failed_ips": "int",
        "total_vulnerabilities": "int",
        "scan_parameters": "string",
        "status": "string",
    },
    key=("session_id",),
)
