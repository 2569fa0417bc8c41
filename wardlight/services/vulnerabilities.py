"""Vulnerability service: ingest scan reports, append findings and track scan sessions."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from wardlight.functions.times import ALL_TIME, TimeRange
from wardlight.operators.joins import lookup_join, prefilter_by_keys
from wardlight.plans import finding_batches, report_files, sessions, vulnerability_scans
from wardlight.plans.vulnerability_scans import REPORT_HEADER_COLUMNS
from wardlight.schemas import (
    HOST,
    SCAN_SESSIONS,
    SESSION_EVENTS,
    TRACED_FINDINGS,
    TableSpec,
)
from wardlight.session import checkpoint
from wardlight.sinks.tables import Warehouse
from wardlight.sources.files import read_report_files

log = logging.getLogger(__name__)

LOADED_REPORTS = TableSpec(
    "loaded_vuln_reports",
    {
        "report_id": "bigint",
        "session_id": "string",
        "scan_type": "string",
        "scanned_at": "timestamp",
        "is_usable": "boolean",
        "findings": "int",
    },
    key=("report_id",),
    day_of="scanned_at",
)
REJECTED_BATCHES = TableSpec(
    "rejected_finding_batches",
    {"batch_id": "bigint", "ts": "timestamp", "violations": "bigint"},
    key=("batch_id",),
    day_of="ts",
)
EFFECTIVE_SESSION_EVENTS = replace(
    SESSION_EVENTS, name="deciding_session_events", key=("session_id",), day_of=None
)

# Session fields that are set by the first create event.
CREATION_FIELDS = ("scan_type", "start_time", "total_ips", "scan_parameters")


class ReportLoad:
    """An incremental load of new reports, optionally restricted to the hosts in ``targets``.

    Use it as a context manager to keep session status accurate. Sessions are marked ``running`` on
    entry and updated after each ``save``. If the block raises, unfinished sessions are marked
    ``failed`` at ``run_time``. ``parse`` converts reports to scans with ``is_usable`` and
    ``findings`` columns.
    """

    def __init__(
        self,
        reports: DataFrame,
        warehouse: Warehouse,
        targets: DataFrame | None = None,
        run_time: datetime | None = None,
        parse: Callable[
            [DataFrame], DataFrame
        ] = vulnerability_scans.vulnerability_scans,
    ):
        self.figures = Counter(findings_saved=0, reports_loaded=0, reports_failed=0)
        self._reports = reports
        self._warehouse = warehouse
        self._parse = parse
        self._run_time = run_time
        self._ledger = warehouse.table(LOADED_REPORTS)
        selected = (
            reports
            if targets is None
            else lookup_join(reports, targets, HOST, "left_semi")
        )
        self._planned = checkpoint(selected.select(*REPORT_HEADER_COLUMNS).distinct())

    def __enter__(self) -> ReportLoad:
        self._record_sessions()
        return self

    def __exit__(self, exc_type: type | None, *details: object) -> None:
        if exc_type:
            failed_count = self._record_sessions(
                self._run_time or datetime.now(timezone.utc)
            )
            log.error(
                "The vulnerability load stopped; %d sessions have failed", failed_count
            )

    def save(self, period: TimeRange = ALL_TIME) -> None:
        """Load the pending reports in ``period`` and update their sessions."""
        self.save_findings(period)
        self.figures.update(sessions_closed=self._record_sessions())

    def save_findings(self, period: TimeRange = ALL_TIME) -> None:
        """Append the findings of the pending reports in ``period`` exactly once.

        A report is marked as loaded only after its findings are written. If the job stops between
        the two writes, a retry skips the existing findings by report and script number.
        """
        pending = self._planned.filter(period.holds("scanned_at"))
        if self._ledger.has_partitions():
            loaded = self._ledger.read_beside(pending)
            pending = checkpoint(pending.join(loaded, "report_id", "left_anti"))
        parsed = self._parse(self._reports_near(pending))
        scans = checkpoint(
            parsed.join(pending.select("report_id"), "report_id", "left_semi")
        )
        findings_table = self._warehouse.table(TRACED_FINDINGS)
        self.figures.update(
            findings_saved=findings_table.append_missing(
                vulnerability_scans.finding_rows(scans)
            ),
            reports_loaded=self._ledger.append_missing(
                vulnerability_scans.report_outcomes(scans)
            ),
            reports_failed=scans.filter(~col("is_usable")).count(),
        )

    def _reports_near(self, pending: DataFrame) -> DataFrame:
        """Prefilter reports to a superset of ``pending`` on read, to avoid shuffling their text."""
        scan_micros = unix_micros("scanned_at")
        bounds = pending.agg(F.min(scan_micros), F.max(scan_micros)).first()
        min_ts, max_ts = (
            timestamp_micros(lit(bound).cast("bigint")) for bound in bounds
        )
        reports_in_range = self._reports.filter(
            col("scanned_at").between(min_ts, max_ts)
        )
        return prefilter_by_keys(reports_in_range, pending, ["report_id"])

    def _record_sessions(self, failed_at: datetime | None = None) -> int:
        """Upsert this load's sessions from its planned reports and any already in the ledger."""
        session_ids = self._planned.select("session_id").distinct()
        loaded = lookup_join(
            self._ledger.read_or_empty(), session_ids, ["session_id"], "left_semi"
        )
        outcomes = self._planned.join(loaded, REPORT_HEADER_COLUMNS, "full")
        return record_sessions(outcomes, self._warehouse, failed_at)


def ingest_vulnerability_reports(
    reports: DataFrame,
    warehouse: Warehouse,
    targets: DataFrame | None = None,
    run_time: datetime | None = None,
) -> dict:
    """Incrementally load new reports and close their sessions."""
    return _run_load(ReportLoad(reports, warehouse, targets, run_time))


def load_vulnerability_report_folder(
    path: str,
    targets: DataFrame,
    warehouse: Warehouse,
    scan_type: str,
    period: TimeRange = ALL_TIME,
) -> dict:
    """Incrementally load ``<address>.xml`` reports, treating each folder as one scan session."""
    files = read_report_files(warehouse.spark, path).filter(period.holds("scanned_at"))
    scans = checkpoint(
        report_files.vulnerability_scans_from_files(files, targets, scan_type)
    )
    metrics = _run_load(ReportLoad(scans, warehouse, parse=lambda df: df))
    return metrics | {
        "files_skipped": files.count() - scans.select("path").distinct().count()
    }


def record_sessions(
    outcomes: DataFrame, warehouse: Warehouse, failed_at: datetime | None = None
) -> int:
    """Upsert each session's record from all its reports and return the number changed."""
    records = vulnerability_scans.session_records(outcomes, failed_at)
    return _patch_sessions(records, warehouse, as_given=["end_time"])


def apply_session_events(events: DataFrame, warehouse: Warehouse) -> int:
    """Apply create and partial update events, and return the number of sessions changed.

    The compacted events that determine each session's state are persisted, so the result does not
    depend on how the events are ordered or batched.
    """
    events_table = warehouse.table(EFFECTIVE_SESSION_EVENTS)
    compacted = checkpoint(sessions.compact_events(events))
    if events_table.has_partitions():
        existing = events_table.read_matching(compacted, EFFECTIVE_SESSION_EVENTS.key)
        compacted = checkpoint(sessions.compact_events(compacted.unionByName(existing)))
    events_table.replace(compacted, EFFECTIVE_SESSION_EVENTS.key)
    return _patch_sessions(
        sessions.aggregate_events(compacted), warehouse, as_given=CREATION_FIELDS
    )


def save_finding_batches(
    results: DataFrame, warehouse: Warehouse, keep_old: bool = False
) -> dict:
    """Save batches of spot-check results, replacing findings for the same host and day.

    A batch that violates a table constraint is recorded as rejected and skipped entirely. The net
    effect of the valid batches is written in one job. With ``keep_old``, no rows are deleted.
    """
    validation = checkpoint(finding_batches.validate_batches(results))
    rejected = warehouse.table(REJECTED_BATCHES).upsert(
        validation.filter(col("violations") > 0)
    )
    null_keys = dict.fromkeys(TRACED_FINDINGS.key, lit(None))
    df = finding_batches.accepted_batch_rows(results, validation, keep_old).withColumns(
        null_keys
    )
    table = warehouse.table(TRACED_FINDINGS)
    row_count = table.append_keeping_old(df) if keep_old else table.replace(df, HOST)
    metrics = {"rows_written": row_count, "batches_rejected": rejected}
    log.info("finding batches: %s", metrics)
    return metrics


def _run_load(load: ReportLoad) -> dict:
    with load:
        load.save()
    log.info("vulnerability reports: %s", dict(load.figures))
    return dict(load.figures)


def _patch_sessions(
    patches: DataFrame, warehouse: Warehouse, as_given: Sequence[str]
) -> int:
    table = warehouse.table(SCAN_SESSIONS)
    return table.upsert(
        sessions.upsert_sessions(table.read_or_empty(), patches, as_given)
    )
