"""Tests for batch service options, metrics and failure handling.

All documents in this file are synthetic, including the deliberately malformed ones.
"""

from __future__ import annotations

import json
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force import BruteForce, pick
from tests.support import (
    VULN_SCRIPT_XML,
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    collect_rows,
    scan_xml,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)
from wardlight import schemas
from wardlight.queries import operations, scores, validators
from wardlight.queries import ports as port_queries
from wardlight.queries import vulnerabilities as vulnerability_queries
from wardlight.services import feeds, ports, runner, vulnerabilities
from wardlight.services.history import import_history
from wardlight.sinks.tables import Table

HOST = {"ip_address": "10.0.0.1", "identity_key": "a"}


def report(report_id: int, scanned_at, xml: str | None, **overrides) -> dict:
    defaults = {"run_id": 1, "session_id": "s", "scan_type": "quick", "success": True}
    return (
        HOST
        | defaults
        | {"report_id": report_id, "scanned_at": scanned_at, "xml_data": xml}
        | overrides
    )


def test_feed_files_are_archived_unchanged_or_recorded_as_rejected(spark, warehouse):
    entry = {"identityPubkey": "a", "info": {"name": "Nœud", "website": None}}
    bodies = [f" {json.dumps([entry])}\n", "[]", '[{"identityPubkey": "b"', None]
    files = create_df(
        spark,
        schemas.FEED_FILES,
        [
            {
                "file_id": file_id,
                "feed": "metadata",
                "fetched_at": at(1, seconds=59),
                "body": body,
            }
            for file_id, body in [*enumerate(bodies)] * 2
        ],
    )
    metrics = feeds.ingest_feed("metadata", files, warehouse)
    assert (metrics["rows_written"], metrics["files_newly_rejected"]) == (1, 3)
    assert (metrics["validators_with_names"], metrics["validators_with_websites"]) == (
        1,
        0,
    )
    stored = warehouse.read(schemas.VALIDATOR_INFO)
    assert collect_sorted_tuples(stored, "name", "details", "website", "ts") == [
        ("Nœud", "", None, at(1))
    ]

    metrics = feeds.validate_and_archive_files(files, warehouse)
    assert metrics == {"files_newly_accepted": 1, "files_newly_rejected": 0}
    (archived,) = warehouse.read(feeds.ACCEPTED_FILES).inputFiles()
    assert "/feed=metadata/" in archived
    assert collect_sorted_tuples(spark.read.parquet(archived), "body") == [(bodies[0],)]
    assert not any(feeds.validate_and_archive_files(files, warehouse).values())
    rejected = collect_sorted_tuples(
        warehouse.read(feeds.REJECTED_FILES), "file_id", "verdict"
    )
    assert rejected == [(1, "too_small"), (2, "invalid_json"), (3, "missing")]


@pytest.mark.parametrize("seconds", [(10, 50), (50, 10)])
def test_keeps_latest_fetch_per_minute_regardless_of_load_order(
    spark, warehouse, seconds
):
    imported = create_df(spark, schemas.GOSSIP_PEERS, [HOST | {"ts": at(1)}])
    warehouse.table(schemas.GOSSIP_PEERS).load_once(imported)
    for second in seconds:
        body = json.dumps(
            {"identityPubkey": "a", "ipAddress": f"10.0.0.{second}", "version": 1}
        )
        file = {
            "file_id": 1,
            "feed": "gossip",
            "fetched_at": at(1, seconds=second),
            "body": body,
        }
        feeds.ingest_feed(
            "gossip", create_df(spark, schemas.FEED_FILES, [file]), warehouse
        )
    assert collect_sorted_tuples(
        warehouse.read(schemas.GOSSIP_PEERS), "ip_address"
    ) == [("10.0.0.50",)]


def test_peer_listing_prefers_display_name_columns_even_when_null(spark, warehouse):
    listing = spark.createDataFrame(
        [
            ("a", "x", "10.0.0.1", None, 7),
            (None, "b", "10.0.0.2", "8", 7),
            ("c", "c", "", "8", 7),
        ],
        "Identity string, identity_key string, ip_address string, `TPU Port` string, tpu_port int",
    )
    assert feeds.save_peer_listing(listing, at(1, seconds=30), warehouse) == 1
    stored = collect_sorted_tuples(warehouse.read(schemas.GOSSIP_PEERS))
    assert stored == [("a", "10.0.0.1", None, None, None, at(1))]


@pytest.mark.parametrize(
    ("options", "expected", "saved"),
    [
        ({}, [(21, at(2)), (443, at(1, 2))], 1),
        (
            {"keep_old": True},
            [(21, at(1)), (21, at(2)), (80, at(1, 1)), (443, at(1, 2))],
            2,
        ),
        ({"clear_closed": True}, [(443, at(1, 2))], 1),
    ],
)
def test_port_ingest_options(spark, warehouse, options, expected, saved):
    stored = [HOST | {"protocol": "tcp", "port": 21, "ts": at(day)} for day in (1, 2)]
    warehouse.table(schemas.OPEN_PORTS).load_once(
        create_df(spark, schemas.OPEN_PORTS, stored)
    )
    scans = [
        report(1, at(1, 1), scan_xml(80)),
        report(2, at(1, 2), scan_xml(443)),
        report(3, at(1, 3), scan_xml(23), success=False),
        report(4, at(2, 1), scan_xml()),
        report(5, at(2, 1), scan_xml(25), identity_key="no target"),
    ]
    inputs = create_df(spark, schemas.PORT_REPORTS, scans), create_df(
        spark, schemas.GOSSIP_PEERS, [HOST]
    )
    metrics = ports.ingest_port_reports(*inputs, warehouse, **options)
    assert metrics == {"hosts_scanned": 3, "hosts_failed": 1, "ports_saved": saved}
    ports.ingest_port_reports(*inputs, warehouse, **options)
    assert (
        collect_sorted_tuples(warehouse.read(schemas.OPEN_PORTS), "port", "ts")
        == expected
    )


def test_retry_after_partial_load_does_not_duplicate_findings(spark, warehouse):
    scans = [
        report(day, at(day), scan_xml(22, 22, scripts=VULN_SCRIPT_XML))
        for day in (1, 2, 3)
    ]
    reports = create_df(
        spark, schemas.VULN_REPORTS, [*scans, *scans, report(4, at(3), "<nmaprun")]
    )
    vulnerabilities.ReportLoad(
        reports.filter("report_id = 1"), warehouse
    ).save_findings()

    original_append = Table.append_missing

    def append_findings_only(table, df):
        if table.spec is vulnerabilities.LOADED_REPORTS:
            raise RuntimeError("power cut")
        return original_append(table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Table, "append_missing", append_findings_only)
        early_reports = reports.filter("report_id <= 2")
        vulnerabilities.ingest_vulnerability_reports(
            early_reports, warehouse, run_time=at(9)
        )
    failed_sessions = collect_sorted_tuples(
        warehouse.read(schemas.SCAN_SESSIONS), "completed_ips", "status", "end_time"
    )
    assert failed_sessions == [(1, "failed", at(9))]

    metrics = vulnerabilities.ingest_vulnerability_reports(reports, warehouse)
    assert metrics == dict(
        findings_saved=2, reports_loaded=3, reports_failed=1, sessions_closed=1
    )
    stored = warehouse.read(schemas.TRACED_FINDINGS)
    assert collect_sorted_tuples(stored, "report_id", "script_no") == list(
        product([1, 2, 3], [1, 2])
    )
    assert len(set(collect_sorted_tuples(stored, "id"))) == 6
    session_columns = ("total_ips", "failed_ips", "total_vulnerabilities", "status")
    assert collect_sorted_tuples(
        warehouse.read(schemas.SCAN_SESSIONS), *session_columns
    ) == [(4, 1, 6, "completed")]

    files_before = list_data_files(warehouse.root)
    assert not any(
        vulnerabilities.ingest_vulnerability_reports(reports, warehouse).values()
    )
    assert list_data_files(warehouse.root) == files_before


def test_sorting_warehouse_in_place_preserves_data(spark, odd_dir, warehouse):
    import_history(odd_dir, warehouse)
    vulnerability_queries.vuln_report_ingest(spark, odd_dir, warehouse.root)
    rows_before = collect_sorted_tuples(warehouse.read(schemas.TRACED_FINDINGS))
    operations.history_day_layout(spark, warehouse.root, warehouse.root, sort=True)

    assert collect_sorted_tuples(warehouse.read(schemas.TRACED_FINDINGS)) == rows_before
    for file in warehouse.read(schemas.FINDINGS).inputFiles():
        identities = pq.ParquetFile(file).read(["identity_key"])[0].to_pylist()
        assert identities == sorted(identities)


def test_session_updates_change_only_provided_fields(spark, warehouse):
    def apply_events(*events: dict) -> list[tuple]:
        rows = [
            {"session_id": "s", "event_time": at(e["event_id"])} | e for e in events
        ]
        vulnerabilities.apply_session_events(
            create_df(spark, schemas.SESSION_EVENTS, rows), warehouse
        )
        return collect_sorted_tuples(
            warehouse.read(schemas.SCAN_SESSIONS).drop("session_id", "scan_type")
        )

    create_event = dict(
        event_id=1, kind="create", scan_type="quick", total_ips=9, max_threads=2
    )
    parameters = '{"scan_type":"quick","max_threads":2}'
    assert apply_events(
        create_event, {"event_id": 2, "kind": "update", "completed_ips": 4}
    ) == [(at(1), None, 9, 4, 0, 0, parameters, "running")]
    assert apply_events(
        {"event_id": 3, "kind": "update", "failed_ips": 1, "status": "cancelled"},
        create_event | {"event_id": 4, "total_ips": 99},
        {
            "event_id": 5,
            "kind": "update",
            "session_id": "never created",
            "failed_ips": 7,
        },
    ) == [(at(1), at(3), 9, 4, 1, 0, parameters, "cancelled")]


def test_session_events_can_be_applied_out_of_order(spark, warehouse):
    events = [
        {"event_id": 4, "kind": "update", "completed_ips": 9, "status": "completed"},
        {"event_id": 2, "kind": "create", "total_ips": 99},
        {
            "event_id": 3,
            "kind": "update",
            "completed_ips": 4,
            "failed_ips": 1,
            "status": "running",
        },
        {"event_id": 1, "kind": "create"},
    ]
    for event in events:
        row = event | {"session_id": "s", "event_time": at(event["event_id"])}
        vulnerabilities.apply_session_events(
            create_df(spark, schemas.SESSION_EVENTS, [row]), warehouse
        )
    stored = collect_sorted_tuples(warehouse.read(schemas.SCAN_SESSIONS))
    assert stored == [("s", None, at(1), at(4), None, 9, 1, 0, None, "completed")]


@pytest.mark.parametrize(("keep_old", "titles"), [(False, ["2"]), (True, ["1", "2"])])
def test_invalid_finding_rejects_entire_batch(spark, warehouse, keep_old, titles):
    def make_scan_result(result_id: int, batch_id: int, title: str | None) -> dict:
        finding = {"vulnerability_id": "v", "severity": "low", "title": title}
        metadata = {
            "result_id": result_id,
            "batch_id": batch_id,
            "saved_at": at(1, batch_id),
        }
        scan = {
            "scan_session_id": "s",
            "scan_type": "quick",
            "vulnerabilities": [finding],
        }
        return HOST | metadata | scan

    rows = [
        make_scan_result(1, 1, "1"),
        make_scan_result(2, 2, "2"),
        make_scan_result(3, 3, "3"),
        make_scan_result(4, 3, None),
    ]
    for _ in range(2):
        results = create_df(spark, schemas.SCAN_RESULTS, rows)
        metrics = vulnerabilities.save_finding_batches(results, warehouse, keep_old)
        assert metrics["batches_rejected"] == 1
    assert collect_sorted_tuples(warehouse.read(schemas.FINDINGS), "title") == [
        (title,) for title in titles
    ]
    assert collect_sorted_tuples(warehouse.read(vulnerabilities.REJECTED_BATCHES)) == [
        (3, at(1, 3), 1)
    ]


def test_limit_scores_first_targets_and_keep_old_preserves_history(
    spark, odd_dir, warehouse
):
    first_keys = collect_sorted_tuples(
        validators.scan_targets(spark, odd_dir), "identity_key"
    )[:3]
    for _ in range(2):
        new_scores = scores.security_score_run(
            spark, odd_dir, warehouse.root, limit=3, keep_old=True
        )
    assert collect_sorted_tuples(new_scores, "identity_key") == first_keys
    history_count = len(read_table_rows(odd_dir, schemas.SECURITY_SCORES))
    assert warehouse.read(schemas.SECURITY_SCORES).count() == history_count + 3


def test_limit_applies_to_ingestion_and_latest_scores(spark, odd_dir, warehouse):
    target_keys = sorted(
        row["identity_key"] for row in validators.scan_targets(spark, odd_dir).collect()
    )
    target_keys = target_keys[:3]
    for ingest, spec in [
        (port_queries.port_report_ingest, schemas.TRACED_PORTS),
        (vulnerability_queries.vuln_report_ingest, schemas.TRACED_FINDINGS),
    ]:
        ingest(spark, odd_dir, warehouse.root, limit=3)
        stored = collect_rows(warehouse.read(spec).drop("id", "report_id", "script_no"))
        full_load_rows, rows_before = getattr(
            BruteForce(odd_dir), ingest.__name__
        )(), read_table_rows(odd_dir, spec)
        expected = [row for row in full_load_rows if row["identity_key"] in target_keys]
        expected += [
            pick(row, *stored[0])
            for row in rows_before
            if row["identity_key"] not in target_keys
        ]
        assert_same_rows(stored, expected)
        assert len(rows_before) != len(expected) != len(full_load_rows)
    all_scores = collect_sorted_tuples(scores.latest_security_scores(spark, odd_dir))
    assert (
        collect_sorted_tuples(scores.latest_security_scores(spark, odd_dir, limit=4))
        == all_scores[:4]
    )


def test_scoring_uses_scans_loaded_into_warehouse(spark, odd_dir, warehouse):
    (target,) = collect_rows(validators.scan_targets(spark, odd_dir, limit=1))
    open_ports = [
        target | {"protocol": "tcp", "port": port, "ts": at(23)} for port in range(77)
    ]
    warehouse.table(schemas.OPEN_PORTS).load_once(
        create_df(spark, schemas.OPEN_PORTS, open_ports)
    )
    new_scores = scores.security_score_run(spark, odd_dir, warehouse.root, limit=1)
    assert collect_sorted_tuples(new_scores, "open_ports_count") == [(77,)]


def test_later_services_run_when_outcome_cannot_be_recorded(odd_dir, warehouse):
    import_history(odd_dir, warehouse)
    Path(runner.SERVICE_RUNS.path(warehouse.root)).write_text("This is not a table.")
    run = runner.Run(odd_dir, warehouse, at(24), since=at(31))
    with pytest.raises(runner.ServicesFailed, match="not recorded"):
        run.execute(["gossip", "scores"])
    assert not run.scores.isEmpty()


def test_corrupt_scan_table_fails_run_despite_ignore_corrupt_files(
    spark, odd_dir, tmp_path, settings
):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    for spec in schemas.HISTORY_TABLES:
        write_table(tmp_path, spec, read_table_rows(odd_dir, spec))
    Path(schemas.OPEN_PORTS.path(tmp_path)).write_text("This is not a Parquet file.")
    with pytest.raises(Exception, match="ip_open_ports"):
        scores.security_score_run(spark, str(tmp_path))


def test_service_failure_is_recorded_and_later_services_run(
    odd_dir, warehouse, tmp_path
):
    import_history(odd_dir, warehouse)
    run = runner.Run(str(tmp_path / "no reports here"), warehouse, at(24))
    with pytest.raises(runner.ServicesFailed, match="ports"):
        run.execute(["ports", "scores"])
    assert not run.scores.isEmpty()
    service_runs = collect_rows(
        warehouse.read(runner.SERVICE_RUNS).orderBy("started_at")
    )
    outcomes = [(row["service"], row["succeeded"]) for row in service_runs]
    assert outcomes == [("ports", False), ("scores", True)]
    assert all(
        row["seconds"] > 0 and row["run_id"] == run.run_id for row in service_runs
    )
    assert (
        json.loads(service_runs[1]["details"])["total_processed"] == run.scores.count()
    )


def test_host_level_finding_copies_and_report_results(spark, tmp_path):
    scans = [
        report(1, at(1), scan_xml(22, scripts=VULN_SCRIPT_XML)),
        report(2, at(1), "", scan_type="full"),
    ]
    write_table(tmp_path, schemas.VULN_REPORTS, scans * 2)
    findings = vulnerability_queries.vuln_findings_with_host_copies(
        spark, str(tmp_path)
    )
    affected_services = collect_sorted_tuples(
        findings, "affected_port", "affected_service"
    )
    assert affected_services == [(None, "host"), (22, "unknown")]

    results = vulnerability_queries.vuln_report_results(spark, str(tmp_path))
    columns = ("report_id", "scan_success", "findings.severity", "findings_count")
    assert collect_sorted_tuples(results, *columns) == [
        (1, True, ["high"], 1),
        (2, False, [], 0),
    ]


def test_constraint_audit_counts_violations_per_rule(spark, tmp_path):
    valid_row = HOST | {"protocol": "é" * 10, "port": 22, "ts": at(1)}
    row_with_nulls = valid_row | {"port": None, "ip_address": None}
    rows = [
        valid_row,
        valid_row | {"protocol": "é" * 11},
        row_with_nulls,
        row_with_nulls,
    ]
    for spec in schemas.HISTORY_TABLES:
        write_table(tmp_path, spec, rows if spec is schemas.OPEN_PORTS else [])
    audit = operations.history_constraint_audit(spark, str(tmp_path))
    assert collect_sorted_tuples(audit.filter("violating_rows > 0")) == [
        ("ip_open_ports", "ip_address", "required", 4, 2),
        ("ip_open_ports", "port", "required", 4, 2),
        ("ip_open_ports", "protocol", "too_long", 4, 1),
    ]
    assert len(set(collect_sorted_tuples(audit, "table_name"))) == len(
        schemas.HISTORY_TABLES
    )
