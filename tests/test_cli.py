"""End-to-end CLI tests, from synthetic JSON and XML files to stored scores."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest

from tests.support import (
    VULN_SCRIPT_XML,
    at,
    create_df,
    run_sql,
    scan_xml,
    collect_sorted_tuples,
)
from wardlight import cli, schemas, session
from wardlight.catalog import all_queries


def test_computes_scores_from_raw_files(spark, warehouse, tmp_path, capsys):
    def run_service(service: str, filename: str, text: str, *options: str) -> int:
        path = tmp_path / service / filename
        path.parent.mkdir()
        path.write_text(text)
        arguments = [
            "run",
            service,
            str(tmp_path),
            warehouse.root,
            "--path",
            str(path.parent),
        ]
        return cli.main([*arguments, *options], spark)

    peers = [
        {"identityPubkey": key, "ipAddress": "10.0.0.1", "version": None}
        for key in "abc"
    ]
    stakes = [{"identityPubkey": key, "activatedStake": str(10**13)} for key in "ab"]
    assert run_service("gossip", "peers.json", json.dumps(peers)) == 0
    assert (
        run_service("validators", "state.json", json.dumps({"validators": stakes})) == 0
    )
    assert run_service("ports", "10.0.0.1.xml", scan_xml(22, 80)) == 0
    vuln_report = scan_xml(22, scripts=VULN_SCRIPT_XML)
    assert (
        run_service(
            "vulnerabilities", "10.0.0.1.xml", vuln_report, "--scan-type", "quick"
        )
        == 0
    )
    assert cli.main(["run", "scores", str(tmp_path), warehouse.root], spark) == 0
    assert "scores: ok" in capsys.readouterr().out
    sessions_df = warehouse.read(schemas.SCAN_SESSIONS)
    assert collect_sorted_tuples(sessions_df, "scan_type", "total_ips") == [
        ("quick", 2)
    ]

    output = str(tmp_path / "scores")
    assert (
        cli.main(["latest_security_scores", warehouse.root, "--output", output], spark)
        == 0
    )
    stored = collect_sorted_tuples(
        spark.read.parquet(output), "identity_key", "security_score"
    )
    assert stored == [("a", 75), ("b", 75)]


def test_loads_peer_listing_and_mixed_format_reports(
    spark, warehouse, tmp_path, capsys
):
    listing = [
        {"Identity": "a", "IP Address": "2001:db8::1", "ip_address": "10.9.9.9"},
        {
            "identity_key": "b",
            "IP Address": "10.0.0.2",
            "TPU Port": None,
            "tpu_port": 7,
        },
        {"Identity": "c", "IP Address": None, "ip_address": "10.0.0.3"},
    ]
    (tmp_path / "peers.json").write_text(json.dumps(listing))
    assert (
        cli.main(["import-peers", str(tmp_path / "peers.json"), warehouse.root], spark)
        == 0
    )
    assert capsys.readouterr().out == "rows written: 2\n"
    staked = [
        {"identity_key": key, "activated_stake": 10**13, "ts": at(1)} for key in "abc"
    ]
    warehouse.table(schemas.VALIDATORS_STATE).upsert(
        create_df(spark, schemas.VALIDATORS_STATE, staked)
    )

    def make_json(address: str) -> str:
        return json.dumps({address: {"ports": [{"portid": "80", "state": "open"}]}})

    files = {
        "2001-db8--1.json": make_json("2001:db8::1"),
        "10.0.0.2.json": make_json("10.0.0.2"),
    }
    files |= {
        "10.0.0.2.xml": "<nmaprun>",
        "10.0.0.3.xml": scan_xml(22),
        "notes": "Run by hand.",
    }
    (tmp_path / "run").mkdir()
    for filename, text in files.items():
        (tmp_path / "run" / filename).write_text(text)
    command = ["load-port-folder", str(tmp_path / "run"), warehouse.root]
    assert cli.main([*command, "--run-time", "2025-03-24"], spark) == 0
    outcomes = json.loads(capsys.readouterr().out)["files"]
    assert outcomes == dict(
        loaded=1, malformed=1, no_target=1, superseded=1, unsupported=1
    )
    stored = collect_sorted_tuples(warehouse.read(schemas.OPEN_PORTS))
    assert stored == [("2001:db8::1", "a", "tcp", 80, "unknown", at(24))]


@pytest.mark.parametrize(("service", "status"), [("metadata", 0), ("validators", 1)])
def test_only_metadata_file_is_optional(spark, warehouse, tmp_path, service, status):
    arguments = [
        "run",
        service,
        str(tmp_path),
        warehouse.root,
        "--path",
        str(tmp_path / "absent"),
    ]
    assert cli.main(arguments, spark) == status


def test_since_option_skips_older_input(spark, odd_dir, warehouse):
    assert (
        cli.main(
            ["run", "gossip", odd_dir, warehouse.root, "--since", "2025-03-22"], spark
        )
        == 0
    )
    all_rows = [
        (r["identity_key"], r["ts"])
        for r in run_sql("new_peer_rows", odd_dir).to_pylist()
    ]
    stored = collect_sorted_tuples(
        warehouse.read(schemas.GOSSIP_PEERS), "identity_key", "ts"
    )
    assert stored == sorted(row for row in all_rows if row[1] >= at(22))
    assert 0 < len(stored) < len(all_rows)


def test_query_parameters_are_exposed_as_cli_options(spark, odd_dir, capsys):
    options = [
        "--sort-by",
        "identity_key",
        "--no-descending",
        "--page",
        "1",
        "--page-size",
        "1",
    ]
    assert cli.main(["validator_list_page", odd_dir, *options], spark) == 0
    header, row = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert header.startswith("|list_position") and row.startswith("|1 ")


def test_help_lists_all_queries():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in all_queries())


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_work_paths_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session.get_shared_folder(spark)
    conf = {session.CHECKPOINT_DIR_SETTING: str(tmp_path)}
    spark_stub = SimpleNamespace(sparkContext=spark.sparkContext, conf=conf)
    work_paths = {session.new_work_path(spark_stub, "trial") for _ in range(2)}
    assert len(work_paths) == 2 and all(
        path.startswith(str(tmp_path)) for path in work_paths
    )
