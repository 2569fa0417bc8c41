"""Model tests covering holdout accuracy, temporal data leakage and edge-case inputs."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from operator import itemgetter
from statistics import fmean

import pytest

from tests.brute_force import group_rows, get_host_key
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)
from wardlight import schemas
from wardlight.functions.times import DAY
from wardlight.models import (
    delinquency,
    oddity,
    scan_time,
    segments,
    severity,
    templates,
)
from wardlight.queries import models


def test_severity_is_predicted_for_every_holdout_row(spark, data_dir):
    valid_rows = [
        row
        for row in read_table_rows(data_dir, schemas.FINDINGS)
        if row["script_output"]
    ]
    labels = Counter(row["severity"] for row in valid_rows if row["ts"] < at(15))
    holdout = {row["id"]: row for row in valid_rows if row["ts"] >= at(15)}
    result = collect_rows(models.severity_text_model(spark, data_dir))

    assert sorted(row["id"] for row in result) == sorted(holdout)
    assert {row["predicted_severity"] for row in result} <= labels.keys()
    by_text = group_rows(result, lambda row: holdout[row["id"]]["script_output"])
    assert all(
        len({row["predicted_severity"] for row in rows}) == 1
        for rows in by_text.values()
    )
    if labels.total() >= 300:
        accuracy = fmean(row["severity"] == row["predicted_severity"] for row in result)
        baseline = fmean(
            row["severity"] == max(labels, key=labels.get) for row in result
        )
        assert accuracy >= baseline + 0.2


@pytest.mark.parametrize(
    ("earlier", "expected"), [([], []), (["low"], [(9, "high", "low")])]
)
def test_severity_model_predicts_only_training_labels(
    spark, tmp_path, earlier, expected
):
    rows = [
        {"id": 1, "severity": label, "script_output": "42", "ts": at(14)}
        for label in earlier
    ]
    rows.append(
        {"id": 9, "severity": "high", "script_output": "made-up text", "ts": at(15)}
    )
    write_table(tmp_path, schemas.FINDINGS, rows)
    assert (
        collect_sorted_tuples(models.severity_text_model(spark, str(tmp_path)))
        == expected
    )


def test_delinquency_forecast_labels_and_auc(spark, data_dir):
    expected = {}
    state = read_table_rows(data_dir, schemas.VALIDATORS_STATE)
    for identity, rows in group_rows(state, itemgetter("identity_key")).items():
        for row in rows:
            next_day = [
                r["is_delinquent"]
                for r in rows
                if row["ts"] < r["ts"] <= row["ts"] + DAY
            ]
            if next_day and not row["is_delinquent"] and row["ts"] >= at(15):
                expected[identity, row["ts"]] = any(next_day)

    result = collect_sorted_tuples(models.delinquency_forecast(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, label) for key, label in expected.items()
    )
    assert all(0 <= risk <= 1 for *_, risk in result)
    pos, neg = (
        sorted(row[3] for row in result if row[2] is label) for label in (True, False)
    )
    if min(len(pos), len(neg)) >= 100:
        auc = (
            fmean(bisect_left(neg, risk) + bisect_right(neg, risk) for risk in pos)
            / 2
            / len(neg)
        )
        assert auc >= 0.68


def test_delinquency_risk_does_not_leak_future_data(spark, sample_dir, tmp_path):
    overrides = {"is_delinquent": True, "skip_rate": 99.0, "last_vote": 2**60}
    state = read_table_rows(sample_dir, schemas.VALIDATORS_STATE)
    modified_state = [row | overrides if row["ts"] > at(18) else row for row in state]
    write_table(tmp_path, schemas.VALIDATORS_STATE, modified_state)

    def collect_risks(folder):
        rows = collect_rows(
            models.delinquency_forecast(spark, folder).drop("became_delinquent")
        )
        return [
            row | {"risk": round(row["risk"], 6)} for row in rows if row["ts"] <= at(18)
        ]

    assert_same_rows(collect_risks(str(tmp_path)), collect_risks(sample_dir))


def test_delinquency_risk_is_zero_without_positive_training_examples(spark, tmp_path):
    rows = [{"identity_key": "a", "ts": at(day)} for day in range(10, 18)]
    write_table(tmp_path, schemas.VALIDATORS_STATE, rows)
    assert (
        collect_sorted_tuples(models.delinquency_forecast(spark, str(tmp_path)), "risk")
        == [(0.0,)] * 2
    )


def test_scan_time_model_outperforms_planning_baseline(spark, data_dir):
    reports = {
        row["report_id"]: row for row in read_table_rows(data_dir, schemas.VULN_REPORTS)
    }
    valid_rows = [
        row for row in reports.values() if 0 < (row["scan_seconds"] or 0) < math.inf
    ]
    holdout = [
        (r["report_id"], r["scan_seconds"])
        for r in valid_rows
        if r["scanned_at"] >= at(22)
    ]
    result = collect_sorted_tuples(models.scan_time_model(spark, data_dir))

    assert [row[:2] for row in result] == sorted(holdout)
    assert all(0 < predicted < math.inf for *_, predicted in result)
    if min(len(holdout), len(valid_rows) - len(holdout)) >= 100:
        mae = fmean(abs(actual - predicted) for _, actual, predicted in result)
        assert mae <= 0.8 * fmean(abs(actual - 45) for _, actual in holdout)


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], 45),
        ([("quick", 9.0)], 9),
        ([("quick", 4.0), ("quick", 16.0)], 8),
        ([("quick", 10.0), ("default", 20.0)], 70),
    ],
)
def test_scan_time_model_handles_unseen_scan_type(spark, tmp_path, training, expected):
    scans = [(at(21), *scan) for scan in training] + [(at(22), "comprehensive", 1.0)]
    host = {"ip_address": "10.0.0.1", "identity_key": "a"}
    reports = [
        host
        | {
            "report_id": index,
            "scanned_at": time,
            "scan_type": kind,
            "scan_seconds": seconds,
        }
        for index, (time, kind, seconds) in enumerate(scans)
    ]
    write_table(tmp_path, schemas.VULN_REPORTS, reports)
    write_table(tmp_path, schemas.OPEN_PORTS, [])
    (row,) = collect_rows(models.scan_time_model(spark, str(tmp_path)))
    assert row["predicted_seconds"] == pytest.approx(expected, rel=0.02)


def squared_distances(vectors: dict[tuple, set]) -> dict[tuple, float]:
    counts = Counter(feature for vector in vectors.values() for feature in vector)
    centroid = {feature: count / len(vectors) for feature, count in counts.items()}
    return {
        host: sum(
            ((feature in vector) - mean) ** 2 for feature, mean in centroid.items()
        )
        for host, vector in vectors.items()
    }


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, data_dir):
    by_host = group_rows(
        run_sql("latest_open_ports", data_dir).to_pylist(), get_host_key
    )
    vectors = {
        host: {(r["port"], r["protocol"]) for r in rows}
        for host, rows in by_host.items()
    }
    result = collect_rows(models.host_exposure_segments(spark, data_dir))

    assert sorted(map(get_host_key, result)) == sorted(vectors)
    for segment, rows in group_rows(result, itemgetter("segment")).items():
        assert 0 <= segment < 8
        distances = squared_distances(
            {host: vectors[host] for host in map(get_host_key, rows)}
        )
        for row in rows:
            assert row["open_ports_count"] == len(vectors[get_host_key(row)])
            assert row["distance"] == pytest.approx(
                distances[get_host_key(row)], abs=1e-9
            )
    for rows in group_rows(
        result, lambda row: frozenset(vectors[get_host_key(row)])
    ).values():
        assert len({row["segment"] for row in rows}) == 1
    if len(vectors) >= 100:
        baseline_inertia = sum(squared_distances(vectors).values())
        assert sum(row["distance"] for row in result) <= 0.65 * baseline_inertia


def collect_exposure_segments(spark, open_ports: list[set[int]]) -> list[dict]:
    scans_df = spark.createDataFrame(
        [(str(n), sorted(ports)) for n, ports in enumerate(open_ports)]
    )
    columns = (
        "_1 AS identity_key",
        "'10.0.0.1' AS ip_address",
        "'tcp' AS protocol",
        "now() AS ts",
    )
    return collect_rows(
        segments.exposure_segments(scans_df.selectExpr(*columns, "explode(_2) AS port"))
    )


def test_segments_cluster_on_rare_ports_despite_thousands_of_common_ports(spark):
    def get_rare_ports(host: int) -> range:
        return range(5000 + host % 4 * 50, 5050 + host % 4 * 50)

    vectors = [{*range(1, 4097), *get_rare_ports(host)} - {host} for host in range(120)]
    baseline_inertia = sum(squared_distances(dict(enumerate(vectors))).values())
    assert (
        sum(row["distance"] for row in collect_exposure_segments(spark, vectors))
        <= 0.1 * baseline_inertia
    )


def test_fewer_distinct_hosts_than_segments(spark):
    result = collect_exposure_segments(
        spark, [set(range(1, last + 1)) for last in (200, 200, 201)]
    )
    assert [row["distance"] for row in result] == [0, 0, 0]


def test_model_evaluation_metrics(spark):
    pairs = [("high", "high"), ("low", "low"), ("info", "low"), ("high", "high")]
    severity_df = spark.createDataFrame(pairs, ["severity", "predicted_severity"])
    train_df = spark.createDataFrame([("low",), ("low",), ("high",)], ["severity"])
    assert severity.evaluate(severity_df, train_df) == {
        "accuracy": 0.75,
        "baseline_accuracy": 0.25,
    }

    seconds = [(40.0, 42.0), (60.0, 56.0)]
    scan_time_df = spark.createDataFrame(seconds, ["scan_seconds", "predicted_seconds"])
    assert scan_time.evaluate(scan_time_df) == {"model_error": 3, "planning_error": 10}

    risks = [(True, 0.9), (False, 0.6), (True, 0.4), (False, 0.1)]
    forecasts_df = spark.createDataFrame(risks, ["became_delinquent", "risk"])
    assert delinquency.area_under_curve(forecasts_df) == pytest.approx(0.75)


def test_every_target_is_ranked_once(spark, data_dir):
    ranking = collect_rows(
        models.unusual_host_ranking(spark, data_dir).orderBy("oddity_rank")
    )
    targets = run_sql("scan_targets", data_dir).to_pylist()
    assert sorted(map(get_host_key, ranking)) == sorted(map(get_host_key, targets))
    assert [row["oddity_rank"] for row in ranking] == list(range(1, len(targets) + 1))
    anomaly_scores = [row["oddity"] for row in ranking]
    assert anomaly_scores == sorted(anomaly_scores, reverse=True)


def test_injected_anomalies_rank_first_with_rarest_trait(spark):
    hosts = [
        {"ip_address": f"10.0.0.{n}", "identity_key": f"node{n}", "ts": at(9)}
        for n in range(8)
    ]
    ports = [host | {"port": 22, "protocol": "tcp"} for host in hosts * 2]
    ports += [
        hosts[3] | {"port": 23, "protocol": "tcp"},
        ports[0] | {"port": 21, "ts": at(1)},
    ]
    findings = [host | {"vulnerability_id": "made-up-flaw"} for host in hosts[3:5]]
    peers = [
        *hosts,
        hosts[5] | {"ts": at(1)},
        hosts[5] | {"ip_address": "10.9.9.9", "ts": at(2)},
    ]
    ranking_df = oddity.rank_unusual_hosts(
        create_df(spark, schemas.GOSSIP_PEERS, hosts),
        create_df(spark, schemas.GOSSIP_PEERS, peers),
        create_df(spark, schemas.OPEN_PORTS, ports),
        create_df(spark, schemas.FINDINGS, findings),
    )
    assert collect_sorted_tuples(
        ranking_df, "oddity_rank", "identity_key", "oddity", "rarest_trait"
    )[:4] == [
        (1, "node3", 5.0, "port 23/tcp"),
        (2, "node5", 3.0, "moves >= 1"),
        (3, "node4", 2.0, "finding made-up-flaw"),
        (4, "node0", 0.0, "port 22/tcp"),
    ]


def test_templates_mask_parameters_and_count_unlisted_messages(spark):
    # Synthetic script outputs.
    outputs = [
        "Alpha daemon gave up after 3 tries on 10.0.0.1",
        "\n  Beta daemon gave up after 12.5 tries\ton 10.0.0.2\n",
        "Gamma daemon gave up after 1 tries on 10.0.0.3\n"
        "Alpha daemon gave up after 2 tries on 1.1.1.1",
        "IDs: CVE-2099-1 CVE-2099-22, CVE-2099-333",
        "IDs: CVE-2098-7\nCannot rate it",
        "Build 1\nProbe 2\nready 3",
        "",
    ]
    scripts_df = spark.createDataFrame(
        [(1, script_no, "x-vuln", output) for script_no, output in enumerate(outputs)],
        "report_id long, script_no int, script_id string, script_output string",
    )
    result_df = templates.extract_output_templates(scripts_df)
    assert collect_sorted_tuples(
        result_df, "template", "outputs", "errors", "findings", "unlisted"
    ) == [
        ("<*> daemon gave up after <n> tries on <ip>", 3, 0, 1, 3),
        ("Build <n>", 1, 0, 0, 1),
        ("Cannot rate it", 1, 1, 0, 0),
        ("IDs: <cve>", 2, 1, 1, 0),
        ("Probe <n>", 1, 0, 0, 1),
        ("ready <n>", 1, 0, 0, 1),
    ]


def test_templates_do_not_broadcast_or_sort_line_occurrences(spark, odd_dir, capsys):
    models.script_output_templates(spark, odd_dir).explain("formatted")
    plan_nodes = re.findall(
        r"\) (?:BroadcastExchange|Sort)\nInput .*", capsys.readouterr().out
    )
    assert plan_nodes and not any("report_id" in node for node in plan_nodes)


def test_templates_are_unique_and_summarize_outputs(spark, data_dir):
    result = collect_rows(models.script_output_templates(spark, data_dir))
    assert len({row["template"] for row in result}) == len(result)
    assert all(row["errors"] + row["findings"] <= row["outputs"] for row in result)
    assert 3 * len(result) <= sum(row["outputs"] for row in result)
