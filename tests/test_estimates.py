"""Tests that approximate queries stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.brute_force import group_rows
from tests.support import collect_rows, read_table_rows
from wardlight import schemas
from wardlight.plans import peers as peer_plans
from wardlight.queries import operations, peers


def test_approx_peer_counts_are_within_tolerance(spark, data_dir):
    days = group_rows(
        read_table_rows(data_dir, schemas.GOSSIP_PEERS), lambda row: row["ts"].date()
    )
    result = collect_rows(peers.approx_peer_counts(spark, data_dir))
    assert sorted((row["day"], row["sightings"]) for row in result) == sorted(
        (day, len(rows)) for day, rows in days.items()
    )
    for row in result:
        week_rows = [
            peer
            for day in days
            if 0 <= (row["day"] - day).days < 7
            for peer in days[day]
        ]
        for metric, column in [
            ("identities", "identity_key"),
            ("addresses", "ip_address"),
        ]:
            for prefix, rows in [("", days[row["day"]]), ("week_", week_rows)]:
                exact_count = len({peer[column] for peer in rows})
                assert row[prefix + metric] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


def test_approx_peer_counts_when_cardinality_exceeds_sketch_size(spark):
    sightings_df = spark.range(400_000).selectExpr(
        "string(id) AS identity_key",
        "string(id DIV 4) AS ip_address",
        "timestamp_seconds(id % 2 * 86400) AS ts",
    )
    *_, second_day = collect_rows(
        peer_plans.estimated_daily_counts(sightings_df).orderBy("day")
    )
    estimates = list(second_day.values())[2:]
    assert estimates == pytest.approx([200_000, 100_000, 400_000, 100_000], rel=0.05)


def test_heavy_hitter_addresses_match_exact_counts(spark, data_dir):
    counts = Counter(
        row["ip_address"] for row in read_table_rows(data_dir, schemas.GOSSIP_PEERS)
    )
    total = counts.total()
    result = [
        tuple(row.values())
        for row in collect_rows(peers.approx_heavy_addresses(spark, data_dir))
    ]
    assert sorted(result) == sorted(
        (ip, n, total) for ip, n in counts.items() if 200 * n >= total
    )


def test_finds_heavy_hitter_at_exact_threshold_among_rare_addresses(spark):
    sightings_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'edge' WHEN id % 400 = 1 THEN 'light' ELSE string(id) END"
        " AS ip_address"
    )
    assert collect_rows(peer_plans.heavy_hitter_addresses(sightings_df)) == [
        {"ip_address": "edge", "sightings": 1000, "total_sightings": 200_000}
    ]


def test_approx_scan_time_percentiles_are_within_rank_error(spark, data_dir):
    durations = defaultdict(dict)
    for spec in (schemas.PORT_REPORTS, schemas.VULN_REPORTS):
        for row in read_table_rows(data_dir, spec):
            if row["scan_seconds"] is not None and not math.isnan(row["scan_seconds"]):
                kind = "vuln:" + row["scan_type"] if "scan_type" in row else "port"
                durations[kind][row["report_id"]] = row["scan_seconds"]

    result = collect_rows(operations.approx_scan_time_percentiles(spark, data_dir))
    assert sorted(row["scan_kind"] for row in result) == sorted(durations)
    for row in result:
        values = sorted(durations[row["scan_kind"]].values())
        assert (row["scans"], row["max_seconds"]) == (len(values), values[-1])
        tolerance = 1 + 0.005 * len(values)
        for name, quantile in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
