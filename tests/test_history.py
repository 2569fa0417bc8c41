"""Histories for one identity and time range, and thinning old days."""

from __future__ import annotations

from datetime import date, timedelta, timezone

import pytest

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    collect_rows,
    run_sql,
    read_table_rows,
)
from wardlight import schemas
from wardlight.queries import operations, scores, timelines, validators
from wardlight.services import history
from wardlight.sinks.tables import Table

NON_UTC_TIMEZONE = timezone(timedelta(hours=5, minutes=45))


@pytest.mark.parametrize(
    ("since", "until"),
    [
        (at(14, 3.5).astimezone(NON_UTC_TIMEZONE), at(20, 0.01)),
        (None, at(16)),
        (at(16), at(16)),
    ],
)
def test_a_range_selects_rows_of_the_whole_histories(spark, odd_dir, since, until):
    def inside(time) -> bool:
        return (since or at(1, -9999)) <= time < until

    def overlaps(period: dict) -> bool:
        ends_later = not since or not period["valid_to"] or period["valid_to"] > since
        return since != until and period["valid_from"] < until and ends_later

    for query, wanted in [
        (timelines.validator_hourly_history, lambda row: inside(row["hour_start"])),
        (timelines.validator_version_history, overlaps),
        (timelines.open_port_history, lambda row: inside(row["ts"])),
    ]:
        expected = list(filter(wanted, run_sql(query.__name__, odd_dir).to_pylist()))
        assert_same_rows(
            collect_rows(query(spark, odd_dir, None, since, until)), expected
        )
        assert bool(expected) == (since != until)


def test_a_one_day_chart_filters_the_day_and_the_identity_at_the_scan(
    spark, odd_dir, warehouse, capsys
):
    history.import_history(odd_dir, warehouse, [schemas.VALIDATORS_STATE])
    chart = timelines.validator_hourly_history(
        spark, warehouse.root, "nobody", at(5), at(6)
    )
    chart.explain("formatted")
    plan = capsys.readouterr().out
    day_filter = next(
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    )
    assert ">= 2025-03-05" in day_filter and "<= 2025-03-05" in day_filter
    assert "EqualTo(identity_key,nobody)" in plan and chart.isEmpty()


def test_thinning_survives_a_stop_and_keeps_what_is_current(spark, odd_dir, warehouse):
    def stop(*args):
        raise RuntimeError("power cut")

    history.import_history(odd_dir, warehouse, clean=False)
    recent_days = [date(2025, 3, day) for day in range(15, 25)]
    peers = warehouse.table(schemas.GOSSIP_PEERS)
    recent_files = set(peers.read_partitions(recent_days).inputFiles())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(Table, "overwrite_partitions", stop)
        operations.history_retention(spark, odd_dir, warehouse.root)
    operations.history_retention(spark, odd_dir, warehouse.root)

    for spec in schemas.HISTORY_TABLES:
        kept, archived = (
            collect_rows(warehouse.read(one))
            for one in (spec, history.get_archive_spec(spec))
        )
        assert_same_rows(kept + archived, read_table_rows(odd_dir, spec))
    assert set(peers.read_partitions(recent_days).inputFiles()) == recent_files != set()
    for query in (
        validators.scan_targets,
        scores.latest_security_scores,
        scores.score_run_summary,
    ):
        expected = run_sql(query.__name__, odd_dir).to_pylist()
        assert_same_rows(collect_rows(query(spark, warehouse.root)), expected)

    before = list_data_files(warehouse.root)
    operations.history_retention(spark, odd_dir, warehouse.root)
    assert list_data_files(warehouse.root) == before


def test_one_subject_is_enough_to_thin_a_day_and_other_days_keep_their_files(
    spark, warehouse
):
    spec = schemas.GOSSIP_PEERS
    nodes = [None, *map(str, range(200))]
    kept = [
        {"identity_key": node, "ts": at(day, 23)}
        for node in nodes
        for day in range(1, 7)
    ]
    surplus = [
        {"identity_key": node, "ts": at(day)} for day, node in enumerate(nodes[:5], 1)
    ] * 2
    table = warehouse.table(spec)
    table.load_once(create_df(spark, spec, kept + surplus))
    for other in schemas.HISTORY_TABLES:
        warehouse.table(other).create_if_absent()
    quiet_files = table.read_partitions([date(2025, 3, 6)]).inputFiles()

    for cutoff in date(2025, 3, 3), date(2025, 3, 7):
        history.downsample_history(warehouse, cutoff)
    for written, expected in (spec, kept), (history.get_archive_spec(spec), surplus):
        assert_same_rows(
            collect_rows(warehouse.read(written)),
            collect_rows(create_df(spark, spec, expected)),
        )
    assert table.read_partitions([date(2025, 3, 6)]).inputFiles() == quiet_files


def test_an_import_of_scattered_days_still_leaves_few_files(
    spark, tmp_path, warehouse, settings
):
    spec = schemas.GOSSIP_PEERS
    rows = [
        {"identity_key": str(node), "ts": at(day)}
        for node in range(400)
        for day in (1, 2)
    ]
    create_df(spark, spec, rows).repartition(40).write.parquet(spec.path(tmp_path))
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    history.import_history(str(tmp_path), warehouse, [spec])
    assert len(list_data_files(warehouse.root)) == 2 and warehouse.read(
        spec
    ).count() == len(rows)
