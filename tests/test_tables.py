"""Tests for partitioned tables: write modes, partition pruning and atomicity on failure."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    at,
    list_data_files,
    create_df,
    append_data_file,
    collect_sorted_tuples,
)
from wardlight.functions.times import TimeRange
from wardlight.operators.joins import BROADCAST_BYTES_SETTING
from wardlight.schemas import TableSpec
from wardlight.sinks import tables
from wardlight.sinks.tables import Table
from wardlight.sources.tables import read_table, stream_table
from wardlight.storage import Location

PARTITIONED_SPEC = TableSpec(
    "readings",
    {"node": "string", "ts": "timestamp", "value": "int"},
    key=("node", "ts"),
    day_of="ts",
)
UNPARTITIONED_SPEC = replace(PARTITIONED_SPEC, key=("node",), day_of=None)
EXISTING_ROWS = [("a", at(1), 1), ("a", at(2), 2), ("a", at(2, 23), 3), ("b", at(2), 4)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark,
        PARTITIONED_SPEC,
        [dict(zip(PARTITIONED_SPEC.columns, row)) for row in values],
    )


@pytest.fixture
def table(warehouse, rows) -> Table:
    seeded_table = warehouse.table(PARTITIONED_SPEC)
    seeded_table.load_once(rows(*EXISTING_ROWS))
    return seeded_table


def test_upsert_replaces_whole_rows_and_is_idempotent(table, rows):
    changes = [("b", at(2), None), ("c", at(3), 5)]
    for _ in range(2):
        assert table.upsert(rows(*changes)) == 2
        assert collect_sorted_tuples(table.read()) == EXISTING_ROWS[:3] + changes


def test_upsert_rewrites_only_affected_partitions(table, warehouse, rows):
    files_before = set(table.read().inputFiles())
    table.upsert(rows(("b", at(2), 9)))
    unchanged_files = files_before & set(table.read().inputFiles())
    assert {Path(file).parent.name for file in unchanged_files} == {
        "snapshot_date=2025-03-01"
    }
    (superseded_dir,) = warehouse.unused_folders()
    assert superseded_dir.endswith("/snapshot_date=2025-03-02")


def test_time_range_prunes_partitions(table, warehouse):
    (first_day_file,) = table.read_partitions([date(2025, 3, 1)]).inputFiles()
    Path(first_day_file.removeprefix("file://")).write_text(
        "Deliberately damaged for this test."
    )
    result = read_table(
        table.spark, warehouse.root, PARTITIONED_SPEC, TimeRange(at(2, 1), at(3))
    )
    assert collect_sorted_tuples(result) == [EXISTING_ROWS[2]]


def test_read_partitions_scans_only_requested_partitions(table):
    result = table.read_partitions([date(2025, 3, 2), date(2025, 3, 9)])
    assert collect_sorted_tuples(result) == EXISTING_ROWS[1:]
    assert {Path(file).parent.name for file in result.inputFiles()} == {
        "snapshot_date=2025-03-02"
    }


def test_replace_overwrites_key_within_partition_and_keeps_duplicates(table, rows):
    new_rows = [("a", at(2, 12), 7)] * 2
    table.replace(rows(*new_rows), ["node"])
    assert collect_sorted_tuples(table.read()) == [
        EXISTING_ROWS[0],
        *new_rows,
        EXISTING_ROWS[3],
    ]


def test_partition_can_be_emptied_and_repopulated(table, rows):
    table.replace(
        rows(), ["node"], also_clear=rows(("a", at(1, 5)), ("b", at(2)), ("b", at(8)))
    )
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS[1:3]
    assert table.spark.read.parquet(*table.read().inputFiles()).count() == 2
    table.upsert(rows(EXISTING_ROWS[0]))
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS[:3]


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_replace_result_is_independent_of_broadcast_threshold(
    table, rows, settings, broadcast_bytes
):
    settings({BROADCAST_BYTES_SETTING: broadcast_bytes})
    unmatched = [(None, at(2), 5), ("a", None, 6)]
    table.append(rows(*unmatched))
    new_rows = [
        (None, at(2), 7),
        ("a", None, 8),
        *[("a", at(2, 12), 9)] * 2,
        ("c", at(3), None),
    ]
    assert (
        table.replace(
            rows(*new_rows), ["node"], also_clear=rows(("a", at(1)), ("c", at(3)))
        )
        == 5
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        rows(*unmatched, *new_rows, EXISTING_ROWS[3])
    )


def test_rows_with_nulls_round_trip_without_duplicates(table, rows):
    rows_with_nulls = [(None, None, None), (None, at(1), 5)]
    assert [table.append_keeping_old(rows(*rows_with_nulls)) for _ in range(2)] == [
        2,
        0,
    ]
    assert collect_sorted_tuples(table.read()) == rows_with_nulls + EXISTING_ROWS


def test_replace_if_newer_ignores_stale_versions(table, rows):
    changes = rows(("a", at(2, 5), 7), ("b", at(2, 5), 8), ("c", at(2), 9))
    assert table.replace_if_newer(changes, ["node"], ["ts"]) == 2
    assert collect_sorted_tuples(table.read()) == [
        *EXISTING_ROWS[:3],
        ("b", at(2, 5), 8),
        ("c", at(2), 9),
    ]
    assert table.replace_if_newer(changes, ["node"], ["ts"]) == 0


def test_appends_add_only_missing_rows_without_rewriting_files(table, rows):
    files_before = list_data_files(table.path)
    assert table.append_missing(rows(("b", at(2), 0), ("c", at(2), 5))) == 1
    assert table.append_keeping_old(rows(*[("c", at(2), 5)] * 3)) == 2
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS + [("c", at(2), 5)] * 3
    assert files_before < list_data_files(table.path)


def test_first_upsert_creates_keyed_table(warehouse, rows):
    keyed_table = warehouse.table(UNPARTITIONED_SPEC)
    keyed_table.upsert(rows(("a", at(1), 1), ("b", at(1), 2)))
    keyed_table.upsert(rows(("a", at(9), 3)))
    assert collect_sorted_tuples(keyed_table.read()) == [
        ("a", at(9), 3),
        ("b", at(1), 2),
    ]


def test_read_fails_until_empty_upsert_creates_table(warehouse, rows):
    with pytest.raises(AnalysisException):
        warehouse.read(PARTITIONED_SPEC)
    warehouse.table(PARTITIONED_SPEC).upsert(rows())
    assert collect_sorted_tuples(warehouse.read(PARTITIONED_SPEC)) == []


@pytest.mark.parametrize("change", [Table.upsert, Table.append_missing])
def test_task_failure_during_write_leaves_table_unchanged(
    table, rows, settings, monkeypatch, change
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    changes = rows(("c", at(1), 5), ("c", at(2), 6), ("c", at(3), -1))
    original_hint = type(changes).hint
    failing_expr = when(col("value") < 0, raise_error("disk full")).otherwise(
        col("value")
    )
    monkeypatch.setattr(
        type(changes),
        "hint",
        lambda *args: original_hint(*args).withColumn("value", failing_expr),
    )
    with pytest.raises(Exception, match="disk full"):
        change(table, changes)
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS


def test_load_once_can_be_retried_after_failure_and_is_noop_after_success(
    warehouse, rows
):
    table = warehouse.table(PARTITIONED_SPEC)
    with pytest.raises(Exception, match="link lost"):
        table.load_once(rows(*EXISTING_ROWS).filter(raise_error("link lost").isNull()))
    with pytest.raises(AnalysisException):
        warehouse.read(PARTITIONED_SPEC)
    table.load_once(rows(*EXISTING_ROWS))
    table.load_once(rows(("z", at(1), 0)))
    assert collect_sorted_tuples(table.read()) == EXISTING_ROWS


def test_load_once_skips_existing_table(warehouse, rows):
    table = warehouse.table(PARTITIONED_SPEC)
    table.upsert(rows(("z", at(1), 0)))
    table.load_once(rows(*EXISTING_ROWS))
    assert collect_sorted_tuples(table.read()) == [("z", at(1), 0)]


@pytest.mark.parametrize("in_layers", [False, True])
@pytest.mark.parametrize(
    ("owner", "step", "is_published"),
    [
        (DataFrameWriter, "parquet", False),
        (Location, "write_bytes", False),
        (Location, "rename_to", True),
    ],
)
def test_replace_is_atomic_when_interrupted_after_any_step(
    table, warehouse, rows, in_layers, owner, step, is_published
):
    writer = replace(warehouse, in_layers=in_layers).table(PARTITIONED_SPEC)
    changes = [("a", at(1), 8), ("a", at(2), 9)]
    original_step = getattr(owner, step)

    def run_step_then_fail(*args):
        original_step(*args)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(owner, step, run_step_then_fail)
        writer.replace(rows(*changes), ["node"])
    rows_after_commit = [*changes, EXISTING_ROWS[3]]
    assert collect_sorted_tuples(warehouse.read(PARTITIONED_SPEC)) == (
        rows_after_commit if is_published else EXISTING_ROWS
    )
    writer.replace(rows(*changes), ["node"])
    assert collect_sorted_tuples(warehouse.read(PARTITIONED_SPEC)) == rows_after_commit


def test_reads_have_snapshot_isolation(table, rows):
    snapshot = table.read()
    table.replace(rows(("a", at(1), 8), ("a", at(2), 9)), ["node"])
    assert collect_sorted_tuples(snapshot) == EXISTING_ROWS


def test_second_commit_fails_on_concurrent_write(table, warehouse, rows, monkeypatch):
    original_partition_sizes = table.partition_sizes

    def partition_sizes_with_concurrent_write(changes):
        warehouse.table(PARTITIONED_SPEC).upsert(rows(("c", at(2), 5)))
        return original_partition_sizes(changes)

    monkeypatch.setattr(table, "partition_sizes", partition_sizes_with_concurrent_write)
    with pytest.raises(FileExistsError):
        table.upsert(rows(("d", at(2), 6)))
    assert collect_sorted_tuples(table.read()) == [*EXISTING_ROWS, ("c", at(2), 5)]


@pytest.mark.parametrize("spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC])
def test_small_layered_upsert_writes_only_changed_rows(spark, warehouse, spec):
    def make_readings(count: int, value: int):
        columns = {
            "node": col("id").cast("string"),
            "ts": lit(at(1)),
            "value": lit(value),
        }
        return spark.range(count).withColumns(columns)

    table = warehouse.layered().table(spec)
    table.upsert(make_readings(200_000, 0))
    files_before = list_data_files(table.path)
    table.upsert(make_readings(100, 1))

    assert warehouse.unused_folders() == []
    added_files = [str(file) for file in list_data_files(table.path) - files_before]
    assert spark.read.parquet(*added_files).count() == 2 * 100
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (0, 199_900),
        (1, 100),
    ]


def test_small_key_lookup_pushes_filter_down_to_sorted_files(warehouse, rows, capsys):
    keyed_table = warehouse.table(UNPARTITIONED_SPEC)
    keyed_table.upsert(rows(*[(f"n{i}", at(1), i) for i in range(300)]))
    matches = keyed_table.read_matching(rows(("n7",), ("n99",), ("other",)), ["node"])
    matches.explain("formatted")
    assert "In(node, [n7,n99,other])" in capsys.readouterr().out
    assert collect_sorted_tuples(matches, "value") == [(7,), (99,)]
    for file in list_data_files(keyed_table.path):
        nodes = pq.ParquetFile(file).read()["node"].to_pylist()
        assert nodes == sorted(nodes)


def test_layer_compaction_preserves_rows(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "MIN_MERGED_WRITES", 2)
    table = warehouse.layered().table(PARTITIONED_SPEC)
    rng = random.Random(5)
    expected = {(f"n{i}", at(1), i) for i in range(600)}
    table.load_once(rows(*expected))
    for step in range(9):
        changed_row, deleted_row = [
            (f"n{i}", at(1), -step) for i in rng.sample(range(6), 2)
        ]
        if step % 3 == 2:
            changed_row = deleted_row = (f"new{step}", at(1), step)
            table.append_missing(rows(changed_row))
        else:
            table.replace(rows(changed_row), ["node"], also_clear=rows(deleted_row))
        expected = {
            row for row in expected if row[0] not in (changed_row[0], deleted_row[0])
        } | {changed_row}
        assert collect_sorted_tuples(table.read()) == sorted(expected)
    assert len(table.read().inputFiles()) <= 7

    warehouse.table(PARTITIONED_SPEC).upsert(rows(changed_row))
    assert (
        collect_sorted_tuples(table.read()) == sorted(expected)
        and len(table.read().inputFiles()) == 1
    )


def test_warehouse_rejects_plain_input_table(warehouse):
    append_data_file(warehouse.root, PARTITIONED_SPEC, [{"node": "a", "ts": at(1)}])
    with pytest.raises(ValueError, match="no warehouse table"):
        warehouse.table(PARTITIONED_SPEC)


def test_stream_table_rejects_warehouse_table(table, warehouse):
    with pytest.raises(ValueError, match="warehouse table"):
        stream_table(table.spark, warehouse.root, PARTITIONED_SPEC)
