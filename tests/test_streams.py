"""Tests that streams match batch results despite out-of-order data, restarts and batch replays."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.brute_force import BruteForce
from tests.support import (
    assert_same_rows,
    at,
    append_data_file,
    collect_rows,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
)
from wardlight import schemas
from wardlight.queries import streams
from wardlight.queries.sql import has_sql
from wardlight.sources.tables import stream_table
from wardlight.streaming.scanning import SESSION_PROGRESS, start_session_progress

INPUTS = {
    "stream_feed_ingest": [schemas.FEED_FILES],
    "stream_port_ingest": [schemas.PORT_REPORTS],
    "stream_new_finding_alerts": [schemas.VULN_REPORTS],
    "stream_session_progress": [schemas.SESSION_EVENTS],
    "stream_scan_targets": [schemas.GOSSIP_PEERS, schemas.VALIDATORS_STATE],
    "stream_live_scores": [schemas.OPEN_PORTS, schemas.FINDINGS],
    "stream_hourly_versions": [schemas.VALIDATORS_STATE],
    "stream_peer_presence": [schemas.GOSSIP_PEERS],
    "stream_confirmed_findings": [schemas.FINDINGS, schemas.OPEN_PORTS],
}


def inject_failure_before_commit(patch: pytest.MonkeyPatch) -> None:
    """Make streams fail after writing a micro-batch but before committing it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, merge):
        def merge_then_fail(batch, batch_id):
            merge(batch, batch_id)
            raise RuntimeError("power cut")

        return original_foreach_batch(writer, merge_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("name", INPUTS)
def test_stream_matches_batch_with_out_of_order_data_and_replay(
    spark, name, odd_dir, warehouse, tmp_path
):
    query = getattr(streams, name)
    landing_dir = str(tmp_path / "landing")
    if name == "stream_new_finding_alerts":
        append_data_file(
            landing_dir, schemas.FINDINGS, read_table_rows(odd_dir, schemas.FINDINGS)
        )

    def append_input_chunk(chunk_index: int) -> None:
        for spec in INPUTS[name]:
            rows = read_table_rows(odd_dir, spec)
            random.Random(7).shuffle(rows)
            append_data_file(landing_dir, spec, rows[chunk_index::3])

    append_input_chunk(0)
    query(spark, landing_dir, warehouse.root)
    append_input_chunk(1)
    with pytest.MonkeyPatch.context() as patch:
        inject_failure_before_commit(patch)
        with pytest.raises(StreamingQueryException, match="power cut"):
            query(spark, landing_dir, warehouse.root)
    append_input_chunk(2)
    result = query(spark, landing_dir, warehouse.root, files_per_batch=1)

    if has_sql(name):
        assert_same_rows(collect_rows(result), run_sql(name, odd_dir).to_pylist())
    else:
        assert_same_rows(collect_rows(result), getattr(BruteForce(odd_dir), name)())


def test_late_row_does_not_restore_removed_target(spark, warehouse, tmp_path):
    def ingest_state_and_get_targets(ts, stake):
        state = {"identity_key": "a", "activated_stake": stake, "ts": ts}
        append_data_file(tmp_path, schemas.VALIDATORS_STATE, [state])
        targets = streams.stream_scan_targets(spark, str(tmp_path), warehouse.root)
        return collect_sorted_tuples(targets, "identity_key")

    peer = {"identity_key": "a", "ip_address": "10.0.0.1", "ts": at(1)}
    append_data_file(tmp_path, schemas.GOSSIP_PEERS, [peer])
    assert ingest_state_and_get_targets(at(1), 10**13) == [("a",)]
    assert ingest_state_and_get_targets(at(3), None) == []
    assert ingest_state_and_get_targets(at(2), 10**14) == []


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    def append_event(event_id: int, kind: str, **fields) -> None:
        event = {"event_id": event_id, "session_id": "s", "event_time": at(1, event_id)}
        append_data_file(
            tmp_path, schemas.SESSION_EVENTS, [event | {"kind": kind} | fields]
        )

    append_event(2, "update", completed_ips=1)
    events = stream_table(spark, str(tmp_path), schemas.SESSION_EVENTS)
    stream = start_session_progress(events, warehouse, every="100 milliseconds")
    try:
        stream.processAllAvailable()
        assert collect_sorted_tuples(warehouse.read(SESSION_PROGRESS)) == []
        append_event(1, "create", total_ips=4)
        # Wait twice: the first call may return on a listing started before the file was written.
        stream.processAllAvailable()
        stream.processAllAvailable()
        assert collect_sorted_tuples(
            warehouse.read(SESSION_PROGRESS), "percent_done"
        ) == [(25.0,)]
    finally:
        stream.stop()


def test_missing_input_fails_and_empty_directory_returns_no_rows(spark, tmp_path):
    with pytest.raises(AnalysisException):
        streams.stream_peer_presence(spark, str(tmp_path))
    Path(schemas.GOSSIP_PEERS.path(tmp_path)).mkdir()
    assert (
        collect_sorted_tuples(streams.stream_peer_presence(spark, str(tmp_path))) == []
    )
