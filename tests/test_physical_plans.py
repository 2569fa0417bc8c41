"""Tests for the physical plan properties that determine query scalability."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.support import VULN_SCRIPT_XML, at, create_df, scan_xml
from wardlight import schemas
from wardlight.catalog import all_queries
from wardlight.operators.joins import BROADCAST_BYTES_SETTING
from wardlight.plans import (
    feed_quality,
    port_scans,
    scores,
    snapshots,
    vulnerability_scans,
)
from wardlight.queries.validators import scan_targets
from wardlight.services.feeds import validate_and_archive_files
from wardlight.services.history import import_history, downsample_history
from wardlight.services.ports import load_port_report_folder
from wardlight.services.vulnerabilities import (
    ReportLoad,
    load_vulnerability_report_folder,
)
from wardlight.sources.feeds import validate_feed_files
from wardlight.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, settings):
    """Provide a function that returns a DataFrame's formatted physical plan.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> set[str]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize(
    "plan",
    [
        snapshots.peer_snapshots,
        snapshots.state_snapshots,
        snapshots.info_snapshots,
        feed_quality.file_verdicts,
        feed_quality.skipped_entries,
        feed_quality.numeric_field_audit,
        feed_quality.stated_totals_check,
        feed_quality.stated_versions_check,
    ],
)
def test_feed_body_is_parsed_once_and_never_shuffled(spark, sample_dir, plan_of, plan):
    plan_text = plan_of(
        plan(validate_feed_files(read_table(spark, sample_dir, schemas.FEED_FILES)))
    )
    assert plan_text.count("parseJson(concat([, body") == 1
    assert get_shuffled_columns(plan_text) & {"file_id", "body", "document"} == {
        "file_id"
    }


@pytest.mark.parametrize(
    ("spec", "plan"),
    [
        (schemas.PORT_REPORTS, port_scans.run_summaries),
        (schemas.VULN_REPORTS, vulnerability_scans.vulnerability_scans),
        (schemas.VULN_REPORTS, vulnerability_scans.classified_outputs),
        (schemas.VULN_REPORTS, vulnerability_scans.error_counts),
    ],
)
def test_report_payload_is_parsed_once_and_never_shuffled(
    spark, sample_dir, plan_of, spec, plan
):
    plan_text = plan_of(plan(read_table(spark, sample_dir, spec)))
    assert plan_text.count("from_xml") == 1
    assert get_shuffled_columns(plan_text) & {"report_id", "xml_data", "json_data"} == {
        "report_id"
    }


def test_scoring_prunes_unused_columns(spark, sample_dir, plan_of):
    plan_text = plan_of(all_queries()["score_run_summary"](spark, sample_dir))
    read_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan_text)))
    )
    assert read_columns == {
        "ip_address",
        "identity_key",
        "ts",
        "activated_stake",
        "port",
        "protocol",
    }
    assert plan_text.count("ReadSchema") == 4


def test_key_lookup_uses_predicate_pushdown(spark, sample_dir, plan_of):
    plan_text = plan_of(
        all_queries()["validator_info_lookup"](spark, sample_dir, "some key")
    )
    assert "EqualTo(identity_pubkey,some key)" in plan_text


@pytest.mark.parametrize("name", ["latest_security_scores", "validator_name_search"])
def test_latest_row_query_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of, name
):
    plan_text = plan_of(all_queries()[name](spark, sample_dir))
    assert "row_number(), 1, Partial" in plan_text
    assert plan_text.count("ReadSchema") == 1


@pytest.mark.parametrize(
    "name",
    ["validator_details", "scan_coverage_gaps", "stake_at_risk", "findings_by_version"],
)
def test_queries_use_equi_joins_and_limit_python_udfs_to_fallback_parsing(
    spark, sample_dir, plan_of, name
):
    plan_text = plan_of(all_queries()[name](spark, sample_dir))
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|BatchEvalPython|Pandas", plan_text
    )
    assert plan_text.count(") ArrowEvalPython") == plan_text.count(
        "[read_refused(_refused#"
    )


@pytest.fixture
def executed_plans(spark, plan_of, settings, monkeypatch) -> list[str]:
    """Record the plan of every checkpointed or written DataFrame, with broadcasts disabled."""
    settings({BROADCAST_BYTES_SETTING: "0"})
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df):
            execution = df._jdf.queryExecution()
            plans.append(
                spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            )
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(df_class.checkpoint))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans


def test_resumed_load_does_not_shuffle_report_xml(
    spark, odd_dir, warehouse, executed_plans
):
    reports_df = read_table(spark, odd_dir, schemas.VULN_REPORTS)
    for batch_df in reports_df.where("report_id % 2 = 0"), reports_df:
        ReportLoad(batch_df, warehouse, scan_targets(spark, odd_dir)).save_findings()
    plan_text = "".join(executed_plans)
    assert plan_text.count("from_xml") == 2 and "xml_data" not in get_shuffled_columns(
        plan_text
    )


def test_feed_validation_shuffles_bodies_once_and_writes_them_only_to_archive(
    spark, odd_dir, warehouse, executed_plans
):
    validate_and_archive_files(
        read_table(spark, odd_dir, schemas.FEED_FILES), warehouse
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", "".join(executed_plans))
    assert sum("body#" in exchange for exchange in exchanges) == 1
    assert (
        sum("body#" in plan.rpartition("Output [")[2] for plan in executed_plans) == 1
    )


def test_report_for_shared_ip_is_parsed_before_join_to_targets(
    spark, warehouse, tmp_path, executed_plans
):
    report_path = tmp_path / "10.0.0.1.xml"
    report_path.write_text(scan_xml(22, scripts=VULN_SCRIPT_XML))
    hosts = [{"ip_address": "10.0.0.1", "identity_key": key} for key in "abc"]
    targets_df = create_df(spark, schemas.GOSSIP_PEERS, hosts)
    assert (
        load_port_report_folder(str(report_path), targets_df, warehouse)["ports_saved"]
        == 3
    )
    metrics = load_vulnerability_report_folder(
        str(report_path), targets_df, warehouse, "quick"
    )
    assert metrics["findings_saved"] == 3
    assert not get_shuffled_columns("".join(executed_plans)) & {
        "content",
        "text",
        "xml_data",
    }


@pytest.mark.parametrize("name", ["delinquency_episodes", "validator_version_history"])
def test_sliced_window_queries_scan_source_once(
    spark, odd_dir, tiny_slices, executed_plans, name
):
    all_queries()[name](spark, odd_dir).checkpoint()
    assert len(executed_plans) > 1 and "".join(executed_plans).count("ReadSchema") == 1


def test_history_import_avoids_shuffle_and_downsampling_uses_only_range_partitioning(
    odd_dir, warehouse, executed_plans
):
    import_history(odd_dir, warehouse)
    assert len(executed_plans) == 6 and "Exchange" not in "".join(executed_plans)
    executed_plans.clear()
    downsample_history(warehouse, date(2025, 3, 15))
    assert executed_plans
    for plan in executed_plans:
        assert "InMemoryRelation" in plan
        assert set(re.findall(r"Arguments: (\w+)partitioning", plan)) == {"range"}


def test_large_upsert_shuffles_affected_date_partitions_once(
    spark, warehouse, executed_plans
):
    spec = schemas.TRACED_PEERS
    table = warehouse.table(spec)
    peer = {"identity_key": "a", "ts": at(1)}
    table.load_once(create_df(spark, spec, [peer]))
    executed_plans.clear()
    table.replace_if_newer(
        create_df(spark, spec, [peer | {"file_id": 7}]), spec.key, ["file_id"]
    )
    assert "".join(executed_plans).count(") Exchange") == 1
    assert [row.file_id for row in table.read().collect()] == [7]


def test_port_counts_are_partially_aggregated_before_shuffle(spark, odd_dir, plan_of):
    plan_text = plan_of(
        scores.port_counts(read_table(spark, odd_dir, schemas.OPEN_PORTS))
    )
    assert plan_text.count(") Exchange") == 2 and "port" not in get_shuffled_columns(
        plan_text
    )
