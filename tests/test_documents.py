"""Tests for JSON and XML that exceed Spark's parser limits. All documents are synthetic."""

from __future__ import annotations

import json
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.brute_force import try_parse
from tests.support import (
    VULN_SCRIPT_XML,
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    scan_xml,
    collect_sorted_tuples,
)
from wardlight import schemas
from wardlight.functions import documents
from wardlight.plans import feed_quality, snapshots
from wardlight.sources.feeds import extract_gossip_entries, validate_feed_files
from wardlight.sources.scan_reports import (
    parse_port_reports,
    parse_vulnerability_reports,
)
from wardlight.sources.tables import read_table

LARGE_STRING = "x" * 1_000_000
MANY_ATTRIBUTES = " ".join(f'a{number}="1"' for number in range(3000))

OVERSIZED_JSON = {
    "long string": lambda: '"' + "x" * 20_100_000 + '"',
    "long key": lambda: '{"' + "k" * 50_001 + '": 1}',
    "long number": lambda: "7" * 5001,
    "deep nesting": lambda: '[{"a":' * 30_000 + '"]"' + "}]" * 30_000,
}


def feed_files(spark, feed: str, bodies: list[str]):
    rows = [
        {"file_id": index, "feed": feed, "fetched_at": at(1, index), "body": body}
        for index, body in enumerate(bodies)
    ]
    return validate_feed_files(create_df(spark, schemas.FEED_FILES, rows))


def test_extracts_ports_and_findings_from_edge_case_xml(spark):
    edge_cases = [
        f"<script id='banner' output='{LARGE_STRING}'/>",
        f'<script id="banner" output = "{LARGE_STRING}"/>',
        f'<script id="a>b" output="{LARGE_STRING}"/>',
        f'<service name="ssh" servicefp="{LARGE_STRING}"/>',
        f"<extra {MANY_ATTRIBUTES}/>",
        "<nmaprun></nmaprun>",
        "<table>" * 20_000 + "</table>" * 20_000,
    ]
    rows = [
        {
            "ip_address": "10.0.0.1",
            "success": True,
            "xml_data": scan_xml(22, scripts=xml + VULN_SCRIPT_XML),
        }
        for xml in edge_cases
    ]
    scans = collect_rows(
        parse_vulnerability_reports(create_df(spark, schemas.VULN_REPORTS, rows))
    )
    lengths = [
        [len(script["script_output"]) for script in scan["scripts"]] for scan in scans
    ]
    assert lengths == [[len(LARGE_STRING), 22]] * 3 + [[22]] * 4
    ports_df = parse_port_reports(create_df(spark, schemas.PORT_REPORTS, rows))
    assert collect_sorted_tuples(ports_df, "is_usable", "open_ports.port") == [
        (True, [22])
    ] * len(edge_cases)


def test_xml_well_formedness_matches_elementtree(spark):
    texts = [
        *[
            "<r/>",
            "<r a='>' b=\"/>\" />",
            "<r>text</r>\n",
            "<r><rx></rx></r >",
            "<r><r></r></r>",
        ],
        *["<r><!-- </r> --></r>", "<r><![CDATA[</r>]]></r><?pi?><!-- c -->"],
        '<?xml version="1.0"?>\n<!DOCTYPE r>\n<?xml-stylesheet href="x"?><r/>',
        '<?xml version="1.0" encoding="Shift_JIS"?><!DOCTYPE r [<!ENTITY e "é">]><r>&e;</r>',
        "<r>" + "<host><a/></host>" * 50_000 + "</r>",
        *[
            "",
            " ",
            "<r>",
            "<r></x>",
            "<r></r",
            "x<r/>",
            "<r/>x",
            "<r/><r/>",
            "<r></r><r></r>",
        ],
        *["<r>&nothing;</r>", "<r><a b='1' b='2'/></r>", "<r><a></r>", "<r></r><!-- c"],
    ]
    xml_df = spark.createDataFrame(pa.table({"xml": texts}))
    parsed_df = documents.with_xml_document(xml_df, "root", col("xml"), "_a string")
    actual = {row["xml"]: row["root"] is not None for row in collect_rows(parsed_df)}
    assert actual == {
        xml: try_parse(ElementTree.fromstring, xml) is not None for xml in texts
    }


@pytest.mark.parametrize("kind", OVERSIZED_JSON)
def test_loads_valid_oversized_json(spark, kind):
    value = OVERSIZED_JSON[kind]()
    entry = '{"identityPubkey": "%s", "ipAddress": "10.0.0.1", "gossipPort": 8, "version": %s}'
    body = f"[{entry % ('a', value)}, {entry % ('b', 'null')}]"
    validated_df = feed_files(spark, "gossip", [body, body + "]"])
    assert collect_sorted_tuples(validated_df, "verdict") == [
        ("accepted",),
        ("invalid_json",),
    ]
    loaded = collect_sorted_tuples(
        extract_gossip_entries(validated_df), "identity_key", "gossip_port"
    )
    assert loaded == [("a", 8), ("b", 8)]

    text = (
        '{"10.0.0.1": {"ports": [{"portid": 22, "state": "open"}]}, "stats": %s}'
        % value
    )
    report = {"ip_address": "10.0.0.1", "success": True, "json_data": text}
    ports_df = parse_port_reports(create_df(spark, schemas.PORT_REPORTS, [report]))
    assert collect_sorted_tuples(ports_df, "open_ports.port") == [([22],)]


def test_fallback_parser_rejects_invalid_json(spark):
    bodies = [
        "",
        " ",
        "[1",
        "[1] x",
        "x [1]",
        "1,2",
        "[1]]",
        "1]",
        "[1][1]",
        "[}",
        "{[]:1}",
        "-[]",
    ]
    bodies += [
        "[NaN]",
        "[NaN, []]",
        "Infinity",
        "{'a': 1}",
        "[1,]",
        "[01]",
        '["a\tb"]',
        '["a]',
    ]
    assert (
        collect_sorted_tuples(feed_files(spark, "gossip", bodies), "verdict")
        == [("invalid_json",)] * 20
    )


def test_stakes_in_any_notation_parse_exactly_or_become_null(spark):
    stakes = [
        "13801145012743548.5",
        "1.3801145012743549e16",
        "13801145012743549.0",
        "1E18",
        "1e-1",
    ]
    body = '{"validators": [{"identityPubkey": "a", "activatedStake": %s}]}'
    state_df = snapshots.state_snapshots(
        feed_files(spark, "validators", [body % s for s in stakes])
    )
    expected = [None, 13801145012743549, 13801145012743549, 10**18, None]
    assert collect_sorted_tuples(state_df, "file_id", "activated_stake") == list(
        enumerate(expected)
    )


def test_python_fallback_matches_spark_parsers(spark, odd_dir, monkeypatch):
    values = [1.50, True, {"b": [1], "a": None}, "é\ud800", -0.0, 10**30, None]
    entries = [
        {"identityPubkey": f"k{n}", "info": {"name": v}} for n, v in enumerate(values)
    ]
    extra_file = {
        "file_id": -1,
        "feed": "metadata",
        "fetched_at": at(1),
        "body": json.dumps(entries),
    }

    def collect_results() -> list[list[dict]]:
        files_df = read_table(spark, odd_dir, schemas.FEED_FILES)
        validated_df = validate_feed_files(
            files_df.union(create_df(spark, schemas.FEED_FILES, [extra_file]))
        )
        plans = [
            snapshots.peer_snapshots,
            snapshots.state_snapshots,
            snapshots.info_snapshots,
        ]
        plans += [feed_quality.skipped_entries, feed_quality.stated_versions_check]
        return [
            *[collect_rows(plan(validated_df)) for plan in plans],
            collect_rows(
                parse_port_reports(read_table(spark, odd_dir, schemas.PORT_REPORTS))
            ),
            collect_rows(
                parse_vulnerability_reports(
                    read_table(spark, odd_dir, schemas.VULN_REPORTS)
                )
            ),
        ]

    spark_results = collect_results()
    monkeypatch.setattr(documents, "_NUMBER_WITH_EXPONENT", "")
    monkeypatch.setattr(documents, "_ONE_ROOT_ELEMENT", "(?!)")
    for fallback_rows, expected in zip(collect_results(), spark_results):
        assert_same_rows(fallback_rows, expected)
