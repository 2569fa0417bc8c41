"""Tests for parsing unusually large scanner reports, using synthetic data."""

from __future__ import annotations

import pytest

from tests.support import VULN_SCRIPT_XML, create_df, collect_rows, scan_xml
from wardlight import schemas
from wardlight.sources.scan_reports import (
    parse_port_reports,
    parse_vulnerability_reports,
)


@pytest.mark.parametrize("ending", ["/>", ' extra="1"><table/></script>'])
def test_output_exceeding_parser_attribute_limit_is_not_truncated(spark, ending):
    banner = (
        '<script id="banner" output="' + "&#xa; &lt;🦉a/b " * 100_000 + '"' + ending
    )
    xml = scan_xml(22, scripts=banner + VULN_SCRIPT_XML)
    report = {"ip_address": "10.0.0.1", "success": True, "xml_data": xml}

    (scan,) = collect_rows(
        parse_vulnerability_reports(create_df(spark, schemas.VULN_REPORTS, [report]))
    )
    banner_output, vuln_output = (script["script_output"] for script in scan["scripts"])
    assert (len(banner_output), banner_output.count("\n <🦉a/b ")) == (800_000, 100_000)
    assert vuln_output == "critical exploit found"
    (scan,) = collect_rows(
        parse_port_reports(create_df(spark, schemas.PORT_REPORTS, [report]))
    )
    assert [entry["port"] for entry in scan["open_ports"]] == [22]


def test_report_with_all_ports_open_is_fully_parsed_in_order(spark):
    report = {
        "ip_address": "10.0.0.1",
        "success": True,
        "xml_data": scan_xml(*range(65536)),
    }
    (scan,) = collect_rows(
        parse_port_reports(create_df(spark, schemas.PORT_REPORTS, [report]))
    )
    assert [entry["port"] for entry in scan["open_ports"]] == list(range(65536))
