"""Parse open ports from stored port scans and script results from stored vulnerability scans.

Each report is parsed once, at read time, into a single row with a nested array, and the raw text
is then dropped. Duplicate reports are retained here; downstream plans deduplicate them after
projecting to narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    struct,
    transform,
    when,
)

from wardlight.functions.arrays import flat_map, or_empty
from wardlight.functions.display import or_unknown
from wardlight.functions.documents import JsonDocuments, with_xml_document
from wardlight.functions.text import is_present
from wardlight.operators.nested import with_computed

OPEN = "open"
DEFAULT_PROTOCOL = "tcp"

# Service name for host-level scripts, which are not tied to a port.
HOST_SERVICE = "host"

# XML attributes have an underscore prefix. Every element is an array because any may repeat.
_SCRIPT_FIELD = "script: array<struct<_id: string, _output: string>>"
_PORT_FIELDS = (
    "_portid: string, _protocol: string, service: array<struct<_name: string>>"
)
PORT_SCAN_XML_SCHEMA = f"""
    host array<struct<
        ports: array<struct<port: array<struct<{_PORT_FIELDS}, state: array<struct<_state: string>>>>>>
    >>"""
VULNERABILITY_SCAN_XML_SCHEMA = f"""
    host array<struct<
        address: array<struct<_addr: string, _addrtype: string>>,
        ports: array<struct<port: array<struct<{_PORT_FIELDS}, {_SCRIPT_FIELD}>>>>,
        hostscript: array<struct<{_SCRIPT_FIELD}>>
    >>"""
PORT_SCAN_JSON_SCHEMA = """
    map<string, struct<ports: array<struct<
        portid: variant, protocol: string, state: string, service: struct<name: string>
    >>>>"""
_JSON_REPORT_PARSER = JsonDocuments("json", {"by_address": PORT_SCAN_JSON_SCHEMA})


def parse_port_reports(reports_df: DataFrame) -> DataFrame:
    """Replace each port report's raw text with ``source``, ``is_usable`` and ``open_ports``.

    A successful scan is parsed from its XML, or from its JSON if it has no XML. It is usable if
    that text is well-formed. ``open_ports`` is in document order and empty for unusable reports.
    """
    success = col("success")
    source = col("source")
    with_source_df = reports_df.withColumn(
        "source",
        when(success & is_present(col("xml_data")), "xml").when(success, "json"),
    )
    text_by_format = {
        fmt: when(source == fmt, col(f"{fmt}_data")) for fmt in ("xml", "json")
    }
    parsed_df = with_xml_document(
        with_source_df, "xml", text_by_format["xml"], PORT_SCAN_XML_SCHEMA
    )
    parsed_df = _JSON_REPORT_PARSER.parse(parsed_df, text_by_format["json"])
    open_ports = concat(
        _extract_open_xml_ports(col("xml")), _extract_open_json_ports(col("ip_address"))
    )
    return with_computed(
        parsed_df,
        is_usable=col("xml").isNotNull() | col("json").isNotNull(),
        open_ports=F.filter(open_ports, lambda entry: entry["port"].isNotNull()),
    ).drop("xml_data", "json_data", "xml", "json")


def parse_vulnerability_reports(
    reports_df: DataFrame, host_copies: bool = False
) -> DataFrame:
    """Replace each vulnerability report's raw text with ``is_usable`` and ``scripts``.

    ``scripts`` lists the results for the scanned address, host by host, with port-level scripts
    before host-level ones. ``host_copies`` duplicates every port script at host level, matching
    how older stored findings were produced so that scores remain comparable.
    """
    parsed_df = with_xml_document(
        reports_df, "xml", col("xml_data"), VULNERABILITY_SCAN_XML_SCHEMA
    )
    scanned_hosts = F.filter(
        "xml.host", lambda host: _first_ipv4(host) == col("ip_address")
    )
    return parsed_df.withColumns(
        {
            "is_usable": col("xml").isNotNull(),
            "scripts": flat_map(
                scanned_hosts, lambda host: _extract_host_scripts(host, host_copies)
            ),
        }
    ).drop("xml_data", "xml")


def _extract_host_ports(host: Column) -> Column:
    return flat_map(host["ports"], lambda ports: ports["port"])


def _service_name(port: Column) -> Column:
    return or_unknown(get(port["service"], 0)["_name"])


def _build_port_struct(
    port_number: Column, protocol: Column, service: Column
) -> Column:
    return struct(
        port_number.try_cast("int").alias("port"),
        coalesce(protocol, lit(DEFAULT_PROTOCOL)).alias("protocol"),
        service.alias("service"),
    )


def _extract_open_xml_ports(report: Column) -> Column:
    ports = flat_map(report["host"], _extract_host_ports)
    return transform(
        F.filter(ports, lambda port: get(port["state"], 0)["_state"] == OPEN),
        lambda port: _build_port_struct(
            port["_portid"], port["_protocol"], _service_name(port)
        ),
    )


def _extract_open_json_ports(address: Column) -> Column:
    def to_port_struct(port: Column) -> Column:
        port_number = when(port["portid"].isNull(), "0").otherwise(
            port["portid"].try_cast("string")
        )
        return _build_port_struct(
            port_number, port["protocol"], or_unknown(port["service"]["name"])
        )

    ports = or_empty(_JSON_REPORT_PARSER.read("by_address")[address]["ports"])
    return transform(
        F.filter(ports, lambda port: port["state"] == OPEN), to_port_struct
    )


def _first_ipv4(host: Column) -> Column:
    ipv4_addresses = F.filter(
        host["address"], lambda address: address["_addrtype"] == "ipv4"
    )
    return get(ipv4_addresses, 0)["_addr"]


def _extract_host_scripts(host: Column, host_copies: bool) -> Column:
    def extract_port_level(port: Column) -> Column:
        return _extract_scripts(
            port, "port", port["_portid"], port["_protocol"], _service_name(port)
        )

    def extract_host_level(parent: Column) -> Column:
        null_string = lit(None).cast("string")
        return _extract_scripts(
            parent, "host", null_string, null_string, lit(HOST_SERVICE)
        )

    ports = _extract_host_ports(host)
    copied_scripts = [flat_map(ports, extract_host_level)] if host_copies else []
    return concat(
        flat_map(ports, extract_port_level),
        *copied_scripts,
        flat_map(host["hostscript"], extract_host_level),
    )


def _extract_scripts(
    parent: Column, level: str, port: Column, protocol: Column, service: Column
) -> Column:
    return transform(
        parent["script"],
        lambda script: struct(
            lit(level).alias("level"),
            port.try_cast("int").alias("port"),
            protocol.alias("protocol"),
            service.alias("service"),
            coalesce(script["_id"], lit("")).alias("script_id"),
            coalesce(script["_output"], lit("")).alias("script_output"),
        ),
    )
