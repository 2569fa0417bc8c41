"""Transform a folder of scanner output files into per-target scans.

Scanner output has no identity keys, so a file applies to every target at its IP address. Each file
is parsed once, before any shuffle, and only the narrow parsed result is joined to the targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    lit,
    md5,
    regexp_replace,
    when,
    xxhash64,
)

from wardlight.operators.joins import lookup_join
from wardlight.plans.vulnerability_scans import with_findings
from wardlight.schemas import HOST
from wardlight.session import checkpoint
from wardlight.sources.scan_reports import parse_port_reports

XML, JSON = "xml", "json"
LOADED = "loaded"


def port_file_outcomes(files: DataFrame, targets: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each file from ``read_report_files``, and its ``open_ports`` if loaded.

    A file is ``unsupported`` unless it is XML or JSON. JSON is only a fallback, and is
    ``superseded`` by an XML file with the same address and folder, even a ``malformed`` one. A
    valid file whose address matches no target is marked ``no_target``.
    """
    file_format = col("format")
    data_cols = {
        f"{name}_data": when(file_format == name, col("text")) for name in (XML, JSON)
    }
    reports = files.withColumns({**data_cols, "success": lit(True)}).drop("text")
    parsed = checkpoint(parse_port_reports(reports))

    join_keys = ["folder", "ip_address"]
    xml_flags = parsed.groupBy(*join_keys).agg(
        bool_or(file_format == XML).alias("has_xml")
    )
    target_counts = targets.groupBy("ip_address").agg(count("*").alias("targets"))
    outcome = (
        when(~file_format.isin(XML, JSON), "unsupported")
        .when((file_format == JSON) & col("has_xml"), "superseded")
        .when(~col("is_usable"), "malformed")
        .when(col("targets").isNull(), "no_target")
        .otherwise(LOADED)
    )
    open_ports = when(outcome == LOADED, col("open_ports")).otherwise(array())
    joined = lookup_join(
        lookup_join(parsed, xml_flags, join_keys), target_counts, ["ip_address"], "left"
    )
    return joined.withColumns(
        {
            "outcome": outcome,
            "open_ports": open_ports,
            "report_id": xxhash64("path", "scanned_at"),
        }
    ).drop("has_xml", "targets")


def port_scans_from_files(outcomes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one scan per loaded file and target; scans from one file share its ``report_id``."""
    return lookup_join(
        outcomes.filter(col("outcome") == LOADED), targets.select(*HOST), ["ip_address"]
    )


def vulnerability_scans_from_files(
    files: DataFrame, targets: DataFrame, scan_type: str
) -> DataFrame:
    """Return one parsed report per XML file and target, with one session per folder."""
    reports = files.filter(col("format") == XML).withColumnRenamed("text", "xml_data")
    scans = lookup_join(with_findings(reports), targets.select(*HOST), ["ip_address"])
    folder_uuid = regexp_replace(
        md5("folder"), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    return scans.withColumns(
        {
            "report_id": xxhash64("path", "identity_key", "scanned_at"),
            "session_id": folder_uuid,
            "scan_type": lit(scan_type),
        }
    )
