"""Streaming ingestion of feed files and port reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlight.plans import port_scans
from wardlight.schemas import HOST, TRACED_PORTS
from wardlight.services.feeds import FEEDS, record_rejected
from wardlight.session import cached, run_concurrently
from wardlight.sinks.tables import Warehouse
from wardlight.sources.feeds import validate_feed_files
from wardlight.sources.scan_reports import parse_port_reports
from wardlight.sources.tables import ensure_min_partitions
from wardlight.streaming.runtime import start_merge_stream


def start_feed_ingest(
    files_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each feed into its table. A late file never overwrites more recently fetched data."""
    warehouse = warehouse.layered()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            validate_feed_files(ensure_min_partitions(batch_df)).drop("body")
        ) as validated_df:
            upserts = [
                partial(feed.upsert, validated_df, warehouse) for feed in FEEDS.values()
            ]
            run_concurrently(
                warehouse.spark,
                [*upserts, partial(record_rejected, validated_df, warehouse)],
            )

    output_specs = [feed.table for feed in FEEDS.values()]
    supported_files_df = files_df.filter(files_df.feed.isin(*FEEDS))
    return start_merge_stream(
        "feed_ingest", supported_files_df, merge_batch, warehouse, output_specs, every
    )


def start_port_ingest(
    reports_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain, for each host and day, the ports from the latest scan that found any open."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        scans_df = port_scans.filter_scans_with_open_ports(
            parse_port_reports(ensure_min_partitions(batch_df))
        )
        ports_df = port_scans.port_rows(port_scans.last_scan_per_day(scans_df))
        warehouse.layered().table(TRACED_PORTS).replace_if_newer(
            ports_df, HOST, ["ts", "report_id"]
        )

    return start_merge_stream(
        "port_ingest", reports_df, merge_batch, warehouse, [TRACED_PORTS], every
    )
