"""Gossip, validators and metadata services: upsert snapshot rows from fetched feed files."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlight.operators.joins import prefilter_by_keys
from wardlight.operators.latest import first_per_key
from wardlight.plans import feed_quality, metadata, snapshots
from wardlight.plans.snapshots import FILE_ORDER
from wardlight.schemas import (
    FEED_FILES,
    TRACED_INFO,
    TRACED_PEERS,
    TRACED_STATE,
    TableSpec,
)
from wardlight.session import cached, checkpoint, run_concurrently
from wardlight.sinks.tables import Warehouse
from wardlight.sources.feeds import (
    ACCEPTED,
    GOSSIP,
    METADATA,
    VALIDATORS,
    parse_listing_records,
    validate_feed_files,
)
from wardlight.sources.files import read_feed_files

log = logging.getLogger(__name__)

ACCEPTED_FILES = TableSpec(
    "accepted_feed_files",
    {**FEED_FILES.columns, "size_bytes": "bigint", "verdict": "string"},
    key=("file_id",),
    day_of="fetched_at",
    folders=("feed",),
)
REJECTED_FILES = TableSpec(
    "rejected_feed_files",
    {
        name: sql_type
        for name, sql_type in ACCEPTED_FILES.columns.items()
        if name != "body"
    },
    key=("file_id",),
    day_of="fetched_at",
)
QUARANTINED_ENTRIES = TableSpec(
    "quarantined_feed_entries",
    {
        "file_id": "bigint",
        "entry_no": "int",
        "feed": "string",
        "reason": "string",
        "fetched_at": "timestamp",
    },
    key=("file_id", "entry_no"),
    day_of="fetched_at",
)


@dataclass(frozen=True)
class Feed:
    """A feed's target table and the transformation from validated files to snapshot rows."""

    table: TableSpec
    snapshots: Callable[..., DataFrame]

    def upsert(self, screened: DataFrame, warehouse: Warehouse, **options: bool) -> int:
        """Upsert rows from validated files, preserving rows from more recently fetched files."""
        rows = self.snapshots(screened, **options)
        return warehouse.table(self.table).replace_if_newer(
            rows, self.table.key, FILE_ORDER
        )


FEEDS = {
    GOSSIP: Feed(TRACED_PEERS, snapshots.peer_snapshots),
    VALIDATORS: Feed(TRACED_STATE, snapshots.state_snapshots),
    METADATA: Feed(TRACED_INFO, snapshots.info_snapshots),
}


def ingest_feed(
    name: str, files: DataFrame, warehouse: Warehouse, **options: bool
) -> dict:
    """Upsert a feed's accepted files into its table and record the rejected files.

    ``options`` are passed to the feed's snapshot transformation. Returns the run metrics, which
    for the metadata feed include coverage statistics for the entire table.
    """
    feed = FEEDS[name]
    with cached(
        validate_feed_files(files.filter(col("feed") == name)).drop("body")
    ) as validated:
        written_count, rejected_count = run_concurrently(
            warehouse.spark,
            [
                lambda: feed.upsert(validated, warehouse, **options),
                lambda: record_rejected(validated, warehouse),
            ],
        )
    metrics = {"rows_written": written_count, "files_newly_rejected": rejected_count}
    if name == METADATA:
        metrics |= (
            metadata.summarize_coverage(warehouse.read(feed.table)).first().asDict()
        )
    log.info("%s feed: %s", name, metrics)
    return metrics


def import_peer_listing(path: str, warehouse: Warehouse) -> int:
    """Upsert the JSON listings at ``path``, using file modification times as snapshot times."""
    files = read_feed_files(warehouse.spark, path, "peer_listing")
    record_rejected(validate_feed_files(files), warehouse)
    return import_peer_records(parse_listing_records(files), warehouse)


def import_peer_records(records: DataFrame, warehouse: Warehouse) -> int:
    """Upsert listing records with display or column names and return the number of rows written."""
    peers = snapshots.peers_from_records(records)
    return warehouse.table(TRACED_PEERS).replace_if_newer(
        peers, TRACED_PEERS.key, FILE_ORDER
    )


def save_peer_listing(
    listing: DataFrame, snapshot_time: datetime, warehouse: Warehouse
) -> int:
    """Upsert a tabular peer listing as one snapshot and return the number of rows written."""
    return import_peer_records(
        snapshots.listing_to_records(listing, snapshot_time), warehouse
    )


def record_rejected(screened: DataFrame, warehouse: Warehouse) -> int:
    """Record rejected files with their validation results and return the number of new rows."""
    rejected = feed_quality.file_verdicts(screened.filter(col("verdict") != ACCEPTED))
    return warehouse.table(REJECTED_FILES).append_missing(rejected)


def validate_and_archive_files(files: DataFrame, warehouse: Warehouse) -> dict:
    """Archive accepted files unchanged, partitioned by feed, and record rejected files separately.

    Validation results are computed first, as narrow rows. Only then are the file bodies re-read
    and shuffled once for deduplication.
    """
    verdicts = checkpoint(feed_quality.file_verdicts(validate_feed_files(files)))
    archive = warehouse.table(ACCEPTED_FILES)
    accepted = verdicts.filter(col("verdict") == ACCEPTED)
    new_files = checkpoint(
        accepted.join(archive.read_beside(accepted), "file_id", "left_anti")
    )
    bodies = prefilter_by_keys(files.select("file_id", "body"), new_files, ["file_id"])
    deduplicated = first_per_key(bodies, ["file_id"], "file_id").join(
        new_files, "file_id"
    )
    _, rejected_count = run_concurrently(
        warehouse.spark,
        [
            lambda: archive.append(deduplicated, gather=False),
            lambda: record_rejected(verdicts, warehouse),
        ],
    )
    return {
        "files_newly_accepted": new_files.count(),
        "files_newly_rejected": rejected_count,
    }


def quarantine_entries(files: DataFrame, warehouse: Warehouse) -> int:
    """Quarantine the entries that ingestion skips and return the number of new rows."""
    skipped = feed_quality.skipped_entries(validate_feed_files(files))
    return warehouse.table(QUARANTINED_ENTRIES).append_missing(skipped)
