"""Ingestion and validation of the gossip, validator and metadata feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import feed_quality, snapshots
from wardlight.schemas import FEED_FILES
from wardlight.services import feeds
from wardlight.services.history import starting_from
from wardlight.sinks.tables import Warehouse
from wardlight.sources.feeds import GOSSIP, METADATA, VALIDATORS, validate_feed_files
from wardlight.sources.files import read_feed
from wardlight.sources.tables import read_documents, read_table


def gossip_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Upsert the gossip files, or the JSON files at ``path``, and return the peer history."""
    return _ingest(GOSSIP, data_dir, Warehouse.open(spark, warehouse_dir), path)


def validators_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Upsert the validator files, or the JSON files at ``path``, and return the state history."""
    return _ingest(VALIDATORS, data_dir, Warehouse.open(spark, warehouse_dir), path)


def metadata_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    path: str | None = None,
) -> DataFrame:
    """Upsert the metadata files, or the JSON files at ``path``, and return the metadata history."""
    return _ingest(METADATA, data_dir, Warehouse.open(spark, warehouse_dir), path)


def gossip_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's latest announced address and software version from the gossip files."""
    return snapshots.peer_announcements(_read_screened_files(spark, data_dir))


def validator_snapshots_zero_as_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validator feed snapshots in the legacy format, with zero and false mapped to null."""
    state = snapshots.state_snapshots(
        _read_screened_files(spark, data_dir), zero_as_null=True
    )
    return state.drop("fetched_at")


def feed_acceptance_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate and archive fetched files as accepted or rejected, and return each file's result."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    feeds.validate_and_archive_files(read_table(spark, data_dir, FEED_FILES), warehouse)
    accepted, rejected = (
        warehouse.read(spec).select("file_id", "feed", "size_bytes", "verdict")
        for spec in (feeds.ACCEPTED_FILES, feeds.REJECTED_FILES)
    )
    # An empty-string partition value is read back as null.
    return accepted.fillna({"feed": ""}).unionByName(rejected)


def last_good_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collector's latest accepted file, its fallback if later fetches are rejected."""
    return feed_quality.last_accepted_files(_read_screened_files(spark, data_dir))


def feed_entry_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine feed entries skipped by ingestion and return them with rejection reasons."""
    warehouse = Warehouse.open(spark, warehouse_dir)
    feeds.quarantine_entries(read_documents(spark, data_dir, FEED_FILES), warehouse)
    return warehouse.read(feeds.QUARANTINED_ENTRIES).drop("fetched_at")


def validator_feed_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and zero numeric values in the validator feed by day."""
    return feed_quality.numeric_field_audit(_read_screened_files(spark, data_dir))


def validator_feed_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each validator file's reported totals with totals computed from its entries."""
    return feed_quality.stated_totals_check(_read_screened_files(spark, data_dir))


def validator_feed_version_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between each validator file's version breakdown and its entries."""
    return feed_quality.stated_versions_check(_read_screened_files(spark, data_dir))


def metadata_duplicate_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entry is retained when a metadata file has duplicates for a validator."""
    return feed_quality.duplicate_metadata_choices(
        _read_screened_files(spark, data_dir)
    )


def _read_screened_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_feed_files(read_documents(spark, data_dir, FEED_FILES))


def _ingest(
    feed_name: str, data_dir: str, warehouse: Warehouse, path: str | None
) -> DataFrame:
    table = feeds.FEEDS[feed_name].table
    with starting_from(data_dir, warehouse, table) as seeded_warehouse:
        feeds.ingest_feed(
            feed_name,
            read_feed(warehouse.spark, data_dir, feed_name, path),
            seeded_warehouse,
        )
    return warehouse.read(table).drop(*snapshots.FILE_ORDER)
