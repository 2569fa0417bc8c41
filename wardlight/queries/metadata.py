"""Queries on the metadata published by validators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import metadata
from wardlight.schemas import VALIDATOR_INFO
from wardlight.sources.tables import read_table

EXAMPLE_IDENTITY = "ExampLeNode111111111111111111111111111111111"
EXAMPLE_PATTERN = "st_k"


def validator_info_lookup(
    spark: SparkSession, data_dir: str, identity: str = EXAMPLE_IDENTITY
) -> DataFrame:
    """Return a validator's full metadata history, newest first."""
    return metadata.get_validator_history(
        read_table(spark, data_dir, VALIDATOR_INFO), identity
    )


def validator_name_search(
    spark: SparkSession,
    data_dir: str,
    pattern: str = EXAMPLE_PATTERN,
    limit: int = metadata.SEARCH_LIMIT,
) -> DataFrame:
    """Find validators whose current or former name contains ``pattern`` (case-insensitive)."""
    return metadata.search_names(
        read_table(spark, data_dir, VALIDATOR_INFO), pattern, limit
    )


def validators_with_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validator's latest record that includes a website."""
    return metadata.latest_with_website(read_table(spark, data_dir, VALIDATOR_INFO))


def latest_validator_info(
    spark: SparkSession, data_dir: str, limit: int = metadata.LISTING_LIMIT
) -> DataFrame:
    """Return current metadata for the first ``limit`` validators in key order."""
    return metadata.current_info(read_table(spark, data_dir, VALIDATOR_INFO), limit)


def validator_info_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and coverage statistics for the metadata history."""
    return metadata.summarize_coverage(read_table(spark, data_dir, VALIDATOR_INFO))


def validator_display_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display text for each validator."""
    return metadata.display_cards(read_table(spark, data_dir, VALIDATOR_INFO))


def metadata_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metadata field change with its old and new values."""
    return metadata.change_log(read_table(spark, data_dir, VALIDATOR_INFO))


def lookalike_validator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find validators with identical or similar current names, a sign of impersonation."""
    return metadata.lookalike_names(read_table(spark, data_dir, VALIDATOR_INFO))
