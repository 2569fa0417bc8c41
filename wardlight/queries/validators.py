"""Validator queries: scan targets, directory listings, history and stake distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import directory, stake, targets, validator_history
from wardlight.schemas import (
    FINDINGS,
    GOSSIP_PEERS,
    OPEN_PORTS,
    SECURITY_SCORES,
    VALIDATOR_INFO,
    VALIDATORS_STATE,
)
from wardlight.sources.tables import read_table, read_tables


def scan_targets(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the hosts to scan and score: validators with enough stake, at their latest address."""
    peers, state = read_tables(spark, data_dir, GOSSIP_PEERS, VALIDATORS_STATE)
    return targets.select_targets(peers, state, limit)


def validator_list_page(
    spark: SparkSession,
    data_dir: str,
    sort_by: str = "activated_stake",
    descending: bool = True,
    page_size: int = 10,
    page: int = 2,
) -> DataFrame:
    """Return one page of the sorted target list, with names and scores."""
    tables = (GOSSIP_PEERS, VALIDATORS_STATE, VALIDATOR_INFO, SECURITY_SCORES)
    listing = directory.validator_list(*read_tables(spark, data_dir, *tables))
    return directory.page_of(listing, sort_by, descending, page_size, page)


def validator_details(
    spark: SparkSession, data_dir: str, identity: str | None = None
) -> DataFrame:
    """Return a detail record for each validator, optionally filtered by ``identity``."""
    tables = (GOSSIP_PEERS, VALIDATORS_STATE, VALIDATOR_INFO, OPEN_PORTS, FINDINGS)
    details = directory.validator_details(*read_tables(spark, data_dir, *tables))
    return (
        details
        if identity is None
        else details.filter(details.identity_key == identity)
    )


def validator_performance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validators by uptime, skip rate, credits, commission increases and stake growth."""
    return validator_history.performance_scorecard(
        read_table(spark, data_dir, VALIDATORS_STATE)
    )


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validator's delinquency periods with their duration and affected stake."""
    return validator_history.delinquency_episodes(
        read_table(spark, data_dir, VALIDATORS_STATE)
    )


def vote_account_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership history of vote accounts that have belonged to multiple identities."""
    return validator_history.vote_account_holders(
        read_table(spark, data_dir, VALIDATORS_STATE)
    )


def stake_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current validators and stake by software version and delinquency status."""
    return stake.by_version(read_table(spark, data_dir, VALIDATORS_STATE))


def network_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily network metrics for stake, delinquency and skip rate."""
    return stake.daily_health(read_table(spark, data_dir, VALIDATORS_STATE))


def stake_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total stake of the targets currently affected by each vulnerability."""
    return stake.at_risk(
        scan_targets(spark, data_dir), read_table(spark, data_dir, FINDINGS)
    )


def subnet_stake_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan targets' stake concentration by subnet."""
    return stake.stake_by_subnet(scan_targets(spark, data_dir))
