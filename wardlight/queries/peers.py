"""Gossip network queries: address changes, churn, size and links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import peers
from wardlight.schemas import FINDINGS, GOSSIP_PEERS, VALIDATOR_INFO
from wardlight.sources.tables import read_table, read_tables


def peer_address_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's address changes and whether the new address was used before."""
    return peers.address_moves(read_table(spark, data_dir, GOSSIP_PEERS))


def peer_churn_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily churn: nodes that join, rejoin and leave the network."""
    return peers.daily_churn(read_table(spark, data_dir, GOSSIP_PEERS))


def approx_peer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct node and address counts per day and over a trailing seven-day window."""
    return peers.estimated_daily_counts(read_table(spark, data_dir, GOSSIP_PEERS))


def approx_heavy_addresses(
    spark: SparkSession,
    data_dir: str,
    share_threshold: float = peers.HEAVY_HITTER_SHARE,
) -> DataFrame:
    """Find heavy-hitter addresses, which account for a large share of all gossip records."""
    return peers.heavy_hitter_addresses(
        read_table(spark, data_dir, GOSSIP_PEERS), share_threshold
    )


def operator_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nodes by shared addresses or contact names to identify likely failure domains."""
    return peers.operator_clusters(
        *read_tables(spark, data_dir, GOSSIP_PEERS, VALIDATOR_INFO)
    )


def exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's hop count, via reused addresses, to one with a high-severity finding."""
    return peers.exposure_hops(*read_tables(spark, data_dir, GOSSIP_PEERS, FINDINGS))
