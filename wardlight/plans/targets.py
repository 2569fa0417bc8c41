"""Select target hosts for scanning and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from wardlight.operators.latest import take_ordered, latest_per_key

# Minimum stake for a target: 10,000 tokens of 10**9 base units each.
MIN_STAKE = 10_000 * 10**9


def current_addresses(peers: DataFrame) -> DataFrame:
    """Return the IP address from each identity's latest gossip record.

    Nodes rarely change address, so a hash aggregate by identity and address removes nearly all
    rows before any sort or shuffle.
    """
    addresses = peers.groupBy("identity_key", "ip_address").agg(F.max("ts").alias("ts"))
    return latest_per_key(addresses, ["identity_key"]).drop("ts")


def select_targets(
    peers: DataFrame,
    state: DataFrame,
    limit: int | None = None,
    min_stake: int = MIN_STAKE,
) -> DataFrame:
    """Return validators whose latest stake is at least ``min_stake``, with their latest address.

    Validators whose latest stake is null are excluded, with no fallback to older records.
    ``limit`` keeps the first targets in key order, for trial runs.
    """
    eligible_validators = (
        state.groupBy("identity_key")
        .agg(max_by("activated_stake", "ts").alias("activated_stake"))
        .filter(col("activated_stake") >= min_stake)
    )
    targets = current_addresses(peers).join(eligible_validators, "identity_key")
    return take_ordered(targets, ["identity_key"], limit)
