"""Reports on gossip network membership, node addresses and the links between nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    when,
    xxhash64,
)

from wardlight.functions.text import normalize_name, is_present
from wardlight.functions.times import utc_day
from wardlight.operators.graph import connected_components, nearest_sources
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordered import annotate, previous, running_sum
from wardlight.schemas import HOST
from wardlight.session import checkpoint

WEEK_DAYS = 7

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14

# Minimum share of all sightings for an address to be reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.005


def address_moves(peers: DataFrame) -> DataFrame:
    """Return each address change, with the number of other nodes seen earlier at the new address."""
    with_previous = annotate(
        peers.select(*HOST, "ts"),
        ["identity_key"],
        ["ts"],
        old_address=previous("ip_address"),
        last_seen_at=previous("ts"),
    )
    # Downstream steps only need first sightings and address changes, a small subset of the rows.
    changes = checkpoint(
        with_previous.filter(~col("ip_address").eqNullSafe(col("old_address")))
    )
    first_seen = changes.groupBy(*HOST).agg(F.min("ts").alias("first_ts"))
    is_return = col("ts") > col("first_ts")
    running_counts = annotate(
        checkpoint(lookup_join(changes, first_seen, HOST)),
        ["ip_address"],
        ["ts", "identity_key"],
        residents=running_sum((~is_return).cast("int")),
    )
    # Nodes with tied timestamps must not count each other as earlier.
    prior_counts = running_counts.groupBy("ip_address", "ts").agg(
        F.min(col("residents") - (~is_return).cast("int")).alias("earlier")
    )
    moves = lookup_join(
        running_counts.dropna(subset="old_address"), prior_counts, ["ip_address", "ts"]
    )
    return moves.select(
        "identity_key",
        col("ts").alias("moved_at"),
        "old_address",
        col("ip_address").alias("new_address"),
        "last_seen_at",
        is_return.alias("is_return"),
        (col("earlier") - is_return.cast("int")).alias("earlier_identities"),
    )


def daily_churn(peers: DataFrame) -> DataFrame:
    """Count each day's active, new and returning nodes, and those lost since the previous day.

    Sightings are deduplicated to one row per node and day before the window is applied.
    """
    day = col("day")
    node_window = Window.partitionBy("identity_key").orderBy("day")
    days_since_previous = datediff(day, lag(day).over(node_window))
    days_until_next = datediff(lead(day).over(node_window), day)
    daily_totals = (
        peers.select("identity_key", utc_day("ts").alias("day"))
        .distinct()
        .select(day, days_since_previous.alias("since"), days_until_next.alias("until"))
        .groupBy(day)
        .agg(
            count("*").alias("active_peers"),
            count_if(col("since").isNull()).alias("new_peers"),
            count_if(col("since") > 1).alias("returned_peers"),
            count_if(~col("until").eqNullSafe(1)).alias("leaving"),
        )
    )
    # Copy each day's totals to the next day, where its leaving nodes are counted as lost.
    is_same_day = col("offset") == 0
    return (
        daily_totals.withColumn("offset", explode(lit([0, 1])))
        .groupBy(date_add(day, "offset").alias("day"))
        .agg(
            *[
                F.sum(when(is_same_day, col(name))).alias(name)
                for name in ("active_peers", "new_peers", "returned_peers")
            ],
            F.sum(when(is_same_day, 0).otherwise(col("leaving"))).alias("lost_peers"),
        )
        .dropna(subset="active_peers")
    )


def estimated_daily_counts(peers: DataFrame) -> DataFrame:
    """Estimate distinct node and address counts for each day and its trailing week.

    The history is aggregated in one pass into daily HyperLogLog sketches, then merged by week.
    """
    metric_columns = {"identities": "identity_key", "addresses": "ip_address"}
    daily_sketches = peers.groupBy(utc_day("ts").alias("day")).agg(
        count("*").alias("sightings"),
        *[
            hll_sketch_agg(xxhash64(column), SKETCH_BITS).alias(name)
            for name, column in metric_columns.items()
        ],
    )
    is_same_day = col("offset") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    return (
        daily_sketches.withColumn("offset", explode(lit(list(range(WEEK_DAYS)))))
        .groupBy(date_add("day", "offset").alias("day"))
        .agg(
            F.sum(when(is_same_day, col("sightings"))).alias("sightings"),
            *[
                estimate_distinct(when(is_same_day, col(name))).alias(name)
                for name in metric_columns
            ],
            *[
                estimate_distinct(col(name)).alias(f"week_{name}")
                for name in metric_columns
            ],
        )
        .dropna(subset="sightings")
    )


def heavy_hitter_addresses(
    peers: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the addresses that account for at least ``min_share`` of all sightings.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass
    counts only those individually, so the long tail of addresses is never shuffled.
    """
    address = col("ip_address")
    (candidates,) = peers.freqItems(["ip_address"], min_share / 2).first()
    counts = checkpoint(
        peers.groupBy(when(address.isin(candidates), address).alias("ip_address")).agg(
            count("*").alias("sightings")
        )
    )
    total = counts.select(F.sum("sightings")).scalar()
    return counts.withColumn("total_sightings", total).filter(
        address.isNotNull() & (col("sightings") / col("total_sightings") >= min_share)
    )


def operator_clusters(peers: DataFrame, info: DataFrame) -> DataFrame:
    """Return the connected components of nodes linked by a shared address or Keybase username."""
    contact = normalize_name(col("keybase_username"))
    address_links = peers.select(
        col("identity_key").alias("node"),
        concat(lit("ip:"), "ip_address").alias("link"),
    )
    contact_links = info.select(
        col("identity_pubkey").alias("node"),
        when(is_present(contact), concat(lit("contact:"), contact)).alias("link"),
    )
    clusters = connected_components(address_links.unionByName(contact_links))
    return clusters.select(
        col("node").alias("identity_key"),
        col("component").alias("cluster_key"),
        col("size").alias("cluster_size"),
    )


def exposure_hops(peers: DataFrame, findings: DataFrame) -> DataFrame:
    """Count the shared-address hops to the nearest node with a current high-severity finding."""
    last_high_severity_ts = F.max(when(col("severity") == "high", col("ts")))
    exposed_nodes = (
        findings.groupBy(col("identity_key").alias("node"))
        .agg((last_high_severity_ts == F.max("ts")).alias("is_exposed"))
        .filter("is_exposed")
    )
    address_links = peers.select("identity_key", "ip_address").toDF("node", "link")
    return nearest_sources(address_links, exposed_nodes).select(
        col("node").alias("identity_key"), "hops", col("source").alias("nearest_source")
    )
