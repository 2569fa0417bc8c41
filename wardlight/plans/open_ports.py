"""Reports on the stored history of open ports."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    size,
    sort_array,
    when,
)

from wardlight.functions.display import or_unknown
from wardlight.operators.joins import lookup_join
from wardlight.operators.latest import first_per_key, latest_snapshot
from wardlight.operators.ordered import with_descending_rank
from wardlight.operators.timelines import compare_snapshots
from wardlight.schemas import HOST
from wardlight.session import checkpoint

ENDPOINT = ["port", "protocol"]

# Minimum support for a frequent port set. Both thresholds must be met.
MIN_SUPPORT_PERCENT = 5
MIN_SUPPORT_HOSTS = 5


def current_ports(ports: DataFrame) -> DataFrame:
    """Return the distinct rows of each host's latest stored scan."""
    return latest_snapshot(ports, HOST).distinct()


def uniqueness_violations(ports: DataFrame) -> DataFrame:
    """Return duplicate (address, port, protocol, timestamp) keys."""
    unique_key = ["ip_address", *ENDPOINT, "ts"]
    return (
        ports.groupBy(*unique_key)
        .agg(
            count("*").alias("row_count"),
            count_distinct("identity_key").alias("identities"),
        )
        .filter(col("row_count") > 1)
    )


def port_changes(ports: DataFrame) -> DataFrame:
    """Return the first-seen, opened and closed events for each host and port."""
    change_type = (
        when(col("previous_ts").isNull(), "first_seen")
        .when(col("is_present"), "opened")
        .otherwise("closed")
    )
    return (
        compare_snapshots(ports, HOST, ENDPOINT)
        .filter(col("is_present") != col("was_present"))
        .select(*HOST, *ENDPOINT, "ts", "previous_ts", change_type.alias("change"))
    )


def exposure_ranking(targets: DataFrame, ports: DataFrame) -> DataFrame:
    """Rank currently open ports by the number of target validators exposing them."""
    targets = checkpoint(targets.select(*HOST))
    latest_scans = (
        ports.groupBy(*HOST).agg(F.max("ts").alias("ts")).join(targets, list(HOST))
    )
    exposed_ports = checkpoint(
        lookup_join(ports, latest_scans, [*HOST, "ts"], "left_semi").select(
            *HOST, *ENDPOINT, or_unknown("service").alias("usual_service")
        )
    )
    validator_count = count_distinct("identity_key").alias("validators")
    service_counts = exposed_ports.groupBy(*ENDPOINT, "usual_service").agg(
        validator_count
    )
    top_services = first_per_key(
        service_counts, ENDPOINT, desc("validators"), "usual_service"
    )
    endpoint_stats = checkpoint(
        exposed_ports.groupBy(*ENDPOINT)
        .agg(validator_count, count_distinct("ip_address").alias("addresses"))
        .join(top_services.drop("validators"), ENDPOINT)
    )
    target_share = col("validators") / targets.select(count("*")).scalar()
    return with_descending_rank(endpoint_stats, "validators", "exposure_rank").select(
        *ENDPOINT,
        "validators",
        "addresses",
        target_share.alias("target_share"),
        "usual_service",
        col("exposure_rank").cast("int"),
    )


def frequent_port_sets(
    ports: DataFrame,
    min_percent: int = MIN_SUPPORT_PERCENT,
    min_hosts: int = MIN_SUPPORT_HOSTS,
) -> DataFrame:
    """Mine frequent itemsets of any size from each host's currently open ports with FP-growth.

    An infrequent port cannot belong to a frequent itemset, so it is pruned before ports are
    collected per host. This keeps the baskets small even for hosts with every port open.
    """
    open_ports = checkpoint(
        latest_snapshot(ports, HOST).select(*HOST, "port").distinct()
    )
    host_count = open_ports.select(*HOST).distinct().count()
    min_count = max(min_hosts, -(-host_count * min_percent // 100))
    frequent_ports = (
        open_ports.groupBy("port").count().filter(col("count") >= min_count)
    )
    baskets = checkpoint(
        lookup_join(open_ports, frequent_ports, ["port"], "left_semi")
        .groupBy(*HOST)
        .agg(collect_list("port").alias("items"))
        .select("items")
    )
    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    return (
        FPGrowth(minSupport=min_support)
        .fit(baskets)
        .freqItemsets.select(
            array_join(sort_array("items").cast("array<string>"), ",").alias("ports"),
            size("items").alias("set_size"),
            col("freq").alias("hosts"),
            (col("freq") / host_count).alias("support"),
        )
    )
