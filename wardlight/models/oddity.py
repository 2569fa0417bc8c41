"""Rank targets by anomaly score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    length,
    lit,
    log2,
    min_by,
    sequence,
    struct,
    when,
)

from wardlight.operators.joins import lookup_join
from wardlight.operators.latest import latest_snapshot
from wardlight.operators.ordered import annotate, previous, row_number
from wardlight.schemas import HOST
from wardlight.session import checkpoint


def rank_unusual_hosts(
    targets: DataFrame, peers: DataFrame, ports: DataFrame, findings: DataFrame
) -> DataFrame:
    """Return each target's anomaly score (``oddity``), rank (highest score first) and rarest trait.

    A trait shared by a fraction p of targets contributes -log2(p) bits. A host's score sums the bits
    for each port and vulnerability in its latest scans and for its number of IP address changes.
    A port that is open on every host therefore adds nothing, although it lowers the security score.
    """
    targets = checkpoint(targets.select(*HOST))
    endpoint = concat_ws("/", "port", "protocol")
    scan_traits = _select_traits(
        latest_snapshot(ports, HOST), "port", endpoint
    ).unionByName(
        _select_traits(
            latest_snapshot(findings, HOST), "finding", col("vulnerability_id")
        )
    )
    traits = checkpoint(
        lookup_join(scan_traits.distinct(), targets, HOST, "left_semi").unionByName(
            _move_traits(targets, peers)
        )
    )

    num_targets = targets.select(count("*")).scalar()
    rarity = (
        traits.groupBy("trait")
        .count()
        .withColumn("bits", log2(num_targets / col("count")))
    )

    def bits_for_kind(kind: str) -> Column:
        return when(col("kind") == kind, col("bits"))

    totals = (
        lookup_join(traits, rarity, ["trait"])
        .groupBy(*HOST)
        .agg(
            F.sum(bits_for_kind("port")).alias("port_bits"),
            F.sum(bits_for_kind("finding")).alias("finding_bits"),
            F.max(bits_for_kind("moves")).alias("move_bits"),
            min_by("trait", struct("count", "trait")).alias("rarest_trait"),
        )
    )
    # Round so that floating-point summation order cannot break ties between hosts with equal traits.
    score_cols = ["port_bits", "finding_bits", "move_bits"]
    scored = checkpoint(
        targets.join(totals, list(HOST), "left")
        .withColumns(
            {name: F.round(coalesce(name, lit(0.0)), 6) for name in score_cols}
        )
        .withColumn("oddity", F.round(sum(map(col, score_cols)), 6))
        .withColumn("descending", -col("oddity"))
    )
    ranked = annotate(
        scored, [], ["descending", "identity_key"], oddity_rank=row_number()
    )
    return ranked.select("oddity_rank", *HOST, "oddity", *score_cols, "rarest_trait")


def _select_traits(df: DataFrame, kind: str, value: Column) -> DataFrame:
    trait = concat_ws(" ", lit(kind), value)
    return df.select(*HOST, lit(kind).alias("kind"), trait.alias("trait"))


def _move_traits(targets: DataFrame, peers: DataFrame) -> DataFrame:
    """Build traits for at least 1, 2, 4, ... IP changes; a host's highest level is its rarest."""
    ip_history = peers.select("identity_key", "ts", "ip_address")
    lagged = annotate(
        ip_history, ["identity_key"], ["ts"], old_address=previous("ip_address")
    )
    ip_changed = col("ip_address") != col("old_address")
    change_counts = lagged.filter(ip_changed).groupBy("identity_key").count()
    exponents = sequence(lit(0), length(F.bin("count")) - 1)
    levels = targets.join(change_counts, "identity_key").withColumn(
        "level", explode(exponents)
    )
    return _select_traits(
        levels, "moves", format_string(">= %d", F.pow(2, "level").cast("bigint"))
    )
