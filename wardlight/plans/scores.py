"""Compute per-run, relative and historical security scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lag,
    lit,
    max_by,
    size,
    struct,
    try_divide,
)

from wardlight.functions import scoring
from wardlight.functions.times import timestamp_literal, utc_day
from wardlight.operators.latest import first_per_key, take_ordered
from wardlight.schemas import HOST, SECURITY_SCORES
from wardlight.session import checkpoint

SCORE_VALUES = tuple(
    name for name in SECURITY_SCORES.columns if name not in (*HOST, "ts")
)


def port_counts(ports: DataFrame) -> DataFrame:
    """Count distinct (port, protocol) pairs in each host's latest scan, taken at ``ports_ts``.

    Each scan is shuffled as one row holding a set, bounded by the number of possible ports.
    """
    endpoints = collect_set(struct("port", "protocol"))
    scans = ports.groupBy(*HOST, "ts").agg(size(endpoints).alias("count"))
    return scans.groupBy(*HOST).agg(
        F.max("ts").alias("ports_ts"),
        max_by("count", "ts").cast("int").alias("open_ports_count"),
    )


def finding_counts(findings: DataFrame) -> DataFrame:
    """Count the findings in each host's latest scan, including duplicates."""
    scans = findings.groupBy(*HOST, "ts").count()
    return scans.groupBy(*HOST).agg(
        max_by("count", "ts").cast("int").alias("vulnerabilities_count")
    )


def host_exposure(hosts: DataFrame, ports: DataFrame, findings: DataFrame) -> DataFrame:
    """Add the latest port and finding counts to ``hosts``, defaulting to 0.

    Both histories are pre-aggregated to one row per host, so the joins have no hot keys.
    """
    return (
        hosts.join(port_counts(ports), list(HOST), "left")
        .join(finding_counts(findings), list(HOST), "left")
        .fillna(0, ["open_ports_count", "vulnerabilities_count"])
    )


def score_from_counts(base_score: int = scoring.BASE_SCORE) -> Column:
    """Build the ``security_score`` column from the open port and vulnerability counts."""
    counts = col("open_ports_count"), col("vulnerabilities_count")
    return scoring.security_score(*counts, base_score).alias("security_score")


def score_hosts(
    hosts: DataFrame,
    ports: DataFrame,
    findings: DataFrame,
    run_time: datetime,
    base_score: int = scoring.BASE_SCORE,
) -> DataFrame:
    """Build one ``security_scores`` row per host, dated by its latest port scan or ``run_time``."""
    return host_exposure(hosts, ports, findings).select(
        *HOST,
        score_from_counts(base_score),
        "open_ports_count",
        "vulnerabilities_count",
        (col("open_ports_count") * scoring.PORT_PENALTY).alias("open_ports_penalty"),
        (col("vulnerabilities_count") * scoring.FINDING_PENALTY).alias(
            "vulnerabilities_penalty"
        ),
        lit(base_score).alias("base_score"),
        coalesce("ports_ts", timestamp_literal(run_time)).alias("ts"),
    )


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the host count and mean, min and max score, all 0 for empty input."""
    return scores.agg(
        count("*").alias("total_processed"),
        avg("security_score").alias("average_score"),
        F.min("security_score").alias("lowest_score"),
        F.max("security_score").alias("highest_score"),
    ).fillna(0)


def latest_scores(scores: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each host's latest stored score, breaking timestamp ties by lowest score."""
    latest = first_per_key(scores, HOST, desc("ts"), *SCORE_VALUES)
    return take_ordered(latest, HOST, limit)


def relative_scores(
    hosts: DataFrame, ports: DataFrame, findings: DataFrame
) -> DataFrame:
    """Normalize scores to a range from 0 (highest penalty among ``hosts``) to 100 (no penalty)."""
    penalty = scoring.penalty(col("open_ports_count"), col("vulnerabilities_count"))
    exposure = host_exposure(hosts, ports, findings)
    penalties = checkpoint(exposure.select(*HOST, penalty.alias("penalty")))
    max_penalty = penalties.select(F.max("penalty")).scalar()
    penalty_ratio = coalesce(try_divide("penalty", max_penalty), lit(0.0))
    return penalties.withColumn("relative_score", 100 * (1 - penalty_ratio))


def daily_score_history(ports: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each host's end-of-day score for every day on which it was scanned.

    Scans are aggregated to one row per host and day before the forward-fill window is applied.
    """
    port_scans = ports.groupBy(*HOST, col("ts").alias("ports_ts")).agg(
        count_distinct("port", "protocol").cast("int").alias("open_ports_count")
    )
    finding_scans = findings.groupBy(*HOST, col("ts").alias("vulnerabilities_ts")).agg(
        count("*").cast("int").alias("vulnerabilities_count")
    )
    latest_aggs = {
        "ports_ts": F.max("ports_ts"),
        "vulnerabilities_ts": F.max("vulnerabilities_ts"),
        "open_ports_count": max_by("open_ports_count", "ports_ts"),
        "vulnerabilities_count": max_by("vulnerabilities_count", "vulnerabilities_ts"),
    }
    running_window = Window.partitionBy(*HOST).orderBy("day")
    return (
        port_scans.unionByName(finding_scans, allowMissingColumns=True)
        .groupBy(
            *HOST, utc_day(coalesce("ports_ts", "vulnerabilities_ts")).alias("day")
        )
        .agg(*[expr.alias(name) for name, expr in latest_aggs.items()])
        .withColumns(
            {name: expr.over(running_window) for name, expr in latest_aggs.items()}
        )
        .fillna(0, ["open_ports_count", "vulnerabilities_count"])
        .select("*", score_from_counts())
    )


def score_drops(scores: DataFrame) -> DataFrame:
    """Return the days on which a host's end-of-day score fell from its previous scored day.

    Scores are deduplicated to one row per host and day before the lag window is applied.
    """
    daily_scores = first_per_key(
        scores.withColumn("day", utc_day("ts")),
        [*HOST, "day"],
        desc("ts"),
        "security_score",
        "open_ports_count",
        "vulnerabilities_count",
    )

    def get_previous(name: str) -> Column:
        return lag(name).over(Window.partitionBy(*HOST).orderBy("day"))

    def get_delta(name: str) -> Column:
        return col(name) - get_previous(name)

    return daily_scores.select(
        *HOST,
        "day",
        get_previous("day").alias("previous_day"),
        "security_score",
        get_previous("security_score").alias("previous_score"),
        get_delta("open_ports_count").alias("ports_change"),
        get_delta("vulnerabilities_count").alias("vulnerabilities_change"),
    ).filter(col("security_score") < col("previous_score"))
