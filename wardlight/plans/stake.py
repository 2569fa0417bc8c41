"""Stake distribution by software version, day, subnet and vulnerability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    when,
)

from wardlight.functions.display import or_unknown
from wardlight.functions.numbers import nan_to_null, safe_divide, sum_stake
from wardlight.functions.script_rules import worst_severity
from wardlight.functions.text import subnet_of
from wardlight.functions.times import utc_day
from wardlight.operators.joins import lookup_join
from wardlight.operators.latest import latest_per_key, latest_snapshot
from wardlight.operators.ordered import annotate, row_number, running_sum
from wardlight.schemas import HOST
from wardlight.session import checkpoint


def by_version(state: DataFrame) -> DataFrame:
    """Aggregate current validator counts and stake by version, split by delinquency status."""
    latest_state = latest_per_key(state, ["identity_key"]).fillna(
        {"is_delinquent": False}
    )
    is_delinquent = col("is_delinquent")
    version_totals = checkpoint(
        latest_state.groupBy(or_unknown("version").alias("version")).agg(
            count_if(~is_delinquent).alias("current_validators"),
            count_if(is_delinquent).alias("delinquent_validators"),
            _sum_stake_where(~is_delinquent).alias("current_stake"),
            _sum_stake_where(is_delinquent).alias("delinquent_stake"),
        )
    )
    stake = col("current_stake") + col("delinquent_stake")
    return version_totals.withColumn(
        "stake_share", safe_divide(stake, version_totals.select(F.sum(stake)).scalar())
    )


def daily_health(state: DataFrame) -> DataFrame:
    """Aggregate stake, delinquency and skip rate from each validator's last snapshot per day."""
    daily_snapshots = state.groupBy("identity_key", utc_day("ts").alias("day")).agg(
        max_by("is_delinquent", "ts").alias("is_delinquent"),
        max_by("activated_stake", "ts").alias("activated_stake"),
        max_by(nan_to_null("skip_rate"), "ts").alias("skip_rate"),
    )
    skip_rate = col("skip_rate")
    stake = col("activated_stake")
    stake_with_skip_rate = _sum_stake_where(skip_rate.isNotNull())
    return daily_snapshots.groupBy("day").agg(
        count("*").alias("validators"),
        count_if("is_delinquent").alias("delinquent_validators"),
        sum_stake(stake).alias("total_stake"),
        _sum_stake_where(col("is_delinquent")).alias("delinquent_stake"),
        avg(skip_rate).alias("average_skip_rate"),
        safe_divide(F.sum(skip_rate * stake), stake_with_skip_rate).alias(
            "weighted_skip_rate"
        ),
    )


def stake_by_subnet(targets: DataFrame) -> DataFrame:
    """Rank subnets by total target stake and compute the cumulative stake share."""
    subnets = checkpoint(
        targets.groupBy(subnet_of(col("ip_address")).alias("subnet")).agg(
            count("*").alias("validators"),
            count_distinct("ip_address").alias("addresses"),
            sum_stake(col("activated_stake")).alias("stake"),
        )
    )
    ranked = annotate(
        subnets.withColumn("descending", -col("stake")),
        [],
        ["descending", "subnet"],
        stake_rank=row_number(),
        stake_so_far=running_sum(col("stake")),
    )
    share = safe_divide(col("stake_so_far"), subnets.select(F.sum("stake")).scalar())
    return ranked.select(
        *subnets.columns, "stake_rank", share.alias("cumulative_share")
    )


def at_risk(targets: DataFrame, findings: DataFrame) -> DataFrame:
    """Count the targets currently affected by each vulnerability and sum their stake."""
    targets = checkpoint(targets)
    host_vulnerabilities = (
        latest_snapshot(findings, HOST)
        .groupBy(*HOST, "vulnerability_id")
        .agg(worst_severity(col("severity")).alias("severity"))
    )
    total_stake = sum_stake(col("activated_stake"))
    vulnerability_totals = (
        lookup_join(host_vulnerabilities, targets, HOST)
        .groupBy("vulnerability_id")
        .agg(
            count("*").alias("validators"),
            count_distinct("ip_address").alias("addresses"),
            total_stake.alias("stake"),
            worst_severity(col("severity")).alias("worst_severity"),
        )
    )
    share = safe_divide(col("stake"), targets.select(total_stake).scalar()).alias(
        "stake_share"
    )
    return vulnerability_totals.select(
        "vulnerability_id", "validators", "addresses", "stake", share, "worst_severity"
    )


def _sum_stake_where(condition: Column) -> Column:
    return sum_stake(when(condition, col("activated_stake")))
