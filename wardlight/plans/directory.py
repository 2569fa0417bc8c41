"""Front-end views: the paginated validator list and per-validator detail records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc_nulls_last,
    row_number,
    sort_array,
)

from wardlight.functions.display import display_name
from wardlight.functions.arrays import or_empty
from wardlight.operators.joins import lookup_join
from wardlight.operators.latest import latest_per_key, latest_snapshot
from wardlight.plans.metadata import current_info
from wardlight.plans.scores import latest_scores
from wardlight.plans.targets import MIN_STAKE, current_addresses
from wardlight.schemas import HOST
from wardlight.session import checkpoint

LIST_COLUMNS = (
    "identity_key",
    "ip_address",
    "display_name",
    "version",
    "activated_stake",
    "security_score",
)


def validator_list(
    peers_df: DataFrame, state_df: DataFrame, info_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Return one row per target with its name, version, stake and latest stored score."""
    staked_df = latest_per_key(state_df, ["identity_key"]).filter(
        col("activated_stake") >= MIN_STAKE
    )
    return (
        staked_df.join(current_addresses(peers_df), "identity_key")
        .join(_select_current_info(info_df, "name"), "identity_key", "left")
        .join(
            latest_scores(scores_df).select(*HOST, "security_score"), list(HOST), "left"
        )
        .withColumn("display_name", display_name(col("name")))
        .select(*LIST_COLUMNS)
    )


def page_of(
    validators_df: DataFrame, sort_by: str, descending: bool, page_size: int, page: int
) -> DataFrame:
    """Return the 1-based ``page`` of the validator list, with nulls last and ties broken by identity.

    Each partition contributes only its top rows, which avoids a global sort. The row-number
    window processes only the rows of the requested page.
    """
    if sort_by not in LIST_COLUMNS:
        raise ValueError(
            f"Cannot sort by {sort_by!r}; choose one of {', '.join(LIST_COLUMNS)}"
        )
    if page_size < 1 or page < 1:
        raise ValueError("The page and the page size count from 1")
    validators_df = checkpoint(validators_df)
    order_by = [
        (desc_nulls_last if descending else asc_nulls_last)(sort_by),
        "identity_key",
    ]
    offset = (page - 1) * page_size
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint") + offset
    return (
        validators_df.orderBy(*order_by)
        .offset(offset)
        .limit(page_size)
        .select(
            position.alias("list_position"),
            *LIST_COLUMNS,
            validators_df.select(count("*")).scalar().alias("total_rows"),
        )
    )


def validator_details(
    peers_df: DataFrame,
    state_df: DataFrame,
    info_df: DataFrame,
    ports_df: DataFrame,
    findings_df: DataFrame,
) -> DataFrame:
    """Return each validator's current state, address, metadata, open ports and vulnerabilities."""
    details_df = (
        latest_per_key(state_df, ["identity_key"])
        .fillna({"is_delinquent": False})
        .join(current_addresses(peers_df), "identity_key", "left")
        .join(_select_current_info(info_df, "name", "website"), "identity_key", "left")
        .join(_collect_distinct_values(ports_df, "port"), list(HOST), "left")
        .join(
            _collect_distinct_values(findings_df, "vulnerability_id"),
            list(HOST),
            "left",
        )
    )
    return details_df.select(
        "identity_key",
        "vote_account",
        "version",
        "commission",
        "activated_stake",
        "is_delinquent",
        "ip_address",
        "name",
        "website",
        or_empty(col("port")).alias("open_ports"),
        or_empty(col("vulnerability_id")).alias("vulnerability_ids"),
    )


def with_names(hosts_df: DataFrame, info_df: DataFrame) -> DataFrame:
    """Add each host's currently published ``name``, or null if it has none."""
    return lookup_join(
        hosts_df, _select_current_info(info_df, "name"), ["identity_key"], "left"
    )


def _select_current_info(info_df: DataFrame, *fields: str) -> DataFrame:
    return current_info(info_df).select(
        col("identity_pubkey").alias("identity_key"), *fields
    )


def _collect_distinct_values(scans_df: DataFrame, column: str) -> DataFrame:
    """Collect the distinct ``column`` values from each host's latest scan into a sorted array.

    The array size is bounded by the port range or the number of advisories.
    """
    latest_df = latest_snapshot(scans_df.select(*HOST, "ts", column), HOST)
    return latest_df.groupBy(*HOST).agg(sort_array(collect_set(column)).alias(column))
