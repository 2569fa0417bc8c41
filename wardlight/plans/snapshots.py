"""Transform screened feed files into snapshots with one row per identity and minute.

Each row keeps the ``fetched_at`` and ``file_id`` of its source file, so that a writer can
determine whether a stored row is older.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    length,
    lit,
    struct,
    to_variant_object,
    when,
    xxhash64,
)

from wardlight.functions.documents import json_string
from wardlight.functions.numbers import parse_exact_integer
from wardlight.functions.text import is_present
from wardlight.functions.times import MINUTE, floor_time, timestamp_literal
from wardlight.operators.latest import first_per_key, latest_per_key
from wardlight.operators.nested import with_computed
from wardlight.schemas import (
    GOSSIP_PEERS,
    HOST,
    MAX_ADDRESS_LENGTH,
    MAX_IDENTITY_LENGTH,
    VALIDATOR_INFO,
    VALIDATORS_STATE,
)
from wardlight.sources import feeds

FILE_ORDER = ("fetched_at", "file_id")

# State columns in which legacy rows store zero and false as null.
ZERO_AS_NULL_COLUMNS = (
    "is_delinquent",
    "skip_rate",
    "activated_stake",
    "last_vote",
    "root_slot",
    "epoch_credits",
)


def peer_announcements(screened: DataFrame) -> DataFrame:
    """Return each node's latest announced address and version; ``gossip_peers`` omits versions."""
    latest = latest_per_key(
        feeds.extract_gossip_entries(screened), ["identity_key"], feeds.ENTRY_ORDER
    )
    return latest.select("identity_key", "ip_address", "version", *FILE_ORDER)


def peer_snapshots(screened: DataFrame) -> DataFrame:
    """Build ``gossip_peers`` rows from the latest file's last entry per identity and minute."""
    rows = latest_per_key(
        _with_minute_ts(feeds.extract_gossip_entries(screened)),
        GOSSIP_PEERS.key,
        feeds.ENTRY_ORDER,
    )
    return rows.select(*GOSSIP_PEERS.columns, *FILE_ORDER)


def peers_from_records(records: DataFrame) -> DataFrame:
    """Build ``gossip_peers`` rows from listing records, each a map of variants in ``record``.

    Each field is read by its display name if that key exists, even with a null value, and otherwise
    by its column name. Records with a missing, empty or oversized identity or address are dropped.
    """

    def get_field(column: str) -> Column:
        return coalesce(
            col("record")[feeds.LISTING_HEADERS[column]], col("record")[column]
        )

    ports = {
        name: get_field(name).try_cast("string") for name in feeds.GOSSIP_PORT_FIELDS
    }
    rows = with_computed(
        records,
        **{name: json_string(get_field(name)) for name in HOST},
        **{name: parse_exact_integer(text, "int") for name, text in ports.items()},
    )
    valid = rows.filter(length("identity_key").between(1, MAX_IDENTITY_LENGTH)).filter(
        length("ip_address").between(1, MAX_ADDRESS_LENGTH)
    )
    latest = latest_per_key(
        _with_minute_ts(valid.drop("record")), GOSSIP_PEERS.key, feeds.ENTRY_ORDER
    )
    return latest.select(*GOSSIP_PEERS.columns, *FILE_ORDER)


def listing_to_records(listing: DataFrame, fetched_at: datetime) -> DataFrame:
    """Convert a point-in-time listing, such as a CSV file, to records for ``peers_from_records``.

    The input is unordered, so a row hash breaks ties between rows with the same identity.
    """
    row = struct("*")
    return listing.select(
        timestamp_literal(fetched_at).alias("fetched_at"),
        lit(None).cast("bigint").alias("file_id"),
        xxhash64(row).alias("entry_no"),
        to_variant_object(row).cast("map<string, variant>").alias("record"),
    )


def state_snapshots(screened: DataFrame, zero_as_null: bool = False) -> DataFrame:
    """Build ``validators_state`` rows from the latest file's last entry per identity and minute.

    ``zero_as_null`` supports legacy consumers that expect null in place of zero and false.
    """
    state_cols = {
        name: feeds.get_state_value(col("entry"), name) for name in feeds.STATE_FIELDS
    }
    entries = feeds.extract_validator_entries(screened).filter(
        is_present(col("identity_key"))
    )
    parsed = _with_minute_ts(entries).withColumns(state_cols).drop("entry")
    rows = latest_per_key(parsed, VALIDATORS_STATE.key, feeds.ENTRY_ORDER)
    if zero_as_null:
        rows = rows.withColumns(
            {
                name: when(col(name).cast("boolean"), col(name))
                for name in ZERO_AS_NULL_COLUMNS
            }
        )
    return rows.select(*VALIDATORS_STATE.columns, *FILE_ORDER)


def info_snapshots(screened: DataFrame) -> DataFrame:
    """Build ``validator_info`` rows from the latest file's most complete entry per identity and minute."""
    rows = first_per_key(
        _with_minute_ts(feeds.extract_metadata_entries(screened)),
        VALIDATOR_INFO.key,
        *map(desc, FILE_ORDER),
        desc("completeness"),
        "entry_no",
    )
    return rows.select(*VALIDATOR_INFO.columns, *FILE_ORDER)


def _with_minute_ts(entries: DataFrame) -> DataFrame:
    return entries.withColumn("ts", floor_time("fetched_at", MINUTE))
