"""Validate the gossip, validator and metadata JSON feed files and extract their entries.

Each file is parsed once into a variant and then cast to its feed's declared schema. A value that
does not match the schema becomes null without invalidating the file. Fields remain variants where
it matters whether a key is missing or null, or whether a value is a string or a number.

These functions work row by row and do not deduplicate repeated files. Downstream plans deduplicate
after projecting to narrow rows, which avoids shuffling whole documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    is_variant_null,
    length,
    lit,
    map_values,
    octet_length,
    size,
    transform,
    when,
)

from wardlight.functions.arrays import or_empty
from wardlight.functions.display import UNKNOWN
from wardlight.functions.documents import JsonDocuments, json_string
from wardlight.functions.numbers import real_number, parse_exact_integer
from wardlight.functions.text import has_content, is_present
from wardlight.operators.nested import explode_with_position, with_computed
from wardlight.schemas import (
    MAX_ADDRESS_LENGTH,
    MAX_IDENTITY_LENGTH,
    VALIDATORS_STATE,
    struct_ddl,
)

GOSSIP = "gossip"
VALIDATORS = "validators"
METADATA = "metadata"

ACCEPTED = "accepted"

# Files of at most this many bytes are rejected as too small to be a snapshot.
STUB_BYTES = 10

# Mappings from table column to source feed field.
GOSSIP_PORT_FIELDS = {
    "gossip_port": "gossipPort",
    "tpu_port": "tpuPort",
    "tpu_quic_port": "tpuQuicPort",
}
STATE_FIELDS = {
    "vote_account": "voteAccountPubkey",
    "commission": "commission",
    "version": "version",
    "is_delinquent": "delinquent",
    "skip_rate": "skipRate",
    "activated_stake": "activatedStake",
    "credits": "credits",
    "last_vote": "lastVote",
    "root_slot": "rootSlot",
    "epoch_credits": "epochCredits",
}
INFO_FIELDS = {
    "name": "name",
    "details": "details",
    "website": "website",
    "icon_url": "iconUrl",
    "keybase_username": "keybaseUsername",
}

# Mapping from ``gossip_peers`` column to its display header in a peer listing.
LISTING_HEADERS = {
    "identity_key": "Identity",
    "ip_address": "IP Address",
    "gossip_port": "Gossip Port",
    "tpu_port": "TPU Port",
    "tpu_quic_port": "TPU QUIC Port",
}

# Numeric fields are declared as strings because feeds also send quoted numbers and placeholders.
GOSSIP_ENTRY_SCHEMA = struct_ddl(
    dict.fromkeys(["identityPubkey", "ipAddress", "version"], "variant")
    | dict.fromkeys(GOSSIP_PORT_FIELDS.values(), "string")
)
VALIDATOR_ENTRY_SCHEMA = struct_ddl(
    dict.fromkeys(["identityPubkey", "identity_key"], "variant")
    | dict.fromkeys([*STATE_FIELDS.values(), *STATE_FIELDS], "string")
)
VERSION_TOTALS_SCHEMA = struct_ddl(
    {
        "currentValidators": "string",
        "delinquentValidators": "string",
        "currentActiveStake": "string",
        "delinquentActiveStake": "string",
    }
)
VALIDATORS_DOCUMENT_SCHEMA = struct_ddl(
    {
        "totalActiveStake": "string",
        "totalDelinquentStake": "string",
        "averageSkipRate": "string",
        "validators": f"array<{VALIDATOR_ENTRY_SCHEMA}>",
        "stakeByVersion": f"map<string, {VERSION_TOTALS_SCHEMA}>",
    }
)
METADATA_ENTRY_SCHEMA = struct_ddl(
    {
        "identityPubkey": "variant",
        "infoPubkey": "string",
        "info": "map<string, variant>",
    }
)
_FEED_PARSER = JsonDocuments(
    "document",
    {
        GOSSIP: f"array<{GOSSIP_ENTRY_SCHEMA}>",
        "lone_peer": GOSSIP_ENTRY_SCHEMA,
        VALIDATORS: VALIDATORS_DOCUMENT_SCHEMA,
        METADATA: f"array<{METADATA_ENTRY_SCHEMA}>",
    },
)
_LISTING_PARSER = JsonDocuments(
    "document",
    {"records": "array<map<string, variant>>", "lone_record": "map<string, variant>"},
)

# Lineage columns that order entries; among entries with the same key, the greatest takes precedence.
ENTRY_ORDER = ("fetched_at", "file_id", "entry_no")


def validate_feed_files(files_df: DataFrame) -> DataFrame:
    """Add the parsed ``document``, ``size_bytes`` and a validation ``verdict`` to each feed file."""
    body = col("body")
    verdict = (
        when(body.isNull(), "missing")
        .when(col("document").isNull(), "invalid_json")
        .when(octet_length(body) <= STUB_BYTES, "too_small")
        .otherwise(ACCEPTED)
    )
    return _FEED_PARSER.parse(files_df, body).withColumns(
        {"size_bytes": octet_length(body).cast("bigint"), "verdict": verdict}
    )


def validate_feed_entries(validated_df: DataFrame) -> DataFrame:
    """Return one row per entry in accepted files, with a rejection ``reason`` (null if valid)."""
    feed = col("feed")
    validators = _FEED_PARSER.read(VALIDATORS)["validators"]
    reasons = (
        when(feed == GOSSIP, transform(_gossip_array(), _gossip_rejection_reason))
        .when(feed == VALIDATORS, transform(validators, _validator_rejection_reason))
        .when(
            feed == METADATA, transform(_metadata_array(), _metadata_rejection_reason)
        )
    )
    accepted_df = _filter_accepted_files(validated_df, GOSSIP, VALIDATORS, METADATA)
    return explode_with_position(accepted_df, reasons, "entry_no", "reason").drop(
        "document"
    )


def extract_gossip_entries(validated_df: DataFrame) -> DataFrame:
    """Return one row per valid entry in the accepted gossip files."""
    entry = col("entry")
    entries_df = explode_with_position(
        _filter_accepted_files(validated_df, GOSSIP),
        _gossip_array(),
        "entry_no",
        "entry",
    )
    return entries_df.filter(_gossip_rejection_reason(entry).isNull()).select(
        *ENTRY_ORDER,
        entry["identityPubkey"].try_cast("string").alias("identity_key"),
        entry["ipAddress"].try_cast("string").alias("ip_address"),
        entry["version"].try_cast("string").alias("version"),
        *[
            parse_exact_integer(entry[field], "int").alias(column)
            for column, field in GOSSIP_PORT_FIELDS.items()
        ],
    )


def parse_listing_records(files_df: DataFrame) -> DataFrame:
    """Parse JSON listings, given as feed file rows, into one row per object with a map of fields."""
    parsed_df = _LISTING_PARSER.parse(files_df, col("body"))
    records = _ensure_array(
        _LISTING_PARSER.read("records"), _LISTING_PARSER.read("lone_record")
    )
    exploded_df = explode_with_position(parsed_df, records, "entry_no", "record")
    return exploded_df.select(*ENTRY_ORDER, "record").filter(col("record").isNotNull())


def extract_validator_documents(validated_df: DataFrame) -> DataFrame:
    """Return the accepted validator files that have a validators array, with a typed ``root``."""
    typed_df = with_computed(
        _filter_accepted_files(validated_df, VALIDATORS),
        root=_FEED_PARSER.read(VALIDATORS),
    )
    return typed_df.filter(col("root.validators").isNotNull()).drop("document")


def extract_validator_entries(validated_df: DataFrame) -> DataFrame:
    """Return one row per object in the accepted validator files, even without an ``identity_key``.

    Use ``get_state_value`` to read the other state columns from the raw ``entry``.
    """
    entry = col("entry")
    entries_df = explode_with_position(
        extract_validator_documents(validated_df),
        "root.validators",
        "entry_no",
        "entry",
    )
    identity = _validator_identity(entry).alias("identity_key")
    return entries_df.filter(entry.isNotNull()).select(*ENTRY_ORDER, identity, entry)


def get_state_text(entry: Column, column: str) -> Column:
    """Return a state column's raw text by its feed field name, falling back to the column name."""
    return coalesce(entry[STATE_FIELDS[column]], entry[column])


def get_state_value(entry: Column, column: str) -> Column:
    """Return a validator entry's state column cast to its stored type, or null if the cast fails."""
    text = get_state_text(entry, column)
    sql_type = VALIDATORS_STATE.columns[column]
    if column == "version":
        return when(text != UNKNOWN, text)
    if sql_type == "string":
        return text
    if sql_type == "boolean":
        return coalesce(text, lit("false")).try_cast("boolean")
    if sql_type == "double":
        return real_number(text)
    return parse_exact_integer(text, sql_type)


def extract_metadata_entries(validated_df: DataFrame) -> DataFrame:
    """Return one row per valid entry in the accepted metadata files.

    ``completeness`` counts the non-blank strings in the entry's ``info`` map, under any key.
    A missing key yields an empty string, while an explicit null stays null.
    """
    entry = col("entry")
    info = entry["info"]
    non_blank_values = F.filter(
        map_values(info), lambda value: has_content(json_string(value))
    )
    entries_df = explode_with_position(
        _filter_accepted_files(validated_df, METADATA),
        _metadata_array(),
        "entry_no",
        "entry",
    )
    return entries_df.filter(_metadata_rejection_reason(entry).isNull()).select(
        *ENTRY_ORDER,
        entry["identityPubkey"].try_cast("string").alias("identity_pubkey"),
        entry["infoPubkey"].alias("info_pubkey"),
        *[
            when(info[key].isNull(), "")
            .otherwise(info[key].try_cast("string"))
            .alias(column)
            for column, key in INFO_FIELDS.items()
        ],
        size(or_empty(non_blank_values)).alias("completeness"),
    )


def _filter_accepted_files(validated_df: DataFrame, *feeds: str) -> DataFrame:
    accepted_df = validated_df.filter(
        col("feed").isin(*feeds) & (col("verdict") == ACCEPTED)
    )
    return accepted_df.select("feed", "fetched_at", "file_id", "document")


def _gossip_array() -> Column:
    return _ensure_array(_FEED_PARSER.read(GOSSIP), _FEED_PARSER.read("lone_peer"))


def _metadata_array() -> Column:
    return _FEED_PARSER.read(METADATA)


def _ensure_array(entries: Column, single_entry: Column) -> Column:
    """Return a document's entries as an array, wrapping a single top-level entry if needed."""
    return coalesce(entries, array_compact(array(single_entry)))


def _validator_identity(entry: Column) -> Column:
    pubkey = entry["identityPubkey"]
    is_absent = pubkey.isNull() | is_variant_null(pubkey)
    return json_string(when(is_absent, entry["identity_key"]).otherwise(pubkey))


def _gossip_rejection_reason(entry: Column) -> Column:
    identity = json_string(entry["identityPubkey"])
    address = json_string(entry["ipAddress"])
    is_missing_key = (
        entry["ipAddress"].isNull()
        | entry["identityPubkey"].isNull()
        | entry["version"].isNull()
    )
    is_too_long = (length(identity) > MAX_IDENTITY_LENGTH) | (
        length(address) > MAX_ADDRESS_LENGTH
    )
    return (
        when(entry.isNull(), "not_object")
        .when(is_missing_key, "missing_key")
        .when(~is_present(identity), "no_identity")
        .when(~is_present(address), "no_address")
        .when(is_too_long, "too_long")
    )


def _validator_rejection_reason(entry: Column) -> Column:
    return _identity_rejection_reason(entry, _validator_identity(entry))


def _metadata_rejection_reason(entry: Column) -> Column:
    return _identity_rejection_reason(entry, json_string(entry["identityPubkey"]))


def _identity_rejection_reason(entry: Column, identity: Column) -> Column:
    return when(entry.isNull(), "not_object").when(~is_present(identity), "no_identity")
