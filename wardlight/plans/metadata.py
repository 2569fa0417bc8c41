"""Lookups and reports on the metadata that validators publish about themselves."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_micros,
)

from wardlight.functions import display
from wardlight.functions.text import normalize_name, is_present
from wardlight.operators.latest import take_ordered, latest_per_key
from wardlight.operators.ordered import annotate, previous, row_number
from wardlight.operators.similarity import pairs_within_one_edit

IDENTITY = ["identity_pubkey"]
PUBLISHED_FIELDS = ("name", "details", "website", "icon_url", "keybase_username")

# Default row limits for validator searches and listings.
SEARCH_LIMIT = 50
LISTING_LIMIT = 20

# Shorter names produce false positives in fuzzy matching.
MIN_COMPARED_NAME_LENGTH = 5


def current_info(info: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the latest row per validator, optionally only the first ``limit`` in key order."""
    return take_ordered(latest_per_key(info, IDENTITY), IDENTITY, limit)


def get_validator_history(info: DataFrame, identity: str) -> DataFrame:
    """Return all rows for one validator, numbered newest first in ``recency``."""
    history = info.filter(col("identity_pubkey") == identity).withColumn(
        "age", -unix_micros("ts")
    )
    ranked = annotate(history, IDENTITY, ["age"], recency=row_number())
    return ranked.select(*info.columns, col("recency").cast("int")).orderBy("recency")


def search_names(
    info: DataFrame, pattern: str, limit: int | None = SEARCH_LIMIT
) -> DataFrame:
    """Return each validator's latest row whose name contains ``pattern``, including former names.

    Matching is case-insensitive and uses SQL LIKE syntax: ``_`` matches one character, ``%``
    matches zero or more, and a backslash escapes the next character.
    """
    return current_info(
        info.filter(col("name").ilike(f"%{_like_pattern(pattern)}%")), limit
    )


def latest_with_website(info: DataFrame) -> DataFrame:
    """Return each validator's latest row with a website, even if a later row removed it."""
    return current_info(info.filter(is_present(col("website"))))


def summarize_coverage(info: DataFrame) -> DataFrame:
    """Return one row with the history size and how many validators ever had a name or website."""
    validator_stats = info.groupBy(*IDENTITY).agg(
        count("*").alias("records"),
        F.max("ts").alias("ts"),
        bool_or(is_present(col("name"))).alias("has_name"),
        bool_or(is_present(col("website"))).alias("has_website"),
    )
    return validator_stats.agg(
        coalesce(F.sum("records"), lit(0)).alias("total_records"),
        count("*").alias("unique_validators"),
        F.max("ts").alias("latest_ts"),
        count_if("has_name").alias("validators_with_names"),
        count_if("has_website").alias("validators_with_websites"),
    )


def display_cards(info: DataFrame) -> DataFrame:
    """Format each validator's latest row for display."""
    return current_info(info).select(
        *IDENTITY,
        display.short_key(col("identity_pubkey")).alias("short_key"),
        display.display_name(col("name")).alias("display_name"),
        display.format_validator_card().alias("card"),
        col("ts").alias("last_updated"),
    )


def change_log(info: DataFrame) -> DataFrame:
    """Return one row per field that changed since the validator's previous snapshot."""
    with_previous = annotate(
        info, IDENTITY, ["ts"], before=previous(struct(*PUBLISHED_FIELDS))
    )
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col("before")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in PUBLISHED_FIELDS
    ]
    return (
        with_previous.filter(col("before").isNotNull())
        .select(*IDENTITY, "ts", inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def lookalike_names(info: DataFrame) -> DataFrame:
    """Return validator pairs whose normalized current names are within edit distance 1."""
    normalized_names = (
        current_info(info)
        .select(col("identity_pubkey").alias("identity"), "name")
        .withColumn("folded", normalize_name(col("name")))
        .filter(length("folded") >= MIN_COMPARED_NAME_LENGTH)
    )
    pairs = pairs_within_one_edit(normalized_names, "identity", "folded")
    return pairs.select("identity_a", "identity_b", "name_a", "name_b", "distance")


def _like_pattern(pattern: str) -> str:
    """Normalize LIKE escapes, as Spark only allows a backslash before ``_``, ``%`` and itself."""

    def escape(match: re.Match[str]) -> str:
        literal = match.group(1) or "\\"
        return "\\" + literal if literal in "_%\\" else literal

    return re.sub(r"\\(.?)", escape, pattern, flags=re.DOTALL)
