"""Display formatting for validator names, validator cards and one-line finding labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    substring,
    upper,
    when,
)

from wardlight.functions.text import is_present

# Placeholders for missing values, the abbreviated key length, and labels for optional card fields.
UNNAMED_VALIDATOR_LABEL = "Unnamed Validator"
MISSING_VALUE_LABEL = "None"
UNKNOWN = "unknown"
SHORT_KEY_LENGTH = 8
OPTIONAL_CARD_LINES = {
    "details": "Details: ",
    "website": "Website: ",
    "keybase_username": "Keybase: ",
    "icon_url": "Icon URL: ",
}


def display_name(name: Column) -> Column:
    """Return the published name, or a placeholder if it is null or empty."""
    return when(is_present(name), name).otherwise(UNNAMED_VALIDATOR_LABEL)


def or_unknown(text: Column | str) -> Column:
    """Replace a null version or service name with ``unknown``."""
    return coalesce(text, lit(UNKNOWN))


def short_key(key: Column) -> Column:
    """Truncate an identity key for display in lists and logs."""
    return substring(key, 1, SHORT_KEY_LENGTH)


def format_validator_card() -> Column:
    """Format a ``validator_info`` row as multiline text, omitting empty optional fields."""
    optional_lines = [
        when(is_present(col(column)), concat(lit(label), column))
        for column, label in OPTIONAL_CARD_LINES.items()
    ]
    return concat_ws(
        "\n",
        display_name(col("name")),
        concat(lit("Identity: "), "identity_pubkey"),
        concat(lit("Info Key: "), coalesce("info_pubkey", lit(MISSING_VALUE_LABEL))),
        *optional_lines,
    )


def format_finding_label() -> Column:
    """Format a finding as ``id - SEVERITY - service:port``, or return null if severity is null."""
    port = col("affected_port")
    return concat(
        coalesce("vulnerability_id", lit(MISSING_VALUE_LABEL)),
        lit(" - "),
        upper("severity"),
        lit(" - "),
        coalesce("affected_service", lit(MISSING_VALUE_LABEL)),
        when(port != 0, concat(lit(":"), port.cast("string"))).otherwise(""),
    )
