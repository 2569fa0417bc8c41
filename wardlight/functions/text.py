"""Predicates and normalization helpers for free-text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, exists, lit, lower, regexp_replace

from wardlight.functions.arrays import let

# Code points with Unicode's White_Space property. str.isspace() also matches four separator controls.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_name(text: Column) -> Column:
    """Normalize a name for comparison by lowercasing it and stripping surrounding whitespace."""
    return strip(lower(text))


def is_present(text: Column) -> Column:
    """Check that ``text`` is neither null nor empty; whitespace counts as present."""
    return text.isNotNull() & (text != "")


def has_content(text: Column) -> Column:
    """Check whether ``text`` contains anything other than Unicode whitespace."""
    return text.isNotNull() & text.rlike(r"(?U)\S")


def mentions(text: Column, phrases: Sequence[str]) -> Column:
    """Check whether any of the lowercase ``phrases`` is a substring of ``text``, ignoring case."""
    if len(phrases) == 1:
        return lower(text).contains(phrases[0])
    # One substring search per phrase is several times faster than a single combined regex.
    return let(
        lower(text), lambda lowered: exists(lit(list(phrases)), lowered.contains)
    )


def subnet_of(address: Column) -> Column:
    """Return the /24 subnet of a dotted IPv4 address; other addresses are returned unchanged."""
    return regexp_replace(address, r"\A(\d+\.\d+\.\d+)\.\d+\z", "$1.0/24")
