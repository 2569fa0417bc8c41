"""Vulnerability scan profiles that a run can request."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, map_from_arrays, struct, when


class ScanProfile(NamedTuple):
    """Scanner arguments and coverage for one scan type."""

    scanner_args: str
    description: str
    ports_probed: int


# Scan profiles keyed by name.
PROFILES = {
    "quick": ScanProfile(
        "-Pn -F --script=vuln",
        "Fast scan of top 100 ports with vulnerability scripts",
        ports_probed=100,
    ),
    "default": ScanProfile(
        "-Pn --script=vuln",
        "Standard scan with vulnerability scripts",
        ports_probed=1000,
    ),
    "comprehensive": ScanProfile(
        "-Pn -p- --script=vuln,safe,external",
        "Full port scan with comprehensive vulnerability scripts",
        ports_probed=65535,
    ),
}
FALLBACK_PROFILE = "default"

# Estimated scan seconds per host, used for planning when no measurements are available.
PLANNED_SECONDS = 45.0


def profile_of(scan_type: Column) -> Column:
    """Resolve a scan type to its profile name; unknown types fall back to the default."""
    return when(scan_type.isin(*PROFILES), scan_type).otherwise(FALLBACK_PROFILE)


def profile_details(scan_type: Column) -> Column:
    """Return the ``ScanProfile`` fields for a scan type as a struct."""
    profile_structs = [
        struct(*[lit(value).alias(field) for field, value in profile._asdict().items()])
        for profile in PROFILES.values()
    ]
    return map_from_arrays(lit(list(PROFILES)), array(*profile_structs))[
        profile_of(scan_type)
    ]
