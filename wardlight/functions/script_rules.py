"""Keyword rules that classify scanner script output as noise or as findings with a severity.

Phrases match as case-insensitive substrings. This is deliberately broad, with known side effects:
"Insecure" contains "secure" and is dropped, and "overflow" contains "low" and gets low severity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract_all,
    transform,
    when,
)

from wardlight.functions.text import mentions, strip

# Output below the minimum length is noise; output above the threshold needs no positive keyword.
MIN_OUTPUT_LENGTH = 10
LONG_OUTPUT_THRESHOLD = 50

# Phrases that indicate a script failure or a scanner status message.
ERROR_PHRASES = (
    "error",
    "script execution failed",
    "could not",
    "cannot",
    "failed to",
    "connection refused",
    "connection timed out",
    "network is unreachable",
    "no route to host",
    "permission denied",
    "operation not permitted",
    "service detection performed",
    "nmap done",
    "starting nmap",
    "host discovery disabled",
    "all addresses will be marked",
)

# Phrases that indicate a script ran and found no vulnerability.
ALL_CLEAR_PHRASES = (
    "not vulnerable",
    "no vulnerabilities",
    "not affected",
    "no issues found",
    "secure",
    "not exploitable",
)

# Phrases that exclude an output from the findings.
NEGATIVE_PHRASES = (
    "error",
    "failed",
    "could not",
    "cannot",
    "connection refused",
    "timeout",
    "unreachable",
    "permission denied",
    "not vulnerable",
    "no vulnerabilities",
    "not affected",
    "secure",
    "not exploitable",
    "service detection performed",
    "nmap done",
    "starting nmap",
)

# Phrases that mark an output as a finding.
POSITIVE_PHRASES = (
    "vulnerable",
    "exploit",
    "cve-",
    "security issue",
    "weakness",
    "attack",
    "compromise",
    "backdoor",
    "malware",
    "disclosure",
    "injection",
    "overflow",
    "bypass",
)

# Severities from highest to lowest, and their keyword rules; the first matching rule applies.
SEVERITIES = ("high", "medium", "low", "info")
VULNERABILITY_SEVERITY_RULES = (
    ("high", ("critical", "high risk", "severe")),
    ("medium", ("medium", "moderate")),
    ("low", ("low", "minor")),
    ("medium", ("vulnerable", "exploit")),
)
TLS_SEVERITY_RULES = (
    ("medium", ("weak", "insecure")),
    ("low", ("deprecated",)),
)

# CVE ID pattern, and prefixes for reference URLs and finding titles.
CVE_ID_PATTERN = r"CVE-\d{4}-\d+"
CVE_URL_PREFIX = "https://cve.mitre.org/cgi-bin/cvename.cgi?name="
DEFAULT_TITLE_PREFIX = "Vulnerability detected by "
TLS_TITLE_PREFIX = "SSL/TLS issue detected: "

VALID_VERDICTS = ("positive", "long")


def is_vulnerability_script(script_id: Column) -> Column:
    """Check whether the script probes for a vulnerability."""
    return mentions(script_id, ["vuln"])


def is_candidate(script_id: Column, output: Column) -> Column:
    """Check whether the script is a vulnerability script with non-empty output."""
    return is_vulnerability_script(script_id) & (output != "")


def is_script_error(output: Column) -> Column:
    """Check whether the output is an error, a clean result or too short to be meaningful."""
    is_noise = mentions(output, ERROR_PHRASES + ALL_CLEAR_PHRASES)
    return is_noise | (F.length(strip(output)) < MIN_OUTPUT_LENGTH)


def output_verdict(output: Column) -> Column:
    """Return the reason the output is accepted (``positive``, ``long``) or rejected (all others)."""
    length = F.length(strip(output))
    return (
        when(length < MIN_OUTPUT_LENGTH, "too_short")
        .when(mentions(output, NEGATIVE_PHRASES), "negative")
        .when(mentions(output, POSITIVE_PHRASES), "positive")
        .when(length > LONG_OUTPUT_THRESHOLD, "long")
        .otherwise("unclear")
    )


def is_valid_output(output: Column) -> Column:
    """Check whether the output's verdict qualifies it as a finding."""
    return output_verdict(output).isin(*VALID_VERDICTS)


def is_finding(script_id: Column, output: Column) -> Column:
    """Check whether a script result is stored as a finding, which lowers the host's score."""
    return (
        is_candidate(script_id, output)
        & ~is_script_error(output)
        & is_valid_output(output)
    )


def classify(script_id: Column, output: Column) -> list[Column]:
    """Build the ``vulnerability_id``, ``title``, ``severity`` and ``reference_urls`` columns.

    Vulnerability scripts use the first CVE in their output as the ID and link to every CVE cited.
    Other scripts keep their script ID; SSL/TLS scripts have their own severity rules.
    """
    is_vuln_script = is_vulnerability_script(script_id)
    is_tls_script = ~is_vuln_script & mentions(script_id, ["ssl", "tls"])
    cve_ids = regexp_extract_all(
        when(is_vuln_script, output).otherwise(""), lit(CVE_ID_PATTERN), 0
    )
    severity = when(
        is_vuln_script, _first_matching_severity(output, VULNERABILITY_SEVERITY_RULES)
    ).when(is_tls_script, _first_matching_severity(output, TLS_SEVERITY_RULES))
    return [
        coalesce(get(cve_ids, 0), script_id).alias("vulnerability_id"),
        concat(
            when(is_tls_script, TLS_TITLE_PREFIX).otherwise(DEFAULT_TITLE_PREFIX),
            script_id,
        ).alias("title"),
        coalesce(severity, lit(SEVERITIES[-1])).alias("severity"),
        transform(cve_ids, lambda cve: concat(lit(CVE_URL_PREFIX), cve)).alias(
            "reference_urls"
        ),
    ]


def worst_severity(severity: Column) -> Column:
    """Aggregate to the highest severity in the group; unknown labels count as the lowest."""
    present_levels = [
        when(bool_or(severity == level), level) for level in SEVERITIES[:-1]
    ]
    return coalesce(*present_levels, lit(SEVERITIES[-1]))


def _first_matching_severity(
    output: Column, rules: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    return coalesce(
        *[when(mentions(output, keywords), level) for level, keywords in rules]
    )
