"""Unit tests for column expressions. Script outputs and malformed documents are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct, variant_get

from tests.support import at, collect_rows
from wardlight.functions import documents, numbers, scan_profiles, scoring, text, times
from wardlight.functions import script_rules as rules


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each input (a scalar or a tuple)."""

    def evaluate(column_fn, inputs):
        inputs = list(inputs)
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        table = pa.table(
            {f"c{index}": column for index, column in enumerate(zip(*rows))}
        )
        result_df = spark.createDataFrame(table).select(
            column_fn(*map(col, table.column_names)).alias("result")
        )
        return dict(zip(inputs, (row["result"] for row in collect_rows(result_df))))

    return evaluate


def test_score_subtracts_both_penalties_and_clamps_at_zero(apply):
    cases = {(0, 0): 100, (3, 0): 85, (2, 1): 75, (10, 5): 0, (2**31 - 1, 2**31 - 1): 0}
    assert apply(scoring.security_score, cases) == cases


def test_score_accepts_custom_base(apply):
    assert apply(lambda p, f: scoring.security_score(p, f, 50), [(1, 1)]) == {
        (1, 1): 30
    }


def test_parse_exact_integer_preserves_precision_or_returns_null(apply):
    cases = {
        "13801145012743549": 13801145012743549,
        "-7": -7,
        "0": 0,
        "5.0": 5,
        "1e3": 1000,
    }
    cases |= dict.fromkeys(
        ["5.5", "-", "5%", "", "n/a", "true", "NaN", "7d", str(2**63), None]
    )
    cases |= {
        "1.3801145012743549e16": 13801145012743549,
        "-0.0": 0,
        "1200e-2": 12,
        "0.10": None,
    }
    cases |= dict.fromkeys(
        ["13801145012743548.5", "5.000000000000000000000001", "9.99", "1e-400"]
    )
    assert (
        apply(lambda value: numbers.parse_exact_integer(value, "bigint"), cases)
        == cases
    )


def test_parse_exact_integer_respects_target_type_range(apply):
    cases = {str(2**31 - 1): 2**31 - 1, str(2**31): None}
    assert (
        apply(lambda value: numbers.parse_exact_integer(value, "int"), cases) == cases
    )
    total = apply(
        lambda value: numbers.parse_exact_integer(value, numbers.STAKE_TOTAL_TYPE),
        [str(2**70 + 1)],
    )
    assert list(total.values()) == [Decimal(2**70 + 1)]


def test_real_number_parses_only_finite_values(apply):
    cases = {"0.25": 0.25, "1E-7": 1e-7, "3": 3.0, ".5": 0.5}
    cases |= dict.fromkeys(
        ["-", "5%", "", "NaN", "Infinity", "1e999", "2f", "0x1p3", None]
    )
    assert apply(numbers.real_number, cases) == cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(apply):
    wide, zero_width = chr(0x3000), chr(0x200B)
    cases = {
        f"\n\t a \xa0b\x85{wide}": "a \xa0b",
        " \xa0": "",
        zero_width: zero_width,
        None: None,
    }
    assert apply(text.strip, cases) == cases


def test_subnet_of_masks_only_ipv4_addresses(apply):
    cases = {"10.1.2.3": "10.1.2.0/24"}
    cases |= {
        value: value for value in ["2001:db8::1", "1.2.3", "1.2.3.4.5", "1.2.3.4\n", ""]
    }
    assert apply(text.subnet_of, cases) == cases


def test_day_and_hour_truncation_uses_utc(apply):
    end_of_day = at(22, microseconds=-1)
    before_epoch = at(1, 23.5).replace(year=1969)
    days = {
        end_of_day: date(2025, 3, 21),
        at(22): date(2025, 3, 22),
        before_epoch: date(1969, 3, 1),
    }
    assert apply(times.utc_day, days) == days
    hours = {end_of_day: at(21, 23), before_epoch: before_epoch.replace(minute=0)}
    assert apply(lambda ts: times.floor_time(ts, times.HOUR), hours) == hours


def test_naive_datetime_is_treated_as_utc(apply):
    assert apply(lambda _: times.timestamp_literal(datetime(2025, 3, 24)), [0]) == {
        0: at(24)
    }


def test_unknown_scan_types_use_default_profile(apply):
    cases = {
        "quick": "quick",
        "comprehensive": "comprehensive",
        "Quick": "default",
        "": "default",
    }
    assert apply(scan_profiles.profile_of, cases) == cases


def test_json_must_be_exactly_one_value(spark, apply):
    documents.allow_repeated_json_keys(spark)
    cases = dict.fromkeys(["null", " 1\n", '"a"', "[]", '{"a": 1, "a": 2}'], True)
    cases |= dict.fromkeys(
        ["", " ", "[1", "[1] x", "x [1]", "1,2", "[1]]", "1]", "[1][1]"], False
    )
    cases |= dict.fromkeys(
        ["[NaN]", "{'a': 1}", "[1,]", "[01]", '["a\tb"]', None], False
    )
    assert (
        apply(lambda body: documents.parse_json_document(body).isNotNull(), cases)
        == cases
    )


def test_large_json_document_is_not_truncated(apply):
    body = json.dumps([{"n": number} for number in range(200_000)])

    def get_last_number(column):
        return variant_get(documents.parse_json_document(column), "$[199999].n", "int")

    assert list(apply(get_last_number, [body]).values()) == [199_999]


def test_detects_script_errors(apply):
    errors = [
        *[
            "ERROR in step",
            "Script execution failed",
            "Could not connect",
            "Cannot open it",
        ],
        *[
            "Failed to send",
            "Connection refused",
            "Connection timed out",
            "No route to host",
        ],
        *["Network is unreachable", "Permission denied", "Operation not permitted"],
        *["Service detection performed", "Nmap done: 1 host", "Starting Nmap"],
        *["Host discovery disabled", "All addresses will be marked", "NOT VULNERABLE"],
        *["No vulnerabilities", "Not affected", "No issues found", "Insecure cookie"],
        *["Not exploitable", "", "  \n\t vuln here \n  "],
    ]
    non_errors = ["backdoor!!", "Login failed 3 times", "Request timeout on the probe"]
    cases = dict.fromkeys(errors, True) | dict.fromkeys(non_errors, False)
    assert apply(rules.is_script_error, cases) == cases


def test_output_verdicts(apply):
    negative = (
        "error, failed, could not, cannot, connection refused, timeout, unreachable, "
        "permission denied, not vulnerable, no vulnerabilities, not affected, secure, "
        "not exploitable, service detection performed, nmap done, starting nmap"
    )
    positive = (
        "vulnerable, exploit, cve-, security issue, weakness, attack, compromise, backdoor, "
        "malware, disclosure, injection, overflow, bypass"
    )
    cases = {
        f"An attack: {phrase.upper()}": "negative" for phrase in negative.split(", ")
    }
    cases |= {f"Seen: {phrase.title()}": "positive" for phrase in positive.split(", ")}
    cases |= {"exploit": "too_short", "🦉" * 50 + " ": "unclear", "🦉" * 51: "long"}
    cases["x" * 100_000 + " timeout"] = "negative"
    assert apply(rules.output_verdict, cases) == cases


def test_classifies_findings(apply):
    cases = {
        ("http-vuln-a", "VULNERABLE: CVE-2099-3566, critical risk"): (
            "CVE-2099-3566",
            "high",
            1,
        ),
        ("http-vuln-b", "LIKELY VULNERABLE, moderate and low"): (
            "http-vuln-b",
            "medium",
            0,
        ),
        ("smb-vuln-c", "Possible buffer overflow, exploit known"): (
            "smb-vuln-c",
            "low",
            0,
        ),
        ("x-VULN", "CVE-2098-1, CVE-2098-1, cve-2097-2, CVE-2096-30"): (
            "CVE-2098-1",
            "info",
            3,
        ),
        ("x-vuln", "exploit code published"): ("x-vuln", "medium", 0),
        ("x-vuln", "High risk, not minor"): ("x-vuln", "high", 0),
        ("ssl-vuln", "weak padding"): ("ssl-vuln", "info", 0),
        ("ssl-check", "deprecated and weak, see CVE-2099-1"): (
            "ssl-check",
            "medium",
            0,
        ),
        ("TLS-check", "deprecated, critical extension"): ("TLS-check", "low", 0),
        ("banner", "critical weakness"): ("banner", "info", 0),
    }
    findings = apply(lambda name, output: struct(*rules.classify(name, output)), cases)
    assert {
        case: (row["vulnerability_id"], row["severity"], len(row["reference_urls"]))
        for case, row in findings.items()
    } == cases
    first_finding = next(iter(findings.values()))
    assert first_finding["title"] == "Vulnerability detected by http-vuln-a"
    assert first_finding["reference_urls"] == [
        "https://cve.mitre.org/cgi-bin/cvename.cgi?name=CVE-2099-3566"
    ]
    assert {
        row["title"] for row in findings.values() if row["title"].startswith("SSL")
    } == {
        "SSL/TLS issue detected: ssl-check",
        "SSL/TLS issue detected: TLS-check",
    }
