"""Test the statistical randomness checks and the secret scanner. All credentials here are fake."""

from __future__ import annotations

import re
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_docs_df,
    prose,
    generate_words,
)
from wardlight.llm.randomness import (
    ENCODING_NAMES,
    ENCODINGS,
    chi_squared_tail,
    run_randomness_tests,
)
from wardlight.llm.secrets import (
    benjamini_hochberg,
    calibrate_scanner,
    decoy_randomness,
    find_secrets,
    redact_secrets,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def reference_secret_spans(text: str | None) -> list[tuple]:
    text = text or ""
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text)]
    min_lengths = {"assign": 12, "access": 18, "hex": 16}
    return sorted(
        (s for s in spans if s[2] - s[1] >= min_lengths[s[0]]), key=lambda span: span[1]
    )


@pytest.mark.parametrize(
    "value, freedom", [(3.841, 1), (5.991, 2), (15.507, 8), (82.529, 63)]
)
def test_chi_squared_tail_matches_tables(value, freedom):
    assert chi_squared_tail(np.array([value, 0]), freedom) == pytest.approx(
        [0.05, 1], abs=1e-4
    )


@pytest.mark.parametrize(
    "name", ["hex", "base32", "base36", "base62", "base64", "base64url"]
)
def test_random_string_rejection_rate_matches_significance_level(chance, name):
    alphabet = "".join(ENCODINGS[name])
    result = run_randomness_tests(
        ["".join(chance.choices(alphabet, k=200)).encode() for _ in range(2000)]
    )
    assert np.mean(result.encoding == ENCODING_NAMES.index(name)) > 0.99
    for p_values in (
        result.symbol_uniformity,
        result.class_uniformity,
        result.runs,
        result.serial_correlation,
    ):
        assert 0.025 < np.mean(p_values < 0.05) < 0.08


def test_each_randomness_test_detects_its_target_pattern():
    skewed = run_randomness_tests([b"a1" * 30])
    sequential = run_randomness_tests([b"0123456789abcdef" * 4])
    assert skewed.symbol_uniformity < 1e-9
    assert sequential.symbol_uniformity > 0.99
    assert sequential.runs < 1e-4 and sequential.serial_correlation < 1e-4
    without_digits = run_randomness_tests(
        [b"thequickbrownfoxjumpsoverlazydogsTHEQUICKBROWNFOX"]
    )
    assert without_digits.class_uniformity < 0.01


def test_shorter_decoys_pass_randomness_tests_more_often():
    pass_rates = (decoy_randomness() > 0.05).mean(axis=1)
    assert (
        list(pass_rates) == sorted(pass_rates, reverse=True)
        and pass_rates[0] > 5 * pass_rates[-1]
    )


def test_benjamini_hochberg_counts_ties():
    assert benjamini_hochberg({0.01: 1, 0.028: 2, 0.5: 2}, 0.05) == 0.028
    assert benjamini_hochberg({0.01: 1, 0.5: 9}, 0.05) == 0
    assert benjamini_hochberg({}, 0.05) == 0


def test_known_secret_patterns_match_reference(spark):
    texts = [
        '😀é token = "0123456789abcdef0123" and PassWord:hunter2hunter2',
        "api_key='AKIAABCDEFGHIJKLMN' AKIAABCDEFGHIJKLM apikey=short",
        "token=secret= abcdefghijklmnop, passwd\t=abcdefghijklmnop",
        "ſecret=abcdefghijklmnop toKen=abcdefghijklmnop",
        "0123456789abcde 0123456789ABCDEF0 x0123456789abcdefx",
        "z " * 100_000 + "secret: the/very.last-thing",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = [
        (doc_id, [tuple(span)[:3] for span in spans if span.kind != "random"])
        for doc_id, spans in find_secrets(create_docs_df(spark, rows)).collect()
    ]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, reference_secret_spans(text)) for doc_id, text in rows
    )


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark):
    texts = ['é Token = "0123456789abcdef"', "0123456789abcdefapi_key: not-a-real-one"]
    docs_df = create_docs_df(spark, enumerate(texts))
    actual = {
        doc_id: [(span.kind, span.start, span.value_start, span.end) for span in spans]
        for doc_id, spans in find_secrets(
            docs_df, calibrate_scanner(docs_df, rate=0)
        ).collect()
    }
    assert actual == {
        0: [("assign", 2, 11, 27), ("hex", 11, 11, 27)],
        1: [("hex", 0, 0, 17), ("assign", 16, 25, 39)],
    }
    redacted_df = redact_secrets(docs_df, calibrate_scanner(docs_df, rate=0))
    assert dict(redacted_df.select("doc_id", "text").collect()) == {
        0: 'é Token = "[REDACTED]"',
        1: "[REDACTED]pi_key: [REDACTED]",
    }


def test_detects_random_keys_among_long_identifiers(spark, chance):
    keys = [
        "".join(chance.choices(ascii_letters + digits + "+/", k=40)) for _ in range(100)
    ]
    identifiers = [
        separator.join(map(case_fn, generate_words(chance, chance.randint(6, 10))))
        for separator, case_fn in [
            ("", str.lower),
            ("", str.title),
            ("_", str.upper),
            ("/", str),
        ]
        for _ in range(500)
    ]
    rows = [
        (i, f"é {word} {prose(chance, 5)}") for i, word in enumerate(keys + identifiers)
    ]
    spans_by_doc = dict(
        find_secrets(create_docs_df(spark, rows)).filter("size(spans) > 0").collect()
    )

    true_positives = [
        spans[0] for doc_id, spans in spans_by_doc.items() if doc_id < len(keys)
    ]
    assert len(true_positives) >= 90 and len(true_positives) >= 0.9 * len(spans_by_doc)
    assert {(span.kind, span.start, span.end) for span in true_positives} == {
        ("random", 2, 42)
    }


def test_redaction_masks_secrets_and_preserves_other_text(spark):
    rows = [
        (1, 'é token="0123456789abcdef01" é', 30),
        (2, "clean", None),
        (3, None, 9),
        (4, "", 0),
    ]
    redacted_rows = redact_secrets(
        create_docs_df(spark, rows, n_chars=pa.int64())
    ).collect()
    assert normalize_rows(redacted_rows) == normalize_rows(
        [(1, 'é token="[REDACTED]" é', 22), *rows[1:]]
    )
