"""Test the compiled quality rules against a pure Python reference implementation."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_docs_df,
    kept_rows,
    reference_words,
    prose,
)
from wardlight.llm.quality_rules import (
    COUNTS,
    Rule,
    apply_quality_rules,
    drop_rule_breakers,
)


def reference_counts(text: str | None) -> tuple[int, ...]:
    text, words = text or "", reference_words(text)
    lines = [line for line in text.split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark, chance):
    texts = [
        "a a a",
        "a a a a",
        "a b c A b c",
        "x\n\n \n \nx\nx \nx\r\nx",
        "<😀> #*$%&| \u2028",
    ]
    texts += [
        "".join(chance.choices("ab \n#", k=chance.randrange(200))) for _ in range(100)
    ]
    # Include enough trigrams to cause 32-bit hash collisions.
    texts.append(" ".join(map(str, [*range(250_000), 7, 8, 9, 10])))
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    actual = (
        apply_quality_rules(create_docs_df(spark, rows))
        .select("doc_id", *COUNTS)
        .collect()
    )
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_violating_text(spark, chance):
    valid_text = prose(chance, 140)
    cases = {
        "too_short": prose(chance, 49),
        "repetitive": valid_text + " " + valid_text.replace("\n", " "),
        "odd_word_length": valid_text.replace("a", "a" * 40),
        "many_symbols": valid_text.replace(".", "###"),
        "few_stop_words": valid_text.replace(" ", "x "),
        "few_alphabetic_words": valid_text + " ".join(map(str, range(100, 150))),
        "mostly_capitals": valid_text.upper(),
        "repeated_lines": valid_text.replace("\n", "\nMenu\n"),
        "mostly_bullets": "•" + valid_text.replace("\n", "\n•"),
        "many_ellipses": valid_text.replace(".", "... "),
    }
    actual = apply_quality_rules(
        create_docs_df(spark, enumerate([valid_text, *cases.values()]))
    ).collect()
    assert [row.failed_rules for row in actual] == [[], *[[name] for name in cases]]
    assert [row.kept for row in actual] == [True] + [False] * len(cases)


def test_custom_thresholds_are_inclusive(spark):
    docs_df = create_docs_df(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    actual = apply_quality_rules(
        docs_df, [Rule("size", "n_words", at_least=2, at_most=3)]
    ).collect()
    assert [row.kept for row in actual] == [False, True, True, False]
    with pytest.raises(ValueError, match="n_cats"):
        apply_quality_rules(docs_df, [Rule("cats", "n_cats")])


def test_filter_returns_valid_rows_unchanged(spark, chance):
    valid_rows = [(None, prose(chance, 140)), *[(1, prose(chance, 50))] * 2]
    assert (
        kept_rows(spark, [*EDGE_CASE_ROWS, *valid_rows], drop_rule_breakers)
        == valid_rows
    )
