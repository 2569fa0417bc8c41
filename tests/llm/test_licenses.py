"""Test license scanning and compare template automata with equivalent regular expressions.

All copyright holders are fictional.
"""

from __future__ import annotations

import re
from itertools import product

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_docs_df,
    kept_rows,
    reference_terms,
)
from wardlight.llm.license_templates import LICENSE_NAMES
from wardlight.llm.licenses import drop_licensed, scan_licenses
from wardlight.llm.token_automata import Match, TokenAutomaton

BSD_TEXT = """Copyright (c) 2031 The Example Guild. All rights reserved.
 * Redistribution and use in source and binary forms, with or without modification, are permitted
 * provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 * and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of
 * conditions and the following disclaimer in the documentation and/or other materials provided with
 * the distribution.
 * 3. Neither the name of the Example Guild nor the names of its contributors may be used to endorse
 * or promote products derived from this software without specific prior written permission.
 * THIS SOFTWARE IS PROVIDED BY THE GUILD "AS IS" AND SO ON."""


@pytest.mark.parametrize(
    "markup, pattern",
    [
        ("a [b] c", "ab?c"),
        ("a {gap:2} b c", "a.{0,2}bc"),
        ("[c {x:1}] a (b|c [a]) b", "(c.?)?a(b|ca?)b"),
        ("a [b [c] a] {x:3} c, c.", "a(bc?a)?.{0,3}cc"),
        ("(a a|b) (|c) a", "(aa|b)c?a"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    automaton = TokenAutomaton(markup)
    for words in product("abcz", repeat=6):
        text, matches = "".join(words), automaton.find(words)
        assert bool(matches) == bool(re.search(pattern, text))
        assert all(
            re.fullmatch(pattern, text[match.start : match.end]) for match in matches
        )


def test_matches_include_optional_tokens_and_do_not_overlap():
    matches = TokenAutomaton("[x {who:3}] a b [c]").find("q x 1 2 a b c a b".split())
    assert matches == [Match(1, 7, 4), Match(7, 9, 2)]


@pytest.mark.parametrize(
    "markup", ["a [b", "a b]", "a | b", "a {b}", "[a]", "{x:2} a", ""]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TokenAutomaton(markup)


def test_mentions_match_brute_force_search(spark):
    texts = [
        "an MIT",
        "License; MIT-license, mit  LICENSE",
        "admit license",
        "mit\u00a0license",
    ]
    texts += [
        "x " * 50_000 + "General\nPublic License or Apache License",
        "general public",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]

    def build_expected_row(doc_id, text):
        words = reference_terms(text)
        candidates = product(
            range(len(words)),
            zip(LICENSE_NAMES, map(str.split, LICENSE_NAMES.values())),
        )
        mentions = [
            (i, label)
            for i, (label, name) in candidates
            if words[i : i + len(name)] == name
        ]
        return doc_id, len(words), mentions, bool(mentions)

    actual = scan_licenses(create_docs_df(spark, rows).coalesce(1)).collect()
    assert normalize_rows(
        (
            row.doc_id,
            row.n_words,
            [(m.start, m.label) for m in row.mentions],
            row.score > 0,
        )
        for row in actual
    ) == normalize_rows(build_expected_row(*row) for row in rows)


def test_required_text_must_match_exactly(spark):
    cases = [
        (BSD_TEXT, {"bsd-3-clause", "all-rights-reserved"}),
        (re.sub(r"\d\.|^.*", "", BSD_TEXT).upper(), {"bsd-3-clause"}),
        (re.sub(r"(?s)^.*?\n|3\. .*permission", "", BSD_TEXT), {"bsd-2-clause"}),
        (
            BSD_TEXT.replace("are permitted", "are not permitted"),
            {"all-rights-reserved"},
        ),
        (BSD_TEXT.replace("the Example Guild", "word " * 13), {"all-rights-reserved"}),
        ("Licensed under CC BY-NC-SA 4.0.", {"cc-by-nc-sa"}),
        (
            "It is licensed under the GNU Lesser General Public License, version 2.1",
            {"lgpl-2.1"},
        ),
        ("// SPDX-License-Identifier: Apache-2.0", {"apache-2.0"}),
    ]
    actual = scan_licenses(
        create_docs_df(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert [{match.label for match in row.matches} for row in actual] == [
        expected for _, expected in cases
    ]
    assert actual[0].score > actual[3].score > 0


def test_filter_drops_only_specified_licenses(spark):
    allowed = [*EDGE_CASE_ROWS, (1, BSD_TEXT), (2, "The MIT License")]
    rows = [*allowed, (3, "See the General Public License."), (None, "CC BY-NC 4.0")]
    assert (
        kept_rows(spark, rows, lambda docs: drop_licensed(docs, ["gpl", "cc-by-nc"]))
        == allowed
    )
    assert kept_rows(spark, rows, lambda docs: drop_licensed(docs, [])) == rows
    with pytest.raises(ValueError, match="glp"):
        drop_licensed(create_docs_df(spark, rows), ["glp"])
