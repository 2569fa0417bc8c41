"""Test the positional index against a brute-force search."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_docs_df,
    reference_terms,
    generate_words,
    table,
)
from wardlight.llm.decontamination import (
    build_index,
    contamination_report,
    find_phrases,
)
from wardlight.operators.joins import BROADCAST_BYTES_SETTING


def find_phrase_occurrences(words: list[str], phrase: list[str], slop: int):
    for start in (i for i, word in enumerate(words) if word == phrase[0]):
        remaining_terms = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            if word == remaining_terms[0]:
                remaining_terms.pop(0)
            if not remaining_terms:
                yield start, end
                break


def expected_report(rows, items, slop):
    for doc_id, text in rows:
        words = reference_terms(text)
        matched_positions = set()
        exact_ids = set()
        matched_ids = set()
        for item_id, item_text in items:
            terms = reference_terms(item_text)
            for offset in range(max(len(terms) - 12, 1) if terms else 0):
                ngram = terms[offset : offset + 13]
                for start, end in find_phrase_occurrences(words, ngram, slop):
                    matched_ids.add(item_id)
                    if end - start == len(ngram):
                        matched_positions.update(range(start, end))
                        exact_ids.add(item_id)
        contaminated = len(matched_positions) > 0 and 20 * len(
            matched_positions
        ) >= len(words)
        item_ids = sorted(exact_ids - {None}), sorted(matched_ids - exact_ids - {None})
        yield doc_id, len(words), len(matched_positions), *item_ids, contaminated


@pytest.mark.parametrize("slop, broadcast_bytes", [(0, "0"), (2, "1000000")])
def test_report_matches_brute_force_search(
    spark, settings, chance, slop, broadcast_bytes
):
    settings({BROADCAST_BYTES_SETTING: broadcast_bytes})
    passages = [generate_words(chance, count) for count in (30, 13, 20)]
    items = [(10 - i, " ".join(words)) for i, words in enumerate(passages)]
    items += [items[0], (20, "Two, words!"), (21, "École"), (22, None), (23, "?!")]
    items += [(24, "la " * 15)]
    items += [(None, "same row"), (25, "text"), (26, "never seen anywhere")]

    def pad_passage(words: list[str], padding: int) -> str:
        return " ".join([*generate_words(chance, padding), *words])

    rows = [
        *EDGE_CASE_ROWS,
        (1, pad_passage(passages[0], 25).upper().replace(" ", ",\n")),
        (2, pad_passage(passages[0][3:15], 40)),
        (3, pad_passage(passages[1], 247)),
        (4, pad_passage(passages[1], 248)),
        (5, pad_passage([*passages[2], "x", *passages[0][5:22], *passages[2]], 29)),
        (
            6,
            pad_passage(
                [*passages[1][:4], "x", *passages[1][4:9], "y", *passages[1][9:]], 26
            ),
        ),
        (7, pad_passage([*passages[1][:4], "x", "y", "z", *passages[1][4:]], 3)),
        (8, "la " * 700),
        (9, pad_passage(passages[1][::-1], 5)),
    ]
    benchmark_df = table(spark, items, item_id=pa.int64(), text=pa.string())
    report = contamination_report(create_docs_df(spark, rows), benchmark_df, slop=slop)
    report = report.drop("row_key").collect()

    assert normalize_rows(report) == normalize_rows(expected_report(rows, items, slop))
    by_id = {row.doc_id: row for row in report}
    assert [by_id[i].contaminated for i in (1, 2, 3, 4)] == [True, False, True, False]
    assert by_id[6].near_item_ids == ([9] if slop else [])


def test_full_index_supports_proximity_search(spark, chance):
    rows = [
        (i, " ".join(chance.choices("abcd", [8, 4, 2, 1], k=90))) for i in range(12)
    ]
    phrases = {
        " ".join(chance.choices("abcd", k=length)) for length in [1, 2, 3, 4, 5, 6] * 3
    }
    index_df = build_index(create_docs_df(spark, rows))
    matches_df = find_phrases(
        index_df, table(spark, zip(phrases), phrase=pa.string()), slop=3
    )

    assert index_df.count() == 12 * 91
    assert normalize_rows(matches_df.drop("row_key").collect()) == normalize_rows(
        (doc_id, phrase, start, end, end - start - len(phrase.split()))
        for doc_id, text in rows
        for phrase in phrases
        for start, end in find_phrase_occurrences(text.split(), phrase.split(), 3)
    )
