"""Test segment search against a reference, and toxicity on unseen texts with synthetic insults."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_docs_df,
    generate_words,
    table,
)
from wardlight.llm.segments import Gumbel, maximal_segments
from wardlight.llm.toxicity import (
    choose_stems,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    total, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    left = reference_segments(scores[:i], offset)
    right = reference_segments(scores[j:], offset + j)
    return [*left, (offset + i, offset + j, total), *right]


def text(rng: random.Random, n_words: int, n_insults: int = 0) -> str:
    words = generate_words(rng, n_words)
    for index in rng.sample(range(n_words), n_insults):
        words[index] = rng.choice(
            ["Snarg", "zörk" + "".join(rng.choices(SYLLABLES, k=2))]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, 200, 4 * (i % 8 == 0)), int(i % 8 == 0)) for i in range(400)]
    # Benign words in a heavily duplicated toxic text must not be learned as toxic.
    duplicate_text = text(rng, 100, 3) + " harmless rarity"
    rows += [(1000 + i, f"{duplicate_text} in the {i}", 1) for i in range(60)]
    rows += [
        (doc_id, edge_case_text, label)
        for doc_id, edge_case_text in EDGE_CASE_ROWS
        for label in (0, None)
    ]
    train_df = create_docs_df(spark, rows, toxic=pa.int32())
    return fit_toxicity(train_df, train_df)


def test_maximal_segments_match_recursive_reference(chance):
    for _ in range(400):
        scores = [chance.randint(-4, 3) for _ in range(chance.randrange(25))]
        assert maximal_segments(np.array(scores)) == reference_segments(scores)


def test_many_small_segments_take_linear_time():
    assert len(maximal_segments(np.tile([1.0, -2.0], 100_000))) == 100_000


def test_p_values_are_calibrated_for_unseen_lengths():
    rng = np.random.default_rng(0)

    def sample_max_scores(length: int) -> np.ndarray:
        trials = [maximal_segments(rng.normal(-2, 1.5, length)) for _ in range(600)]
        return np.array(
            [
                max((segment.score for segment in segments), default=0)
                for segments in trials
            ]
        )

    distribution = Gumbel.fit(sample_max_scores(300), np.full(600, 300), 0)
    assert (
        0.02
        < np.mean(
            [
                distribution.p_value(score, 1500) < 0.1
                for score in sample_max_scores(1500)
            ]
        )
        < 0.15
    )


def test_stem_replaces_longer_stems_only_if_gain_is_higher():
    gains = {"ab": 5, "abc": 9, "abcd ": 4, "abce ": 4, "xy": 7, "xyz ": 7}
    assert choose_stems(gains) == ["abc", "xyz "]


def test_classifies_unseen_documents(spark, model, chance):
    assert set(model.log_odds) == {"snarg ", "zörk"} and model.other_log_odds < 0
    clean_texts = [
        text(chance, n_words) for n_words in [5, 60, 400] * 20 + [60_000]
    ] + ["harmless rarity"]
    toxic_texts = [text(chance, n_words, 2) for n_words in [5, 60, 400] * 20]
    rows = [*EDGE_CASE_ROWS, *enumerate(clean_texts + toxic_texts)]
    non_toxic_rows = drop_toxic(create_docs_df(spark, rows), model).collect()
    assert [tuple(row) for row in non_toxic_rows] == rows[: -len(toxic_texts)]


def test_locates_each_toxic_passage_in_long_text(spark, model, chance):
    passages = ["SNARG, you ZÖRKling snarg", "zörkish snarg"]
    long_text = (
        f"😀 {text(chance, 9000)} {passages[0]} {text(chance, 30_000)} {passages[1]}."
    )
    toxic_row, null_row = score_toxicity(
        create_docs_df(spark, [(1, long_text), (2, None)]), model
    ).collect()
    assert [
        long_text[passage.start : passage.end] for passage in toxic_row.passages
    ] == passages
    assert (
        toxic_row.score > 0.9 and 0 <= null_row.score < 0.1 and null_row.passages == []
    )


def test_single_class_training_data_yields_zero_scores(spark):
    docs_df = create_docs_df(spark, [(1, "snarg snarg"), (2, "snarg")])
    labels_df = table(spark, [(1, 1), (2, 1)], doc_id=pa.int64(), toxic=pa.int32())
    scored_rows = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
    assert [row.score for row in scored_rows] == [0, 0]
