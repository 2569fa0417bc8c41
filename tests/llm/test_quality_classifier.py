"""Test the CRF against brute-force enumeration, and line quality scoring on unseen texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, kept_rows, prose
from wardlight.llm.batches import TextBatch
from wardlight.llm.chain_crf import KNOT_QUANTILES, RIDGE, ChainCrf
from wardlight.llm.line_features import FEATURES, extract_line_features
from wardlight.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)

OFFSETS = np.array([0, 0, 1, 6, 9, 9])


def spoiled(chance: random.Random, count: int) -> str:
    """Generate low-quality test text by corrupting prose in one of three ways."""
    clean_text = prose(chance, count)
    repetitive_text = "\n".join(
        f"{line.split()[0]} " * 14 for line in clean_text.split("\n")
    )
    return chance.choice(
        [
            clean_text.replace(" ", "## "),
            clean_text.upper().replace(" ", "! "),
            repetitive_text,
        ]
    )


@pytest.fixture
def field_and_features():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(OFFSETS[-1], 2))
    knots = np.quantile(features, KNOT_QUANTILES, axis=0)
    weights = rng.normal(0, 0.4, (knots[1:].size + 1, 3))
    return ChainCrf(knots, weights, rng.normal(size=(2, 2))), features


def enumerate_labellings(
    crf: ChainCrf, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    labellings = np.array(list(product([0, 1], repeat=len(features))))
    scores = labellings @ crf.emissions(features, OFFSETS)
    for i in set(range(len(features))) - set(OFFSETS):
        scores += crf.transitions[labellings[:, i - 1], labellings[:, i]]
    return labellings, np.exp(scores) / np.exp(scores).sum()


def test_marginals_match_brute_force_enumeration(field_and_features):
    crf, features = field_and_features
    labellings, probabilities = enumerate_labellings(crf, features)
    assert crf.marginals(features, OFFSETS) == pytest.approx(probabilities @ labellings)


def test_gradients_match_finite_differences(field_and_features):
    crf, features = field_and_features
    parameters = [crf.weights, crf.transitions]
    observed_index = 309

    def compute_loss() -> float:
        l2_penalty = RIDGE / 2 * sum((values**2).sum() for values in parameters)
        return l2_penalty - np.log(
            enumerate_labellings(crf, features)[1][observed_index]
        )

    labels = enumerate_labellings(crf, features)[0][observed_index]
    gradients = crf.gradients(crf.basis(features), labels, OFFSETS)
    for values, gradient in zip(parameters, gradients):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_line_features_are_independent_of_batching():
    texts = ["a b c\n \n\nA a a 1#.\na b c", *[text for _, text in EDGE_CASE_ROWS]]
    batched = extract_line_features(TextBatch(pa.array(texts)))
    per_document = [
        extract_line_features(TextBatch(pa.array([text], pa.string()))).features
        for text in texts
    ]
    assert batched.features == pytest.approx(np.concatenate(per_document))
    features_by_name = dict(zip(FEATURES, per_document[0].T.tolist()))
    assert features_by_name["is_repeated_line"] == [0, 0, 1] and features_by_name[
        "ends_with_stop"
    ] == [0, 1, 0]
    assert features_by_name["stutter_share"] == [0, 0.25, 0]
    assert features_by_name["repeated_window_share"] == [0, 0, 1 / 3]


def test_classifies_unseen_documents_and_lines(spark, chance):
    def generate_examples(count: int) -> list[tuple]:
        generators = [spoiled, prose, prose, prose]
        texts = [
            generators[i % 4](chance, chance.randint(20, 400)) for i in range(count)
        ]
        return [(i, text, min(i % 4, 1)) for i, text in enumerate(texts)]

    edge_cases = [
        (doc_id, text, label) for doc_id, text in EDGE_CASE_ROWS for label in (1, None)
    ]
    train_df = create_docs_df(
        spark, generate_examples(200) + edge_cases, quality=pa.int32()
    )
    model = fit_quality_model(train_df, train_df)

    held_out_rows = generate_examples(100)
    scored_rows = score_quality(
        create_docs_df(spark, held_out_rows, quality=pa.int32()), model
    ).collect()
    assert [int(row.score >= 0.5) for row in scored_rows] == [
        label for *_, label in held_out_rows
    ]

    noisy_text = prose(chance, 70).replace(" ", "## ")
    mixed_text = (
        f"{prose(chance, 140).replace('e', 'é', 3)}\n{noisy_text}\n{prose(chance, 140)}"
    )
    long_text = prose(chance, 280) + "\n" + "\n".join([noisy_text] * 2000)
    rows = [(1, mixed_text), (2, long_text), (3, None), (4, " \n")]
    mixed_row, long_row, *blank_rows = score_quality(
        create_docs_df(spark, rows), model
    ).collect()
    assert [
        mixed_text[line.start : line.end] for line in mixed_row.bad_lines
    ] == noisy_text.split("\n")
    assert mixed_row.score == pytest.approx(
        1 - len(noisy_text) / len(mixed_text), abs=0.05
    )
    assert (
        long_row.score < 0.1
        and [(row.score, row.n_lines) for row in blank_rows] == [(0, 0)] * 2
    )
    assert (
        kept_rows(spark, rows * 2, lambda docs_df: drop_low_quality(docs_df, model))
        == rows[:1] * 2
    )
