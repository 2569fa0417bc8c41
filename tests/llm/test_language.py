"""Test RNN gradients against finite differences, and language identification on unseen text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, kept_rows
from wardlight.llm.batches import TextBatch
from wardlight.llm.byte_network import PADDING, ByteNetwork
from wardlight.llm.language import (
    fit_language_model,
    identify_languages,
    keep_languages,
    language_spans,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"ka": "ka lo mi tu", "ak": "ak ol im ut", "ru": "да не по ры"}


def text(rng: random.Random, lang: str, word_count: int) -> str:
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(word_count))


def generate_examples(rng: random.Random, count: int) -> list[tuple]:
    langs = rng.choices(list(SYLLABLES), [10, 1, 1], k=count)
    return [
        (i, text(rng, lang, rng.randint(2, 200)), lang) for i, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark):
    blank_rows = [
        (doc_id, content, lang)
        for doc_id, content in EDGE_CASE_ROWS[:3]
        for lang in ("xx", None)
    ]
    rows = [
        *generate_examples(random.Random(3), 600),
        *blank_rows,
        (None, "kalo", None),
    ]
    return fit_language_model(
        create_docs_df(spark, rows, lang=pa.string()), max_documents=120, steps=120
    )


@pytest.fixture
def network() -> ByteNetwork:
    untrained = ByteNetwork.random(3, 2, np.random.default_rng(0))
    return ByteNetwork(*[weights.astype(float) for weights in untrained])


def test_gradients_match_finite_differences(network):
    windows = np.array([[1, 2, 3, 1, 0], [2, 2, 0, PADDING, PADDING]]).T
    labels = np.array([1, 0])

    def compute_loss() -> float:
        label_probs = network.probabilities(windows)[labels, :, [0, 1]].T
        return -np.log(label_probs[windows != PADDING]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        for index in np.ndindex(weights.shape):
            if weights is not network.inputs or index[1] % (PADDING + 1) in (
                0,
                1,
                2,
                3,
                PADDING,
            ):
                base_loss = compute_loss()
                weights[index] += 1e-7
                assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                    gradient[index], abs=1e-5
                )


def test_network_is_bidirectional_and_ignores_padding(network):
    def predict(*window: int) -> np.ndarray:
        return network.probabilities(np.array(window)[:, None])[0, :, 0]

    assert predict(1, 2, 3, PADDING, PADDING) == pytest.approx(
        [*predict(1, 2, 3), 0, 0]
    )
    assert predict(9, 2, 3)[1] != predict(1, 2, 3)[1] != predict(1, 2, 9)[1]


def test_identifies_language_of_unseen_documents(spark, model, chance):
    assert model.languages == ("ak", "ka", "ru")
    test_rows = generate_examples(chance, 150)
    test_rows += [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 € 😀", "und"),
        (None, "да", "ru"),
    ]
    test_rows += [
        (5, text(chance, "ka", 10_000) + " " + text(chance, "ak", 30_000), "ak")
    ]
    predictions = identify_languages(
        create_docs_df(spark, [row[:2] for row in test_rows]), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for *_, lang in test_rows]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in predictions
    )
    assert predictions[-1].agreement == pytest.approx(0.75, abs=0.02)


def test_spans_split_at_language_boundaries(spark, model, chance):
    segments = [
        (lang, "\n\n12 😀\n".join(text(chance, lang, 12) for _ in range(line_count)))
        for lang, line_count in [("ru", 3), ("ka", 1), ("ak", 400), ("ru", 2)]
    ]
    mixed_text = "\n" + "\n---\n".join(segment for _, segment in segments)
    rows = [*EDGE_CASE_ROWS[:3], (1, mixed_text), (None, mixed_text)]
    span_rows = language_spans(create_docs_df(spark, rows).coalesce(1), model).collect()
    actual = [
        [(span.lang, mixed_text[span.start : span.end]) for span in row.spans]
        for row in span_rows
    ]
    assert actual == [[], [], [], segments, segments]
    assert model.spans(TextBatch(pa.array([None, "", "1\n2"]))).to_pylist() == [
        [],
        [],
        [],
    ]


def test_filter_keeps_only_specified_languages(spark, model, chance):
    expected = [(1, None), (None, text(chance, "ru", 20))]
    rows = [*expected, (2, text(chance, "ka", 20))]
    assert (
        kept_rows(spark, rows, lambda docs: keep_languages(docs, model, ["ru", "und"]))
        == expected
    )
    with pytest.raises(ValueError, match="xx"):
        keep_languages(create_docs_df(spark, rows), model, ["xx"])
