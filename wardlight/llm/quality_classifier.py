"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on its neighbours' features and labels. The document
score is the length-weighted mean of the lines' forward-backward marginals.

Labels exist only at document level, so each line inherits its document's label for training.
Trained on single documents, the CRF would learn that labels never change. Each training chain
therefore concatenates two documents, so the model sees transitions between good and bad text.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from wardlight.llm.batches import (
    TextBatch,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    make_text_udf,
)
from wardlight.llm.chain_crf import ChainCrf
from wardlight.llm.columns import sample_labelled_docs
from wardlight.llm.line_features import FEATURES, extract_line_features

MIN_QUALITY_SCORE = 0.5
TRAINING_DOCUMENTS = 6_000
TRAINING_LINES_PER_DOCUMENT = 16

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT_TYPE = pa.struct(
    [
        ("score", pa.float64()),
        ("n_lines", pa.int64()),
        ("bad_lines", pa.list_(_SPAN_TYPE)),
    ]
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_lines: int = TRAINING_LINES_PER_DOCUMENT,
) -> ChainCrf | None:
    """Fit a CRF on the documents in ``labels`` (``doc_id``, ``quality``).

    Null labels are ignored. Samples up to ``max_documents`` documents and up to ``max_lines``
    consecutive lines from each. Features are computed on the executors, so the text is never
    collected to the driver. Returns None if the sample has no lines.
    """

    def sample_line_features(texts: TextBatch) -> pa.Array:
        lines = extract_line_features(texts)
        line_counts = np.diff(lines.offsets)
        sample_sizes = np.minimum(line_counts, max_lines)
        starts = np.array([zlib.crc32(texts[i]) for i in range(len(texts))]) % (
            line_counts - sample_sizes + 1
        )
        values = lines.features[
            concat_ranges(lines.offsets[:-1] + starts, sample_sizes)
        ]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sample_sizes) * len(FEATURES), values.ravel()
        )

    features_udf = make_text_udf(
        docs.sparkSession, sample_line_features, pa.list_(pa.float64())
    )
    sample = sample_labelled_docs(docs, labels, "quality", max_documents)
    examples = (
        sample.select("doc_id", "label", features_udf("text").alias("run"))
        .toArrow()
        .sort_by("doc_id")
    )
    examples = examples.take(np.random.default_rng(0).permutation(len(examples)))
    feature_lists = examples["run"].combine_chunks()
    features = feature_lists.flatten().to_numpy().reshape(-1, len(FEATURES))
    if not len(features):
        return None
    lengths = feature_lists.value_lengths().to_numpy() // len(FEATURES)
    chain_offsets = np.append(lengths_to_offsets(lengths)[:-1:2], len(features))
    return ChainCrf.fit(
        features, np.repeat(examples["label"].to_numpy(), lengths), chain_offsets
    )


def score_quality(docs: DataFrame, model: ChainCrf | None) -> DataFrame:
    """Return each ``doc_id`` with its ``score`` (0 to 1), ``n_lines`` and ``bad_lines``.

    The score is the expected fraction of the text in good lines. Lines without words are ignored,
    and text without words scores 0. Bad lines are spans in code points with an exclusive end. If
    ``model`` is None, every line has probability 0.5 of being good and none is flagged as bad.

    Null text has no lines, and long text is never truncated. Every row is scored, including
    duplicates and rows with a null id. Extra columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", _quality_result_column(docs, model).alias("found")
    ).select("doc_id", "found.*")


def drop_low_quality(
    docs: DataFrame, model: ChainCrf | None, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``."""
    return docs.filter(_quality_result_column(docs, model)["score"] >= min_score)


def _quality_result_column(docs: DataFrame, model: ChainCrf | None) -> Column:
    def score_batch(texts: TextBatch) -> pa.Array:
        lines = extract_line_features(texts)
        good_probs = np.full(len(lines.starts), 0.5)
        if model:
            good_probs = model.marginals(lines.features, lines.offsets)
        text_indices = offsets_to_parent_indices(lines.offsets)
        lengths = lines.ends - lines.starts
        total_lengths = np.maximum(np.bincount(text_indices, lengths, len(texts)), 1)
        scores = (
            np.bincount(text_indices, good_probs * lengths, len(texts)) / total_lengths
        )

        bad_indices = np.flatnonzero(good_probs < 0.5)
        bounds = [
            texts.code_points(text_indices[bad_indices], pos[bad_indices])
            for pos in (lines.starts, lines.ends)
        ]
        spans = pa.StructArray.from_arrays(bounds, _SPAN_TYPE.names)
        bad_lines = pa.ListArray.from_arrays(
            np.searchsorted(bad_indices, lines.offsets), spans
        )
        columns = [np.clip(scores, 0, 1), np.diff(lines.offsets), bad_lines]
        return pa.StructArray.from_arrays(columns, RESULT_TYPE.names)

    return make_text_udf(docs.sparkSession, score_batch, RESULT_TYPE)("text")
