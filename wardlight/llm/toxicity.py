"""Detect toxic passages as maximal-scoring segments of token log-odds.

Training uses Spark to count words and stems in a bounded sample of labelled documents. Those that
are significantly more frequent in toxic documents get their own log-odds, smoothed by a Dirichlet
prior; all other tokens share one slightly negative value. Scoring is a single scan with no shuffle.
It finds every maximal segment of a text and tests it against an extreme-value distribution fitted
to the clean documents, so long texts are not flagged just for having more chance matches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
)

from wardlight.llm.batches import TERM_BYTES, TextBatch, make_text_udf
from wardlight.llm.columns import TERM_PATTERN, sample_labelled_docs
from wardlight.llm.fitting import sigmoid
from wardlight.llm.segments import Gumbel, Segment, maximal_segments
from wardlight.operators.nested import with_computed
from wardlight.session import cached

REJECT_THRESHOLD = 0.7
TRAINING_DOCUMENTS = 10_000
PASSAGE_P_VALUE = 0.05

# Dirichlet pseudocount per stem, split between the classes in proportion to their token counts.
PRIOR_COUNT = 1.0
# A stem must be about 12x as frequent in toxic text. Lower ratios may reflect topic or language.
MIN_LOG_ODDS = 2.5
STEM_LENGTHS = range(3, 11)
# End-of-word marker appended to each word, so a stem can also match one exact word.
WORD_END = " "

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
RESULT_TYPE = pa.struct(
    [("score", pa.float64()), ("passages", pa.list_(_PASSAGE_TYPE))]
)
_CALIBRATION_TYPE = pa.struct(
    [("length", pa.int64()), ("scores", pa.list_(pa.float64()))]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, a clean-text null distribution and logistic calibration parameters.

    No stem in ``log_odds`` is a prefix of another. The default model scores every text as 0.
    """

    log_odds: Mapping[str, float] = field(default_factory=dict)
    other_log_odds: float = 0.0
    chance: Gumbel = Gumbel()
    intercept: float = -math.inf
    slope: float = 0.0

    def assess(self, texts: TextBatch) -> pa.Array:
        """Score a batch, returning one ``RESULT_TYPE`` value per text."""
        tokens = texts.tokens(TERM_BYTES)
        lengths = np.diff(tokens.offsets)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in lengths]
        for i, segments in self.segments(tokens.values, tokens.offsets).items():
            evidence[i] = self.chance.evidence([s.score for s in segments], lengths[i])
            for start, end, score in segments:
                p_value = self.chance.p_value(score, lengths[i])
                if p_value <= PASSAGE_P_VALUE:
                    offset = tokens.offsets[i]
                    span = np.array(
                        [tokens.starts[offset + start], tokens.ends[offset + end - 1]]
                    )
                    passages[i].append((*texts.code_points(i, span), score, p_value))
        scores = sigmoid(self.intercept + self.slope * np.log1p(evidence))
        return pa.array(zip(scores, passages), RESULT_TYPE)

    def segments(
        self, words: pa.Array, offsets: np.ndarray
    ) -> dict[int, list[Segment]]:
        """Return the maximal segments of each text that has any; ``offsets`` delimits the texts."""
        encoded = pc.dictionary_encode(words)
        suffix, sep = pa.array([WORD_END, ""], words.type)
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(encoded.dictionary), suffix, sep
        )
        stems = pa.array(list(self.log_odds), words.type)
        stem_indices = np.full(len(terminated), -1)
        for length in {len(stem) for stem in self.log_odds}:
            matches = pc.index_in(pc.utf8_slice_codeunits(terminated, 0, length), stems)
            stem_indices = np.maximum(
                stem_indices, pc.fill_null(matches, -1).to_numpy()
            )
        stem_scores = np.array([*self.log_odds.values(), self.other_log_odds])
        scores = stem_scores[stem_indices][encoded.indices.to_numpy()]
        candidates = np.unique(
            np.searchsorted(offsets, np.flatnonzero(scores > 0), side="right") - 1
        )
        return {
            i: maximal_segments(scores[offsets[i] : offsets[i + 1]])
            for i in candidates.tolist()
        }


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` documents in ``labels`` (``doc_id``, ``toxic``).

    Null labels are ignored. If either class is missing or no stem discriminates between them, the
    model flags nothing as toxic.
    """
    # The sample is bounded, so it needs far fewer partitions than the full corpus.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    with cached(
        sample_labelled_docs(docs, labels, "toxic", max_documents).coalesce(cores)
    ) as sample:
        with cached(_word_counts(sample).coalesce(cores)) as word_counts:
            model = _fit_log_odds(word_counts)
        return _calibrate(model, sample) if model.log_odds else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with its toxicity probability (``score``) and toxic ``passages``.

    A passage has a start and exclusive end in code points, its log-odds and its p-value. Texts
    with no toxic tokens, including empty texts, get the model's minimum score.

    Null text is treated as empty, and long texts are never truncated. A passage is not extended by
    words that leave its score unchanged. Every row gets a result, including duplicates and rows
    with a null id. Extra columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _toxicity_column(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` with a toxicity score below ``threshold``."""
    return docs.filter(_toxicity_column(docs, model)["score"] < threshold)


def choose_stems(gains: Mapping[str, float]) -> list[str]:
    """Select the prefix-free set of stems with the highest total gain.

    A stem replaces the longer stems it prefixes only if its gain exceeds their combined gain.
    """
    child_gain: dict[str, float] = defaultdict(float)
    child_stems: dict[str, list[str]] = defaultdict(list)
    for stem in sorted(gains, key=lambda stem: (-len(stem), stem)):
        parent = next(
            (stem[:n] for n in reversed(range(len(stem))) if stem[:n] in gains), ""
        )
        child_stems[parent] += (
            [stem] if gains[stem] > child_gain[stem] else child_stems[stem]
        )
        child_gain[parent] += max(gains[stem], child_gain[stem])
    return sorted(child_stems[""])


def _toxicity_column(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(docs.sparkSession, model.assess, RESULT_TYPE)("text")


def _word_counts(sample: DataFrame) -> DataFrame:
    """Count the distinct contexts of each ``word`` in ``toxic`` and ``clean`` text.

    Counting contexts instead of occurrences prevents duplicate documents and repeated lines from
    being treated as independent evidence.
    """
    tokens = regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0)
    words = with_computed(sample, word=tokens).select(
        "label",
        "word",
        array_prepend("word", "").alias("before"),
        F.slice("word", 2, size("word")).alias("after"),
    )
    trigrams = words.select("label", inline(arrays_zip("before", "word", "after")))
    contexts = (
        trigrams.select("label", "word", F.hash("before", "after")).dropna().distinct()
    )
    return contexts.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )


def _fit_log_odds(word_counts: DataFrame) -> ToxicityModel:
    n_words, n_toxic, n_clean = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel()
    toxic_prior = n_toxic / (n_toxic + n_clean)

    def log_frequency(count: Column, class_prior: float) -> Column:
        return log(count / class_prior + PRIOR_COUNT)

    def log_likelihood(count: Column, class_prior: float) -> Column:
        return count * coalesce(log(count / (class_prior * (toxic + clean))), lit(0))

    terminated = concat("word", lit(WORD_END))
    prefixes = array(
        terminated, *[left(terminated, lit(length)) for length in STEM_LENGTHS]
    )
    stems = word_counts.withColumn("stem", explode(array_distinct(prefixes))).groupBy(
        "stem"
    )
    stems = stems.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = col("toxic"), col("clean")
    # A stem's log-likelihood gain must exceed a description-length penalty of log(vocabulary size).
    gain = log_likelihood(toxic, toxic_prior) + log_likelihood(clean, 1 - toxic_prior)
    stems = stems.withColumns(
        {
            "gain": gain - math.log(n_words),
            "log_odds": log_frequency(toxic, toxic_prior)
            - log_frequency(clean, 1 - toxic_prior),
        }
    )
    candidates = stems.filter((col("gain") > 0) & (col("log_odds") >= MIN_LOG_ODDS))
    by_stem = {row.stem: row for row in candidates.collect()}
    selected = [
        by_stem[stem]
        for stem in choose_stems({s: row.gain for s, row in by_stem.items()})
    ]

    other_toxic = (
        n_toxic - sum(row.toxic for row in selected)
    ) / toxic_prior + PRIOR_COUNT
    other_clean = (n_clean - sum(row.clean for row in selected)) / (
        1 - toxic_prior
    ) + PRIOR_COUNT
    log_odds = {row.stem: row.log_odds for row in selected}
    return ToxicityModel(log_odds, math.log(other_toxic / other_clean))


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    def score_segments(texts: TextBatch) -> pa.Array:
        tokens = texts.tokens(TERM_BYTES)
        segments = model.segments(tokens.values, tokens.offsets)
        scores = [
            [segment.score for segment in segments.get(i, ())]
            for i in range(len(texts))
        ]
        return pa.array(zip(np.diff(tokens.offsets), scores), _CALIBRATION_TYPE)

    stats = make_text_udf(sample.sparkSession, score_segments, _CALIBRATION_TYPE)(
        "text"
    ).alias("trial")
    rows = sorted(sample.select("label", stats).select("label", "trial.*").collect())
    clean_rows = [row for row in rows if not row.label]
    null_distribution = Gumbel.fit(
        np.array([max(row.scores, default=0) for row in clean_rows]),
        np.array([row.length for row in clean_rows]),
        min(model.log_odds.values()),
    )
    evidence = np.array(
        [null_distribution.evidence(row.scores, row.length) for row in rows]
    )
    intercept, slope = _fit_logistic_curve(
        np.log1p(evidence), np.array([row.label for row in rows])
    )
    return replace(model, chance=null_distribution, intercept=intercept, slope=slope)


def _fit_logistic_curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method.

    Weak L2 regularization keeps them finite when the classes are perfectly separable.
    """
    features = np.column_stack([np.ones_like(values), values])
    ridge = 0.05
    weights = np.zeros(2)
    for _ in range(30):
        fitted = sigmoid(features @ weights)
        hessian = (features.T * fitted * (1 - fitted)) @ features + ridge * np.eye(2)
        weights -= np.linalg.solve(
            hessian, features.T @ (fitted - labels) + ridge * weights
        )
    return float(weights[0]), float(weights[1])
