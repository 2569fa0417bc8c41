"""Language identification with a bidirectional gated recurrent network over UTF-8 bytes.

The network is trained on excerpts from a bounded sample that is roughly balanced across languages.
Inference is a single scan with no shuffle. Each text is read in full as consecutive byte windows,
so one vectorized operation can process thousands of windows regardless of document length.
Per-position probabilities are mean-pooled into document-level probabilities.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from wardlight.llm.batches import (
    LINE_BYTES,
    TextBatch,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    make_text_udf,
)
from wardlight.llm.byte_network import PADDING, ByteNetwork
from wardlight.llm.fitting import minimize_with_adam

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

TRAINING_DOCUMENTS = 8_000
EXCERPT_CHARACTERS = 500
UNITS = 12
WINDOW_BYTES = 64
STEPS, RATE, WINDOWS_PER_STEP = 300, 0.03, 64

_WINDOWS_PER_BATCH = 1024

RESULT_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("agreement", pa.float64())]
)
SPAN_TYPE = pa.struct(
    [("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. ``network`` is None if ``languages`` is empty."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def identify(self, texts: TextBatch) -> pa.Array:
        """Predict the language of each text, returning one ``RESULT_TYPE`` struct per text."""
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0, 0.0)] * len(texts), RESULT_TYPE)
        probabilities, vote_fractions = self._pool(texts)
        has_letter = pc.match_substring_regex(texts.array, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        best_idx = np.arange(len(texts)), probabilities.argmax(axis=1)
        predictions = np.where(
            has_letter, np.array(self.languages, object)[best_idx[1]], UNDETERMINED
        )
        scores = [
            np.clip(values[best_idx], 0, 1) * has_letter
            for values in (probabilities, vote_fractions)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.utf8()), *scores], RESULT_TYPE.names
        )

    def spans(self, texts: TextBatch) -> pa.Array:
        """Group each text's consecutive same-language lines into ``SPAN_TYPE`` structs."""
        lines = texts.tokens(LINE_BYTES)
        letter_line_idx = pc.indices_nonzero(
            pc.match_substring_regex(lines.values, LETTER_PATTERN)
        )
        langs = self.identify(TextBatch(lines.values.take(letter_line_idx))).field(
            "lang_pred"
        )
        text_idx = offsets_to_parent_indices(lines.offsets)[letter_line_idx]
        run_keys = text_idx << 32 | pc.dictionary_encode(langs).indices.to_numpy()
        run_bounds = np.flatnonzero(np.diff(run_keys, prepend=-1, append=-1))
        first_idx = run_bounds[:-1]
        last_idx = run_bounds[1:] - 1
        byte_bounds = (
            lines.starts[letter_line_idx][first_idx],
            lines.ends[letter_line_idx][last_idx],
        )
        char_bounds = [
            texts.code_points(text_idx[first_idx], positions)
            for positions in byte_bounds
        ]
        spans = pa.StructArray.from_arrays(
            [langs.take(first_idx), *char_bounds], fields=list(SPAN_TYPE)
        )
        offsets = np.searchsorted(text_idx[first_idx], range(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, spans)

    def _pool(self, texts: TextBatch) -> np.ndarray:
        """Return the mean probability and the byte-level vote fraction per text and language."""
        lengths = np.diff(texts.offsets)
        n_windows = -(-lengths // WINDOW_BYTES)
        text_idx = offsets_to_parent_indices(lengths_to_offsets(n_windows))
        starts = texts.offsets[text_idx] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        sums = np.zeros((2, len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _build_padded_windows(
                texts.data, starts[batch], texts.offsets[text_idx[batch] + 1]
            )
            probabilities = self.network.probabilities(windows)
            votes = (probabilities == probabilities.max(axis=0)) & (windows != PADDING)
            np.add.at(sums[0], text_idx[batch], probabilities.sum(axis=1).T)
            np.add.at(sums[1], text_idx[batch], votes.sum(axis=1).T)
        return sums / np.maximum(lengths, 1)[:, None]


def fit_language_model(
    docs: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    units: int = UNITS,
    steps: int = STEPS,
) -> LanguageModel:
    """Train a language classifier on up to ``max_documents`` rows, using one excerpt per row.

    Rows with a null ``lang`` and excerpts without letters are skipped. Increase ``units`` and
    ``steps`` when there are many languages or closely related ones.
    """
    sample = _sample_balanced_excerpts(
        docs.filter(col("lang").isNotNull()), max_documents
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    if not len(languages):
        return LanguageModel()
    texts = TextBatch(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(0)
    network = ByteNetwork.random(units, len(languages), rng)

    def compute_batch_gradients() -> list[np.ndarray]:
        text_idx = rng.integers(len(texts), size=WINDOWS_PER_STEP)
        text_starts = texts.offsets[text_idx]
        ends = texts.offsets[text_idx + 1]
        starts = rng.integers(
            text_starts, np.maximum(ends - WINDOW_BYTES, text_starts) + 1
        )
        # Truncate about a quarter of the windows to mimic the final partial window of a text.
        ends = np.minimum(
            ends, starts + rng.integers(1, 4 * WINDOW_BYTES, len(text_idx))
        )
        return network.gradients(
            _build_padded_windows(texts.data, starts, ends), labels[text_idx]
        )

    minimize_with_adam(network, compute_batch_gradients, steps, RATE)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its mean-pooled ``score`` and ``agreement`` for each row.

    ``agreement`` is the fraction of bytes labelled with the predicted language; it is low for
    mixed-language texts. Ties are broken by language name. Null texts and texts without letters get
    ``und`` with both metrics set to 0, as does every text if the model has no languages.

    Texts are never truncated. Every input row produces a result, including duplicates and rows
    with a null id. Extra columns are ignored, and empty input produces no rows.
    """
    identify_udf = make_text_udf(docs.sparkSession, model.identify, RESULT_TYPE)
    return docs.select("doc_id", identify_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Segment each document by language, returning ``doc_id`` and ``spans``.

    Byte-level predictions are pooled per line. A span covers consecutive lines with the same
    ``lang``; its start and exclusive end are code point offsets. Lines without letters never start
    or end a span.
    """
    spans_udf = make_text_udf(docs.sparkSession, model.spans, pa.list_(SPAN_TYPE))
    return docs.select("doc_id", spans_udf("text").alias("spans"))


def keep_languages(
    docs: DataFrame, model: LanguageModel, languages: Collection[str]
) -> DataFrame:
    """Filter ``docs`` to rows whose predicted language is in ``languages``.

    Include ``und`` to keep texts without letters. Raises ``ValueError`` for any other language
    that the model was not trained on.
    """
    unknown = set(languages) - {*model.languages, UNDETERMINED}
    if unknown:
        raise ValueError(f"Unknown languages: {sorted(unknown)}")
    identify_udf = make_text_udf(docs.sparkSession, model.identify, RESULT_TYPE)
    return docs.filter(identify_udf("text")["lang_pred"].isin(*languages))


def _sample_balanced_excerpts(docs: DataFrame, max_documents: int) -> pa.Table:
    """Sample up to ``max_documents`` distinct (``lang``, ``excerpt``) rows in deterministic order.

    Each language is downsampled map-side to an equal quota, so a dominant one is not a hot key.
    """
    docs = docs.select("doc_id", "text", col("lang").cast("string"))
    counts = dict(docs.groupBy("lang").count().take(max_documents + 1))
    if len(counts) > max_documents:
        raise ValueError(
            f"{max_documents} documents are too few for the number of languages"
        )
    fractions = {
        lang: max_documents / len(counts) / count for lang, count in counts.items()
    }
    fraction_map = create_map(*map(lit, chain(*fractions.items()))).cast(
        "map<string,double>"
    )
    row_hash = pmod(xxhash64("doc_id", "text"), lit(2**32))
    start = row_hash % greatest(length("text") - EXCERPT_CHARACTERS + 1, lit(1)) + 1
    excerpts = docs.filter(row_hash / 2**32 < fraction_map[col("lang")]).select(
        "lang",
        substring("text", start.cast("int"), EXCERPT_CHARACTERS).alias("excerpt"),
    )
    excerpts = excerpts.distinct().filter(col("excerpt").rlike(LETTER_PATTERN))
    return (
        excerpts.orderBy(xxhash64("excerpt"), "excerpt", "lang")
        .limit(max_documents)
        .toArrow()
    )


def _build_padded_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a matrix with one byte window per column, padding positions at or past ``ends``."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
