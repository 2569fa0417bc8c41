"""Secret scanning with regex patterns for known credentials and statistical randomness tests.

Every long run of encoding characters is a candidate and goes through the randomness tests. Passing
them is weak evidence for a short string, because identifiers and long words often pass too. A
candidate's p-value is therefore the fraction of decoys (synthetic non-secret strings) *in its
length band* that score at least as random. The Benjamini-Hochberg procedure then sets a corpus-wide
threshold for each encoding and length band to control the false discovery rate.

The first pass aggregates the p-values into a histogram of bounded size, and the second applies the
thresholds. Neither shuffles any text.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, struct

from wardlight.llm.batches import TextBatch, make_text_udf
from wardlight.llm.randomness import ENCODING_NAMES, run_randomness_tests

# Maps each kind to (regex, minimum value length). The order breaks ties between spans with the same
# start. A span covers the whole match, and the capture group is the secret value.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"
KINDS = (*KNOWN_SECRET_PATTERNS, RANDOM_KIND)

# Minimum length of each band. Below the first, the tests cannot tell random from ordinary text.
LENGTH_BANDS = (20, 24, 32, 40, 64)
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{LENGTH_BANDS[0]},}}"
# A text that does not match this contains neither a known secret pattern nor a candidate.
PREFILTER_PATTERN = (
    rf"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{{16}}|{CANDIDATE_PATTERN}"
)

FALSE_DISCOVERY_RATE = 0.05
# A string with a lower combined p-value fails the randomness tests and is never flagged as random.
MIN_RANDOMNESS = 0.001
DECOYS_PER_BAND = 10_000

_TOKENS_PER_BATCH = 10_000

# Common words from source code and file names, used to generate the decoys.
ORDINARY_WORDS = """
    account action address application archive array builder cache change channel class client
    config connection content context control count create data default document element error event
    factory field file filter format get group handler header image index information input item
    language length list load manager message method model module name network number object of
    option output page parser path process product query read record report request resource
    response result search server service session set source state stream string system table test
    the time to type update user util value version view window with write
""".split()

SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("encoding", pa.string()),
        ("p_value", pa.float64()),
        ("value_start", pa.int64()),
    ]
)
_TRIAL_TYPE = pa.struct([("stratum", pa.int32()), ("p_value", pa.float64())])


class SecretSpan(NamedTuple):
    """A detected secret. ``encoding`` and ``p_value`` are set only for the ``random`` kind."""

    kind: str
    start: int
    end: int
    encoding: str | None
    p_value: float | None
    value_start: int


class _Candidates(NamedTuple):
    """Candidates as parallel arrays in text order. A stratum is an (encoding, length band) pair."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    stratum: np.ndarray
    p_value: np.ndarray


@dataclass(frozen=True)
class SecretScanner:
    """A calibrated scanner: sorted decoy scores per band and a p-value threshold per stratum."""

    decoys: np.ndarray
    thresholds: np.ndarray

    def spans(self, texts: TextBatch) -> list[list[SecretSpan]]:
        """Return the secret spans of each text, sorted by start offset and then kind."""
        filtered_texts = _prefilter_texts(texts)
        spans_by_text: list[list[SecretSpan]] = [[] for _ in range(len(texts))]
        for index, text in filtered_texts.items():
            spans_by_text[index] = _find_known_secrets(text)
        candidates = _score_candidates(filtered_texts, self.decoys)
        for index, start, end, stratum, p_value in zip(*candidates):
            if p_value <= self.thresholds[stratum]:
                encoding = ENCODING_NAMES[stratum // len(LENGTH_BANDS)]
                spans_by_text[index].append(
                    SecretSpan(RANDOM_KIND, start, end, encoding, p_value, start)
                )
        for index in filtered_texts:
            spans_by_text[index].sort(
                key=lambda span: (span.start, KINDS.index(span.kind))
            )
        return spans_by_text


def calibrate_scanner(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> SecretScanner:
    """Calibrate a scanner to the false discovery ``rate`` over all candidates in ``docs``.

    The collected histogram has at most one row per stratum and decoy, regardless of corpus size.
    """
    decoy_scores = decoy_randomness()

    def compute_p_values(texts: TextBatch) -> pa.Array:
        candidates = _score_candidates(_prefilter_texts(texts), decoy_scores)
        values = pa.StructArray.from_arrays(
            [candidates.stratum, candidates.p_value], _TRIAL_TYPE.names
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(candidates.text, range(len(texts) + 1)), values
        )

    p_values_udf = make_text_udf(
        docs.sparkSession, compute_p_values, pa.list_(_TRIAL_TYPE)
    )
    p_values = docs.select(p_values_udf("text").alias("trials")).select(
        inline("trials")
    )
    histograms = defaultdict(dict)
    for stratum, p_value, count in (
        p_values.groupBy("stratum", "p_value").count().collect()
    ):
        histograms[stratum][p_value] = count
    strata = range(len(ENCODING_NAMES) * len(LENGTH_BANDS))
    thresholds = [benjamini_hochberg(histograms[stratum], rate) for stratum in strata]
    return SecretScanner(decoy_scores, np.array(thresholds))


def find_secrets(docs: DataFrame, scanner: SecretScanner | None = None) -> DataFrame:
    """Return each ``doc_id`` with its ``spans``: kind, start and exclusive end in code points.

    Known patterns are always reported. Spans flagged by the randomness tests have the kind
    ``random``, an encoding and a p-value. Spans of different kinds may overlap or coincide. If
    ``scanner`` is omitted, one is calibrated on ``docs``.

    For an assignment, ``start`` points to the keyword and ``value_start`` to the assigned value.
    For the other kinds the two are equal.

    Spans with the same start are ordered by ``KINDS``. Null and empty texts have no spans, and long
    texts are never truncated. Every input row produces an output row, including duplicates and rows
    with a null id. Extra columns are ignored, and empty input returns no rows.
    """
    scanner = scanner or calibrate_scanner(docs)
    result_type = pa.list_(SPAN_TYPE)
    spans_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(scanner.spans(texts), result_type),
        result_type,
    )
    return docs.select("doc_id", spans_udf("text").alias("spans"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner | None = None,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``replacement``, keeping all rows and columns.

    Assignments keep their keyword, and overlapping values get a single replacement. ``n_chars``, if
    present, is updated to match. Rows without secrets, including null texts, are unchanged.
    """
    scanner = scanner or calibrate_scanner(docs)

    def redact_batch(texts: TextBatch) -> pa.Array:
        redacted_texts = [
            _redact_spans(texts[index].decode(), spans, replacement) if spans else None
            for index, spans in enumerate(scanner.spans(texts))
        ]
        return pa.array(redacted_texts, pa.string())

    redact_udf = make_text_udf(docs.sparkSession, redact_batch, pa.string())
    with_redacted = docs.select(
        struct("*").alias("old"), redact_udf("text").alias("new")
    )
    columns = {name: col("old")[name] for name in docs.columns}
    for name, new_value in {"text": col("new"), "n_chars": F.length("new")}.items():
        if name in columns:
            columns[name] = coalesce(
                new_value.cast(docs.schema[name].dataType), columns[name]
            )
    return with_redacted.select(*[value.alias(name) for name, value in columns.items()])


def benjamini_hochberg(counts: Mapping[float, int], rate: float) -> float:
    """Return the largest significant p-value in a p-value histogram, or 0 if there is none."""
    total = sum(counts.values())
    rank = 0
    threshold = 0.0
    for p_value in sorted(counts):
        rank += counts[p_value]
        if p_value <= rate * rank / total:
            threshold = p_value
    return threshold


@cache
def decoy_randomness() -> np.ndarray:
    """Return the sorted randomness scores of decoys generated at each band's minimum length.

    Longer non-secret strings score as less random, so the resulting p-values are conservative.
    """
    rng = random.Random(0)
    bands = [
        [_generate_decoy(rng, length) for _ in range(DECOYS_PER_BAND)]
        for length in LENGTH_BANDS
    ]
    return np.sort(
        [run_randomness_tests(decoys).randomness for decoys in bands]
    ).astype(np.float32)


def _generate_decoy(rng: random.Random, length: int) -> bytes:
    """Generate a compound word, identifier or path that occasionally contains numbers."""
    apply_case = rng.choice([str.lower, str.capitalize, str.upper])
    separator = rng.choice(["", "", "_", "-", "/"])
    text = ""
    while len(text) < length:
        is_number = rng.random() < 0.1
        text += (
            str(rng.randrange(3000))
            if is_number
            else apply_case(rng.choice(ORDINARY_WORDS))
        )
        text += separator
    return text[:length].encode()


def _prefilter_texts(texts: TextBatch) -> dict[int, str]:
    matching_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts.array, PREFILTER_PATTERN)
    )
    return {index: texts[index].decode() for index in matching_indices.to_pylist()}


def _find_known_secrets(text: str) -> list[SecretSpan]:
    return [
        SecretSpan(
            kind, *match.span(), encoding=None, p_value=None, value_start=match.start(1)
        )
        for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def _score_candidates(
    texts: Mapping[int, str], decoy_scores: np.ndarray
) -> _Candidates:
    locations, tokens = [], []
    for index, text in texts.items():
        for match in re.finditer(CANDIDATE_PATTERN, text):
            locations.append((index, *match.span()))
            tokens.append(match[0].encode())
    text, start, end = np.array(locations, np.int64).reshape(-1, 3).T
    encoding = np.zeros(len(tokens), np.int64)
    randomness = np.zeros(len(tokens))
    for offset in range(0, len(tokens), _TOKENS_PER_BATCH):
        batch_slice = slice(offset, offset + _TOKENS_PER_BATCH)
        results = run_randomness_tests(tokens[batch_slice])
        encoding[batch_slice], randomness[batch_slice] = (
            results.encoding,
            results.randomness,
        )

    band = np.searchsorted(LENGTH_BANDS, end - start, side="right") - 1
    p_value = np.ones(len(tokens))
    for band_index, band_scores in enumerate(decoy_scores):
        passed = (band == band_index) & (randomness >= MIN_RANDOMNESS)
        tail_count = len(band_scores) - np.searchsorted(band_scores, randomness[passed])
        p_value[passed] = (1 + tail_count) / (1 + len(band_scores))
    return _Candidates(text, start, end, encoding * len(LENGTH_BANDS) + band, p_value)


def _redact_spans(text: str, spans: Sequence[SecretSpan], replacement: str) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start >= cursor:
            parts += [text[cursor : span.value_start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
