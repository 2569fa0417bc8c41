"""License detection based on name mentions and template matching.

The job is a single scan with no shuffle. A vectorized prefilter on each batch restricts a
template's automaton to the documents that contain all of its mandatory words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlight.llm.batches import (
    TERM_BYTES,
    TextBatch,
    offsets_to_parent_indices,
    make_text_udf,
)
from wardlight.llm.license_templates import LICENSE_NAMES, TEMPLATES
from wardlight.llm.token_automata import TokenAutomaton

# Number of matched literal words that halves the uncertainty (1 - score) of a license detection.
UNCERTAINTY_HALF_LIFE_WORDS = 2

_SPAN_FIELDS = [("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_FINDING_TYPE = pa.struct([*_SPAN_FIELDS, ("fixed_words", pa.int64())])
RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("mentions", pa.list_(_FINDING_TYPE)),
        ("matches", pa.list_(_FINDING_TYPE)),
        ("score", pa.float64()),
    ]
)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Detect licenses, returning ``doc_id``, ``n_words``, ``mentions``, ``matches`` and ``score``.

    ``mentions`` lists all phrase matches for ``names``, and ``matches`` lists the matches for
    ``templates``, given as (label, template) pairs. Each finding has a label, a zero-based start
    word, an exclusive end and a literal word count; both lists are sorted by start and label.
    ``score`` is 0 without findings and approaches 1 as the largest literal word count grows.

    Null or empty texts have no words, and texts are never truncated. Templates that match at the
    same position are all reported. Every input row produces a result, including duplicates and
    rows with a null id. Extra columns are ignored, and empty input produces no rows.
    """
    scan_udf = make_text_udf(
        docs.sparkSession, LicenseScanner(templates, names).scan, RESULT_TYPE
    )
    return docs.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_licensed(
    docs: DataFrame,
    labels: Collection[str],
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Drop the rows of ``docs`` that mention or match any license in ``labels``.

    Null and empty texts are kept. Raises ``ValueError`` if a label has no template or name.
    """
    templates = [(label, template) for label, template in templates if label in labels]
    names = {label: name for label, name in names.items() if label in labels}
    unknown = set(labels) - {*dict(templates), *names}
    if unknown:
        raise ValueError(f"Unknown licences: {sorted(unknown)}")
    scan_udf = make_text_udf(
        docs.sparkSession, LicenseScanner(templates, names).scan, RESULT_TYPE
    )
    return docs.filter(scan_udf("text")["score"] == 0)


class LicenseScanner:
    """Matches compiled templates and names over a shared vocabulary (id 0 is out-of-vocabulary)."""

    def __init__(self, templates: Iterable[tuple[str, str]], names: Mapping[str, str]):
        self._automata = [
            (label, TokenAutomaton(template)) for label, template in templates
        ]
        phrases = {label: name.split() for label, name in names.items()}
        vocabulary = set().union(
            *phrases.values(), *[a.words for _, a in self._automata]
        )
        self._words = np.array([None, *sorted(vocabulary)], object)
        word_to_id = {word: i for i, word in enumerate(self._words)}
        self._phrases = {
            label: [word_to_id[w] for w in words] for label, words in phrases.items()
        }
        self._mandatory = [
            [word_to_id[w] for w in a.mandatory_words] for _, a in self._automata
        ]

    def scan(self, texts: TextBatch) -> pa.Array:
        """Scan a batch for licenses, returning one ``RESULT_TYPE`` struct per text."""
        tokens = texts.lowered().tokens(TERM_BYTES)
        vocab_idx = pc.index_in(tokens.values, pa.array(self._words, pa.large_string()))
        word_ids = pc.fill_null(vocab_idx, 0).to_numpy()
        results = []
        for n_words, *finding_lists in zip(
            np.diff(tokens.offsets).tolist(),
            self._mentions(word_ids, tokens.offsets),
            self._matches(word_ids, tokens.offsets),
        ):
            mentions, matches = [
                sorted(findings, key=lambda f: (f[1], f[0], f[2]))
                for findings in finding_lists
            ]
            max_fixed_words = max(
                (fixed_words for *_, fixed_words in mentions + matches), default=0
            )
            score = 1 - 0.5 ** (max_fixed_words / UNCERTAINTY_HALF_LIFE_WORDS)
            results.append((n_words, mentions, matches, score))
        return pa.array(results, RESULT_TYPE)

    def _mentions(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        mentions: list[list[tuple]] = [[] for _ in offsets[1:]]
        for label, phrase in self._phrases.items():
            starts = np.flatnonzero(
                word_ids[: max(len(word_ids) - len(phrase) + 1, 0)] == phrase[0]
            )
            for i, word_id in enumerate(phrase):
                starts = starts[word_ids[starts + i] == word_id]
            for start, text_idx in zip(
                starts, np.searchsorted(offsets, starts, side="right") - 1
            ):
                if start + len(phrase) <= offsets[text_idx + 1]:
                    local_start = int(start - offsets[text_idx])
                    mentions[text_idx].append(
                        (label, local_start, local_start + len(phrase), len(phrase))
                    )
        return mentions

    def _matches(self, word_ids: np.ndarray, offsets: np.ndarray) -> list[list[tuple]]:
        matches: list[list[tuple]] = [[] for _ in offsets[1:]]
        has_word = np.zeros((len(self._words), len(matches)), bool)
        has_word[word_ids, offsets_to_parent_indices(offsets)] = True
        for (label, automaton), mandatory_ids in zip(self._automata, self._mandatory):
            for text_idx in np.flatnonzero(has_word[mandatory_ids].all(axis=0)):
                words = self._words[
                    word_ids[offsets[text_idx] : offsets[text_idx + 1]]
                ].tolist()
                matches[text_idx] += [
                    (label, *match) for match in automaton.find(words)
                ]
        return matches
