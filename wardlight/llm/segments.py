"""Maximal scoring segments of a sequence and their statistical significance.

The search follows Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring
subsequences" (1999). The statistics follow Karlin and Altschul (1990, 1993).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """The half-open range ``[start, end)`` and its total ``score``."""

    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    """A segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest earlier candidate with a smaller ``before``, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, those on either side of it.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    stack: list[_CandidateSegment] = []
    for start, before, after in zip(
        positive_idx.tolist(), prefix_sums[positive_idx], prefix_sums[positive_idx + 1]
    ):
        end, lower = start + 1, len(stack) - 1
        while True:
            while lower >= 0 and stack[lower].before >= before:
                lower = stack[lower].lower
            if lower < 0 or stack[lower].after >= after:
                break
            previous = stack[lower]
            del stack[lower:]
            start = previous.start
            before = previous.before
            lower = previous.lower
        stack.append(_CandidateSegment(start, end, before, after, lower))
    return [Segment(seg.start, seg.end, seg.after - seg.before) for seg in stack]


@dataclass(frozen=True)
class Gumbel:
    """The null distribution of the maximum segment score.

    In ``n`` positions, ``rate * n * exp(-decay * x)`` segments are expected to score ``x`` or more.
    """

    log_rate: float = 0.0
    decay: float = 1.0

    @classmethod
    def fit(
        cls, best_scores: np.ndarray, lengths: np.ndarray, min_score: float
    ) -> Gumbel:
        """Fit the distribution to the best scores of null sequences by maximum likelihood.

        A sequence without a segment is treated as censored below ``min_score``. One
        pseudo-observation with decay 1, as for exact log-odds, keeps the fit defined when no
        sequence has a segment.
        """
        excess = np.maximum(best_scores - min_score, 0)
        num_events = 1 + np.count_nonzero(best_scores)
        decays = np.geomspace(0.02, 2, 101)
        exposure = np.exp(-np.outer(decays, excess)) @ lengths + 1
        log_likelihood = num_events * np.log(decays / exposure) - decays * (
            1 + excess.sum()
        )
        best = log_likelihood.argmax()
        return cls(
            math.log(num_events / exposure[best]) + decays[best] * min_score,
            decays[best],
        )

    def p_value(self, score: float, length: int) -> float:
        """Return the null probability of a segment reaching ``score`` in ``length`` positions."""
        return -math.expm1(-math.exp(-self._surprise(score, length)))

    def evidence(self, scores: Sequence[float], length: int) -> float:
        """Return the negative log p-value of the sum of the top k scores, maximized over k."""
        if not scores:
            return 0.0
        normalized_scores = sorted(
            (self._surprise(score, length) for score in scores), reverse=True
        )
        total = normalized_scores[0]
        max_evidence = (
            total if total > 30 else -math.log(self.p_value(max(scores), length))
        )
        for count, normalized_score in enumerate(normalized_scores[1:], 2):
            total += normalized_score
            if total > count:
                log_factorials = math.lgamma(count + 1) + math.lgamma(count)
                max_evidence = max(
                    max_evidence,
                    total - (count - 1) * math.log(2 * total) + log_factorials,
                )
        return max_evidence

    def _surprise(self, score: float, length: int) -> float:
        return self.decay * score - self.log_rate - math.log(length)
