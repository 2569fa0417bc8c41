"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated in flat arrays; sequence ``i`` is ``offsets[i]:offsets[i + 1]``. With
two labels, a forward or backward message is a scalar: the log-odds of label 1 against label 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wardlight.llm.fitting import minimize_with_adam, sigmoid

# Each feature is expanded into a piecewise linear basis with knots at these quantiles.
KNOT_QUANTILES = (0, 0.05, 0.25, 0.5, 0.75, 0.9, 0.97, 1)
RIDGE = 1.0
STEPS, RATE = 150, 0.1

_POSITIONS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF. ``weights`` has one column each for the previous, current and next position."""

    knots: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> ChainCrf:
        """Fit the CRF by maximum a posteriori estimation with a Gaussian prior."""
        knots = np.quantile(features, KNOT_QUANTILES, axis=0)
        model = cls(knots, np.zeros((knots[1:].size + 1, 3)), np.zeros((2, 2)))
        basis = model.basis(features)
        weights = [model.weights, model.transitions]
        minimize_with_adam(
            weights, lambda: model.gradients(basis, labels, offsets), STEPS, RATE
        )
        return model

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        forward, backward = self._messages(self.emissions(features, offsets), offsets)
        return sigmoid(forward + backward)

    def basis(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept and one ramp per feature and knot interval."""
        widths = np.diff(self.knots, axis=0)
        slopes = np.divide(1, widths, out=np.zeros_like(widths), where=widths > 0)
        ramps = np.clip((features[:, None] - self.knots[:-1]) * slopes, 0, 1)
        # Center on the median to reduce collinearity between the ramps and the intercept.
        ramps -= (np.array(KNOT_QUANTILES[1:]) <= 0.5)[:, None] * (widths > 0)
        return np.column_stack(
            [np.ones(len(features)), ramps.reshape(len(features), widths.size)]
        )

    def emissions(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute label 1 emission scores from the features of each position and its neighbours."""
        batches = np.array_split(features, len(features) // _POSITIONS_PER_BATCH + 1)
        return _sum_neighbour_scores(
            np.vstack([self.basis(b) @ self.weights for b in batches]), offsets
        )

    def gradients(
        self, basis: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Return negative log posterior gradients: expected - observed counts + the L2 term."""
        emissions = _sum_neighbour_scores(basis @ self.weights, offsets)
        forward, backward = self._messages(emissions, offsets)
        positions = _positions_with_predecessor(offsets)

        residuals = np.zeros((len(labels), 3))
        residuals[:, 1] = sigmoid(forward + backward) - labels
        residuals[positions - 1, 0] = residuals[positions, 1]
        residuals[positions, 2] = residuals[positions - 1, 1]

        prev_marginals = sigmoid(forward + backward)[positions - 1]
        transition_grad = (
            -np.bincount(
                2 * labels[positions - 1] + labels[positions], minlength=4
            ).reshape(2, 2)
            * 1.0
        )
        for label, prev_probs in enumerate([1 - prev_marginals, prev_marginals]):
            log_odds = self.transitions[label, 1] - self.transitions[label, 0]
            expected_to_one = prev_probs @ sigmoid(
                log_odds + emissions[positions] + backward[positions]
            )
            transition_grad[label] += [
                prev_probs.sum() - expected_to_one,
                expected_to_one,
            ]
        return [
            basis.T @ residuals + RIDGE * self.weights,
            transition_grad + RIDGE * self.transitions,
        ]

    def _messages(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run forward-backward. Only forward messages include the current position's emission."""
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        for step in range(1, np.diff(offsets).max(initial=0)):
            is_active = last_idx - first_idx >= step
            first_idx = first_idx[is_active]
            last_idx = last_idx[is_active]
            forward[first_idx + step] += _propagate_log_odds(
                forward[first_idx + step - 1], self.transitions
            )
            next_idx = last_idx - step + 1
            next_log_odds = emissions[next_idx] + backward[next_idx]
            backward[next_idx - 1] = _propagate_log_odds(
                next_log_odds, self.transitions.T
            )
        return forward, backward


def _sum_neighbour_scores(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each position's own score and the contributions of its neighbours in the sequence."""
    prev_scores, totals, next_scores = scores.T.copy()
    positions = _positions_with_predecessor(offsets)
    totals[positions] += prev_scores[positions - 1]
    totals[positions - 1] += next_scores[positions]
    return totals


def _propagate_log_odds(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    to_zero, to_one = np.logaddexp(
        transitions[0, :, None], transitions[1, :, None] + log_odds
    )
    return to_one - to_zero


def _positions_with_predecessor(offsets: np.ndarray) -> np.ndarray:
    has_predecessor = np.ones(offsets[-1] + 1, bool)
    has_predecessor[offsets] = False
    return np.flatnonzero(has_predecessor)
