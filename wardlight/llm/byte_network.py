"""A NumPy bidirectional GRU (gated recurrent unit) network that labels every byte of a window.

Each window is one column of an array of byte values, padded with ``PADDING``. Both directions are
computed in the same vectorized operations: axis 0 of a hidden state is the direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_VOCAB_SIZE = PADDING + 1


class _Step(NamedTuple):
    previous: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


class ByteNetwork(NamedTuple):
    """GRU weights. Axis 0 of ``inputs`` and ``recurrent`` is update gate, reset gate, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> ByteNetwork:
        """Create a randomly initialized network with ``hidden_size`` units per direction."""
        input_weights = rng.normal(0, 0.5, (3, 2 * _VOCAB_SIZE, hidden_size))
        input_weights[0] -= 1
        # Saturate the update gate at 0 on padding, so it contributes no state update or gradient.
        input_weights[0, PADDING::_VOCAB_SIZE] = -1000
        recurrent_weights = rng.normal(
            0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
        )
        output_weights = rng.normal(0, hidden_size**-0.5, (2, num_labels, hidden_size))
        weights = (
            input_weights,
            recurrent_weights,
            output_weights,
            np.zeros((num_labels, 1)),
        )
        return cls(*[weight.astype(np.float32) for weight in weights])

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return label probabilities with shape (label, position, window); 0 at padding."""
        return self._read_out(self._states(self._steps(windows), windows), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        steps = list(self._steps(windows))
        states = self._states(steps, windows)
        is_byte = windows != PADDING
        one_hot_targets = (np.arange(len(self.bias))[:, None, None] == labels) & is_byte
        grad_logits = (self._read_out(states, windows) - one_hot_targets) / int(
            is_byte.sum()
        )
        grad_logits = grad_logits.reshape(len(self.bias), -1)
        grad_from_outputs = (grad_logits.T @ self.outputs).reshape(states.shape)

        # Per-step gradients of the input and recurrent projections that feed the gates.
        grad_input_proj = np.empty((3, len(steps), *steps[0].state.shape), states.dtype)
        grad_recurrent_proj = np.empty_like(grad_input_proj[:, 0])
        grad_recurrent_weights = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(steps[0].state)
        for t, step in reversed(list(enumerate(steps))):
            grad_state[0] += grad_from_outputs[0, t]
            grad_state[1] += grad_from_outputs[1, -1 - t]
            grad_candidate = grad_state * step.update
            grad_candidate_preact = grad_candidate * (1 - step.candidate**2)
            grad_recurrent_proj[0] = (
                grad_candidate * (step.candidate - step.previous) * (1 - step.update)
            )
            grad_recurrent_proj[2] = grad_candidate_preact * step.reset
            grad_recurrent_proj[1] = (
                grad_recurrent_proj[2] * step.recalled * (1 - step.reset)
            )
            grad_input_proj[:2, t], grad_input_proj[2, t] = (
                grad_recurrent_proj[:2],
                grad_candidate_preact,
            )
            grad_recurrent_weights += step.previous.mT @ grad_recurrent_proj
            grad_state += (grad_recurrent_proj @ self.recurrent.mT).sum(
                axis=0
            ) - grad_candidate

        hidden_size = states.shape[-1]
        flat_indices = (
            _bidirectional_input_indices(windows)[..., None] * hidden_size
            + np.arange(hidden_size)
        ).ravel()
        grad_input_weights = [
            np.bincount(flat_indices, grad.ravel(), self.inputs[0].size)
            for grad in grad_input_proj
        ]
        grad_output_weights = grad_logits @ states.reshape(2, -1, hidden_size)
        return [
            np.reshape(grad_input_weights, self.inputs.shape),
            grad_recurrent_weights,
            grad_output_weights,
            grad_logits.sum(1)[:, None],
        ]

    def _steps(self, windows: np.ndarray) -> Iterator[_Step]:
        state = np.zeros(
            (2, windows.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for input_indices in _bidirectional_input_indices(windows):
            # This loop is the hot path, so update arrays in place.
            preactivations = self.inputs.take(input_indices, axis=1)
            recurrent_proj = state @ self.recurrent
            gates = preactivations[:2]
            candidate = preactivations[2]
            gates += recurrent_proj[:2]
            _scaled_sigmoid_inplace(gates, 1)
            candidate += gates[1] * recurrent_proj[2]
            _scaled_sigmoid_inplace(candidate, 2)
            candidate -= 1
            prev_state, state = state, candidate - state
            state *= gates[0]
            state += prev_state
            yield _Step(
                prev_state, gates[0], gates[1], recurrent_proj[2], candidate, state
            )

    def _states(self, steps: Iterator[_Step], windows: np.ndarray) -> np.ndarray:
        """Return hidden states with shape (direction, position, window, unit)."""
        states = np.empty((2, *windows.shape, self.inputs.shape[-1]), self.inputs.dtype)
        for t, step in enumerate(steps):
            states[0, t], states[1, -1 - t] = step.state
        return states

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = (self.outputs @ states.reshape(2, windows.size, -1).mT).sum(
            axis=0
        ) + self.bias
        probs = np.exp(logits - logits.max(axis=0))
        probs *= (windows != PADDING).ravel() / probs.sum(axis=0)
        return probs.reshape(-1, *windows.shape)


def _scaled_sigmoid_inplace(values: np.ndarray, scale: int) -> None:
    """Compute ``scale * sigmoid(scale * values)`` in place; a scale of 2 gives ``tanh + 1``.

    This is twice as fast as ``np.tanh``. Overflow correctly yields 0.
    """
    values *= -scale
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def _bidirectional_input_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs``, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)
