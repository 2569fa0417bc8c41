"""Statistical tests of whether strings were drawn uniformly at random from their alphabet.

The tests follow Knuth, "The Art of Computer Programming", volume 2, section 3.3.2. Each returns
a p-value, which is small if a random string of the same length would rarely look so regular.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

import numpy as np

from wardlight.llm.batches import lengths_to_offsets, offsets_to_parent_indices

# Character classes for each encoding, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (DIGITS, LOWER[:6]),
    "hex_upper": (DIGITS, UPPER[:6]),
    "base32": (UPPER, "234567"),
    "base32_lower": (LOWER, "234567"),
    "base36": (LOWER, DIGITS),
    "base36_upper": (UPPER, DIGITS),
    "base62": (LOWER, UPPER, DIGITS),
    "base64": (LOWER, UPPER, DIGITS + "+/"),
    "base64url": (LOWER, UPPER, DIGITS + "-_"),
    "mixed": (LOWER, UPPER, DIGITS + "+/-_"),
}
ENCODING_NAMES = tuple(ENCODINGS)

# Lookup table from (encoding, byte) to symbol value, or -1 if the byte is not in the alphabet.
_SYMBOL_VALUES = np.array(
    [
        ["".join(classes).find(chr(byte)) for byte in range(256)]
        for classes in ENCODINGS.values()
    ],
    np.int8,
)
_erfc = np.vectorize(math.erfc, otypes=[float])


@dataclass(frozen=True)
class RandomnessResults:
    """Per-string results: the index of the detected encoding and the p-value from each test."""

    encoding: np.ndarray
    symbol_uniformity: np.ndarray
    class_uniformity: np.ndarray
    runs: np.ndarray
    serial_correlation: np.ndarray

    @property
    def randomness(self) -> np.ndarray:
        """The combined p-value of the four tests, using Fisher's method."""
        p_values = [
            self.symbol_uniformity,
            self.class_uniformity,
            self.runs,
            self.serial_correlation,
        ]
        statistic = -2 * np.log(np.maximum(p_values, 1e-300)).sum(axis=0)
        return chi_squared_tail(statistic, 2 * len(p_values))


def run_randomness_tests(tokens: Sequence[bytes]) -> RandomnessResults:
    """Test non-empty strings, each against the smallest encoding that covers its characters."""
    lengths = np.array([len(token) for token in tokens], np.int64)
    data = np.frombuffer(b"".join(tokens), np.uint8)
    token_indices = offsets_to_parent_indices(lengths_to_offsets(lengths))
    invalid_counts = [
        np.bincount(token_indices[row[data] < 0], minlength=len(tokens))
        for row in _SYMBOL_VALUES
    ]
    if invalid_counts[-1].any():
        raise ValueError("A string holds a character that no encoding has")
    encoding = np.argmin(invalid_counts, axis=0)

    p_values = np.ones((4, len(tokens)))
    for encoding_index in np.unique(encoding):
        mask = encoding == encoding_index
        symbols = _SYMBOL_VALUES[encoding_index][data[mask[token_indices]]].astype(
            np.int64
        )
        class_sizes = np.array(
            [len(chars) for chars in ENCODINGS[ENCODING_NAMES[encoding_index]]]
        )
        classes = offsets_to_parent_indices(lengths_to_offsets(class_sizes))[symbols]
        alphabet_size = class_sizes.sum()
        p_values[:, mask] = (
            _uniformity_test(
                symbols, lengths[mask], np.full(alphabet_size, 1 / alphabet_size)
            ),
            _uniformity_test(classes, lengths[mask], class_sizes / alphabet_size),
            _runs_test(classes, lengths[mask], class_sizes / alphabet_size),
            _serial_correlation_test(symbols, lengths[mask], alphabet_size),
        )
    return RandomnessResults(encoding, *p_values)


def chi_squared_tail(statistic: np.ndarray, dof: int) -> np.ndarray:
    """Evaluate the chi-squared survival function at ``statistic`` using its finite series."""
    half_stat = np.maximum(statistic, 1e-300) / 2
    tail = _erfc(np.sqrt(half_stat)) if dof % 2 else np.zeros_like(half_stat)
    for power in np.arange(dof % 2 / 2, dof / 2):
        tail = tail + np.exp(
            power * np.log(half_stat) - half_stat - math.lgamma(power + 1)
        )
    return np.minimum(tail, 1)


def _uniformity_test(
    categories: np.ndarray, lengths: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Run Pearson's chi-squared test on each string's category counts against ``probs``."""
    flat_indices = (
        offsets_to_parent_indices(lengths_to_offsets(lengths)) * len(probs) + categories
    )
    observed = np.bincount(flat_indices, minlength=len(lengths) * len(probs)).reshape(
        len(lengths), -1
    )
    expected = np.outer(lengths, probs)
    return chi_squared_tail(
        ((observed - expected) ** 2 / expected).sum(axis=1), len(probs) - 1
    )


def _runs_test(
    classes: np.ndarray, lengths: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Test whether the number of character-class runs is consistent with a random string."""
    p_same_pair = (probs**2).sum()
    p_same_triple = (probs**3).sum()
    num_pairs = lengths - 1
    observed = _sum_over_pairs(classes[1:] == classes[:-1], lengths)
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * np.maximum(
        num_pairs - 1, 0
    ) * (p_same_triple - p_same_pair**2)
    return _two_sided_p_value(observed - num_pairs * p_same_pair, variance)


def _serial_correlation_test(
    symbols: np.ndarray, lengths: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Test for lag-1 autocorrelation in each string's symbol values."""
    z_scores = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    return _two_sided_p_value(
        _sum_over_pairs(z_scores[1:] * z_scores[:-1], lengths), lengths - 1
    )


def _sum_over_pairs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values of adjacent pairs per string, excluding pairs that cross a string boundary."""
    token_indices = offsets_to_parent_indices(lengths_to_offsets(lengths))
    return np.bincount(
        token_indices[1:],
        values * (token_indices[1:] == token_indices[:-1]),
        len(lengths),
    )


def _two_sided_p_value(deviation: np.ndarray, variance: np.ndarray) -> np.ndarray:
    return _erfc(np.abs(deviation) / np.sqrt(2 * np.maximum(variance, 1e-12)))
