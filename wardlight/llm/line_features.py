"""Language-independent numeric features for lines of text."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow.compute as pc

from wardlight.llm.batches import (
    LINE_BYTES,
    WORD_BYTES,
    TextBatch,
    offsets_to_parent_indices,
)

# ASCII character classes. Unlisted ASCII counts as "symbol" and non-ASCII bytes count as "lower".
CHARACTER_CLASSES = {
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "digit": digits,
    "space": whitespace,
    "stop": ".?!",
    "pause": ",;:'\"()-",
    "symbol": "",
}
SHORT_WORD_BYTES = 3

FEATURES = (
    *[f"{name}_share" for name in CHARACTER_CLASSES],
    "log_bytes",
    "log_word_bytes",
    "short_word_share",
    "stutter_share",
    "distinct_word_share",
    "repeated_window_share",
    "is_repeated_line",
    "begins_upper",
    "ends_with_stop",
)

_CLASS_NAMES = list(CHARACTER_CLASSES)
_EXPLICIT_BYTE_CLASSES = {
    ord(char): i
    for i, name in enumerate(_CLASS_NAMES)
    for char in CHARACTER_CLASSES[name]
}
_DEFAULT_BYTE_CLASSES = [_CLASS_NAMES.index("symbol")] * 128 + [
    _CLASS_NAMES.index("lower")
] * 128
_BYTE_TO_CLASS = np.array(
    [
        _EXPLICIT_BYTE_CLASSES.get(byte, default)
        for byte, default in enumerate(_DEFAULT_BYTE_CLASSES)
    ],
    np.uint8,
)
# Odd 64-bit constant that mixes bits in multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LineFeatures:
    """Features of non-blank lines. The lines of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: np.ndarray


def extract_line_features(texts: TextBatch) -> LineFeatures:
    """Compute ``FEATURES`` per non-blank line. Duplicate lines and trigrams are found per text."""
    lines = texts.tokens(LINE_BYTES)
    words = texts.tokens(WORD_BYTES)
    n_lines = len(lines.starts)
    n_bytes = lines.ends - lines.starts
    word_offsets = np.searchsorted(
        words.starts, np.append(lines.starts, len(texts.data))
    )
    line_idx = offsets_to_parent_indices(word_offsets)
    n_words = np.diff(word_offsets)
    word_ids = pc.dictionary_encode(words.values).indices.to_numpy().astype(np.int64)
    line_ids = pc.dictionary_encode(lines.values).indices.to_numpy()

    def average_by_line(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_idx, values, n_lines) / np.maximum(n_words, 1)

    bin_idx = np.repeat(np.arange(n_lines) * len(_CLASS_NAMES), n_bytes)
    bin_idx += _BYTE_TO_CLASS.take(texts.data[texts.data != ord("\n")])
    class_counts = np.bincount(bin_idx, minlength=n_lines * len(_CLASS_NAMES)).reshape(
        -1, len(_CLASS_NAMES)
    )
    word_bytes = words.ends - words.starts
    line_word_keys = line_idx << 32 | word_ids
    # A sentinel keeps the indices of blank lines in bounds; those lines are dropped below.
    first_class = np.append(_BYTE_TO_CLASS[texts.data[words.starts]], 0)[
        word_offsets[:-1]
    ]
    last_class = np.append(_BYTE_TO_CLASS[texts.data[words.ends - 1]], 0)[
        word_offsets[1:] - 1
    ]
    features = np.column_stack(
        [
            class_counts / n_bytes[:, None],
            np.log(n_bytes),
            np.log1p(average_by_line(word_bytes)),
            average_by_line(word_bytes <= SHORT_WORD_BYTES),
            average_by_line(np.diff(line_word_keys, prepend=-1) == 0),
            average_by_line(np.diff(np.sort(line_word_keys), prepend=-1) != 0),
            average_by_line(
                _starts_repeated_trigram(
                    word_ids, offsets_to_parent_indices(words.offsets)
                )
            ),
            _duplicate_mask(offsets_to_parent_indices(lines.offsets) << 32 | line_ids),
            first_class == _CLASS_NAMES.index("upper"),
            last_class == _CLASS_NAMES.index("stop"),
        ]
    )
    has_words = n_words > 0
    starts = lines.starts[has_words]
    return LineFeatures(
        starts,
        lines.ends[has_words],
        np.searchsorted(starts, texts.offsets),
        features[has_words],
    )


def _starts_repeated_trigram(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words that start a trigram seen earlier in the same text."""
    starts = np.flatnonzero(text_idx[2:] == text_idx[:-2])
    hashes = text_idx[starts].astype(np.uint64)
    for offset in range(3):
        hashes = hashes * _HASH_MULTIPLIER + word_ids[starts + offset].astype(np.uint64)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[starts] = _duplicate_mask(hashes)
    return is_repeated


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_run_start = np.ones(len(keys), bool)
    is_run_start[1:] = np.diff(keys[order]) != 0
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(is_run_start))] = False
    return is_duplicate
