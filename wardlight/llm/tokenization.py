"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from wardlight.llm.batches import (
    WORD_BYTES,
    TextBatch,
    lengths_to_offsets,
    offsets_to_parent_indices,
    prepare_workers,
    concat_ranges,
    iter_text_batches,
    to_string_array,
)

SEQUENCE_TOKENS = 2048
END_ID = 0
ID_TYPE = np.dtype("<u4")

# Each Python worker caches token ids for the first words it sees, up to this many bytes of words.
CACHED_WORD_BYTES = 12 * 1024 * 1024
_WORD_BATCH_SIZE = 5_000

_ASCII_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])
_CLAUSE_ENDS = np.isin(range(256), list(b".,;:!?"))
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ž]+")
# An added token of this form never contains a split point.
_MARKUP_TOKEN = re.compile(r"[<\[][^\s.,;:!?]*[>\]]")
# Byte-level vocabularies map bytes with no visible Latin-1 character to code points from U+0100.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    0x100 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with
    ``end_id``, so an empty document yields only that id. Only documents longer than ``max_tokens``
    are split. The first piece holds the remainder, so all others fill a sequence. ``piece`` is
    0-based, ``start`` is its token offset, and ``ids`` holds little-endian 32-bit integers.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(definition)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _split_into_pieces(
                    doc_ids, ids_with_eos, np.diff(offsets) + 1, max_tokens
                )
                row_offset += len(texts)

    prepare_workers(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class WordCachingEncoder:
    """A tokenizer wrapper that caches token ids per word without changing the output.

    A plain byte-level tokenizer never merges a visible character with following whitespace, or a
    letter with punctuation. Texts can be split at those boundaries and each distinct part encoded
    independently; a run of letters can go straight to the merge rules. Other tokenizers encode
    whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._can_cut = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                _MARKUP_TOKEN.fullmatch(token.content) and not token.rstrip
                for token in added_tokens
            )
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        split_offsets = self._cuts(texts)
        words = pc.dictionary_encode(to_string_array(texts.data, split_offsets))
        encoded = self._ids_of(words.dictionary).take(words.indices)
        offsets = encoded.offsets.to_numpy()[
            np.searchsorted(split_offsets, texts.offsets)
        ]
        return encoded.values.to_numpy(), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct ``words``, encoding any cache misses.

        The lookup builds its hash table from ``words``, which is smaller than the cache.
        """
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        new_ids = list(self._ask(new_words))
        all_ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), *new_ids])
        if self._can_cut and self._words.nbytes + new_words.nbytes <= CACHED_WORD_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _ask(self, words: pa.Array) -> Iterator[pa.Array]:
        for offset in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(offset, _WORD_BATCH_SIZE).to_pylist()
            yield pa.array(list(map(self._encode_word, batch)), self._ids.type)

    def _encode_word(self, word: str) -> list[int]:
        if self._can_cut and _PLAIN_WORD.fullmatch(word):
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            return [token.id for token in self._model.tokenize(byte_level_word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _cuts(self, texts: TextBatch) -> np.ndarray:
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            is_boundary[1:-1] = ~WORD_BYTES.take(data[1:]) & (data[:-1] > 0x20)
            # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three with E1 to E3.
            is_boundary[2:-1] &= data[:-2] != 0xC2
            is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
            is_boundary[1:-1] |= _CLAUSE_ENDS.take(data[1:]) & _ASCII_LETTERS.take(
                data[:-1]
            )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> WordCachingEncoder:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCachingEncoder(Tokenizer.from_str(definition))


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // max_tokens)
    doc_idx = offsets_to_parent_indices(lengths_to_offsets(counts))
    piece_idx = concat_ranges(np.zeros_like(counts), counts)
    end = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    byte_offsets = lengths_to_offsets(end - start) * ID_TYPE.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )
