"""Test tokenization and packing with an exact round trip from sequences back to documents."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    create_docs_df,
    prose,
    table,
)
from wardlight.llm import tokenization
from wardlight.llm.batches import TextBatch
from wardlight.llm.packing import (
    PackingTree,
    assemble_sequences,
    best_fit,
    pack_documents,
    pack_pieces,
)


def validated_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return sequence lengths after asserting that pieces are contiguous and within capacity."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(tokenizer_dir, chance, monkeypatch, name):
    monkeypatch.setattr(tokenization, "CACHED_WORD_BYTES", 50_000)
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    encoder = tokenization.WordCachingEncoder(tokenizer)
    fragments = [*"   \n\n\t\r\x0b\x1c\x85\u00a0\u00a0\u2003\u3000é😀語1.'"]
    fragments += [*"Àíßž×,!?", "the", "'ll", "<|endoftext|>"]
    for _ in range(8):
        texts = [
            "".join(chance.choices(fragments, k=chance.randrange(30)))
            for _ in range(400)
        ]
        ids, offsets = encoder.encode(TextBatch(pa.array(texts)))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit([7, 6, 3, 2, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 6, 8], [10, 10])
    with pytest.raises(ValueError):
        best_fit([11], 10)


def test_packed_sequences_preserve_all_document_tokens(spark, tokenizer_dir, chance):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    capacity = 64
    texts = [" a" * count for count in (62, 63, 64, 127, 128)]
    texts += [prose(chance, chance.randrange(1, 60)) for _ in range(60)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    packed_df = pack_documents(create_docs_df(spark, rows), path, capacity)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    def iter_expected_pieces():
        tokenizer = Tokenizer.from_file(path)
        for doc_id, text in rows:
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            end_offsets = range(len(ids), 0, -capacity)[::-1]
            for piece_index, (start, end) in enumerate(
                zip([0, *end_offsets], end_offsets)
            ):
                yield doc_id, piece_index, start, ids[start:end]

    def read_token_ids(piece) -> list[int]:
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        return ids[piece.offset : piece.offset + piece.length].tolist()

    assert normalize_rows(
        (p.doc_id, p.piece, p.start, read_token_ids(p)) for p in pieces
    ) == normalize_rows(iter_expected_pieces())
    lengths = [sum(sequence.lengths) for sequence in sequences.values()]
    assert sorted(validated_sequence_lengths(pieces, capacity)) == sorted(lengths)


def test_merging_partial_bins_approaches_lower_bound(spark, chance):
    rows = [(i, chance.randint(1, 60)) for i in range(1500)]
    pieces_df = table(spark, rows, doc_id=pa.int64(), length=pa.int64())
    tree = PackingTree(group_size=50, fan_in=4)
    packed_rows = pack_pieces(pieces_df, 1000, tree).collect()

    assert normalize_rows(
        (row.doc_id, row.length) for row in packed_rows
    ) == normalize_rows(rows)
    # Without merging, each of the 30 groups would leave a half-empty bin.
    assert (
        len(validated_sequence_lengths(packed_rows, 1000))
        <= math.ceil(sum(n for _, n in rows) / 1000) + 4
    )
    assert normalize_rows(
        pack_pieces(pieces_df.repartition(5), 1000, tree).collect()
    ) == normalize_rows(packed_rows)


def test_packs_all_duplicate_rows_when_no_bin_fills(spark):
    pieces_df = table(spark, [(None, 60)] * 400, doc_id=pa.int64(), length=pa.int64())
    packed_rows = pack_pieces(
        pieces_df, 100, PackingTree(group_size=40, fan_in=10)
    ).collect()
    assert validated_sequence_lengths(packed_rows, 100) == [60] * 400
