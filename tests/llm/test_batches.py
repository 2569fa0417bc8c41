"""Test that sliced Arrow batches give the same results as processing each text individually."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, reference_terms, prose
from wardlight.llm.batches import SLICE_BYTES, TERM_BYTES, iter_text_batches
from wardlight.llm.licenses import scan_licenses
from wardlight.llm.secrets import find_secrets


@pytest.mark.parametrize("size", [1, 30, 10**6])
@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_batch_tokenization_matches_reference(size, kind):
    texts = [text for _, text in EDGE_CASE_ROWS]
    actual = []
    for batch in iter_text_batches(pa.array(texts, kind), size):
        tokens = batch.lowered().tokens(TERM_BYTES)
        actual += pa.LargeListArray.from_arrays(
            tokens.offsets, tokens.values
        ).to_pylist()
    assert actual == [reference_terms(text) for text in texts]


@pytest.mark.parametrize("operator", [scan_licenses, find_secrets])
def test_results_are_consistent_across_batch_slices(spark, chance, operator):
    # The credential is a dummy value for this test.
    text = f"É {prose(chance, 3000)} Released under the MIT License. password=not-a-real-one"
    docs = create_docs_df(
        spark, enumerate([text] * (3 * SLICE_BYTES // len(text)))
    ).coalesce(1)
    (result,) = operator(docs).drop("doc_id").distinct().collect()
    assert all(result)
