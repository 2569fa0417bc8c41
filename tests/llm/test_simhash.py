"""Test SimHash against a reference implementation, and VP-tree search against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    normalize_rows,
    create_docs_df,
    reference_words,
    prose,
    table,
)
from wardlight.llm import simhash, vantage_trees
from wardlight.llm.simhash import (
    drop_near_duplicates,
    group_similar_fingerprints,
    near_duplicate_groups,
)


def reference_fingerprint(text: str | None) -> int:
    words = reference_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(points: np.ndarray) -> set[frozenset]:
    adjacency = np.bitwise_count(points[:, None] ^ points) <= 3
    labels = np.arange(len(points))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(adjacency, labels, len(points)).min(axis=1),
            labels,
        )
        labels = labels[labels]
    return group_by_label(points.tolist(), labels.tolist())


def group_by_label(members: list, labels: list) -> set[frozenset]:
    groups = {}
    for member, label in zip(members, labels):
        groups.setdefault(label, set()).add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def generate_edge_case_points(rng, n_random: int, dense_bits: int) -> np.ndarray:
    """Generate pairs 1-5 bits apart, a long chain, a dense cluster and points sharing 32 bits."""

    def flip_bits(point: int, n_bits: int) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    points = [rng.getrandbits(64) for _ in range(n_random)]
    points += [flip_bits(point, 1 + i % 5) for i, point in enumerate(points)]
    for _ in range(40):
        points.append(flip_bits(points[-1], 3))
    points += [0, *[1 << i | 1 << j for i, j in combinations(range(dense_bits), 2)]]
    masked_points = [
        rng.getrandbits(64) | 0x5555555555555555 for _ in range(n_random // 3)
    ]
    return np.unique(
        np.array(
            [*points, *masked_points, *[point ^ 0b101010 for point in masked_points]],
            np.uint64,
        )
    )


@pytest.mark.parametrize("trees", [1, 2, 4])
def test_close_pairs_match_brute_force(chance, trees):
    points = generate_edge_case_points(chance, 1200, 30)
    i, j = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points) <= 3, 1))
    actual = {
        tuple(sorted(pair))
        for tree in range(trees)
        for endpoints in vantage_trees.find_close_pairs(
            points, vantage_trees.tree_metrics(tree, trees, 3), 3
        )
        for pair in zip(*endpoints)
    }
    assert actual == set(zip(points[i], points[j]))


def test_triangle_inequality_prunes_most_pairs_with_low_replication():
    points = np.random.default_rng(1).integers(2**64, size=50_000, dtype=np.uint64)
    splits = vantage_trees.build_tree(points, vantage_trees.tree_metrics(0, 2, 3), 500)
    leaf_sizes = np.array(
        [len(leaf) for _, leaf in vantage_trees.route_to_leaves(points, splits)]
    )
    assert leaf_sizes.max() <= 500 and leaf_sizes.sum() < 4 * len(points)
    assert (leaf_sizes**2).sum() < 0.04 * len(points) ** 2


def test_sharded_search_matches_reference_groups(spark, chance):
    points = generate_edge_case_points(chance, 500, 24)
    fingerprints_df = table(
        spark, zip(points.view(np.int64).tolist()), fingerprint=pa.int64()
    )
    grouped_rows = group_similar_fingerprints(fingerprints_df, shard_size=200).collect()
    members = [row.fingerprint % 2**64 for row in grouped_rows]
    assert group_by_label(
        members, [row.group for row in grouped_rows]
    ) == reference_groups(points)


def test_unsplittable_shard_falls_back_to_tiling(spark):
    fingerprints_df = table(spark, zip(range(8)), fingerprint=pa.int64())
    grouped_rows = group_similar_fingerprints(
        fingerprints_df, shard_size=7, trees=1
    ).collect()
    assert sorted(grouped_rows) == [(point, 0) for point in range(8)]


@pytest.mark.parametrize("part_bytes", [1, 4, 100_000])
def test_fingerprints_are_independent_of_chunk_boundaries(
    chance, monkeypatch, part_bytes
):
    monkeypatch.setattr(simhash, "_PART_BYTES", part_bytes)
    texts = [
        "".join(chance.choices("aBé  \n", k=chance.randrange(14))) for _ in range(300)
    ]
    for text in [*texts, "a " * part_bytes + "b"]:
        actual = simhash._fingerprint(text.encode(), 3)
        assert int.from_bytes(actual, "little") == reference_fingerprint(text)


def test_grouping_and_deduplication_match_reference(spark, chance):
    original = prose(chance, 3000)
    texts = [
        original + " end",
        original.upper(),
        original,
        prose(chance, 3000),
        "a b c d",
    ]
    duplicates = enumerate(["Copy"] * 30, 100)
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 1), (None, original), *duplicates]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_groups(np.unique(np.array(fingerprints, np.uint64)))

    def get_component_id(fingerprint: int) -> int | None:
        component = next(
            (component for component in components if fingerprint in component),
            {fingerprint},
        )
        doc_ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in component and i is not None
        ]
        return min(doc_ids, default=None)

    actual = near_duplicate_groups(create_docs_df(spark, rows)).collect()
    assert normalize_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == normalize_rows(
        (doc_id, fingerprint, get_component_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    )
    assert {row.doc_id for row in actual if row.component_id == 1} == {1, 2, 3, None}
    expected_rows = {
        row
        for row, fingerprint in zip(rows, fingerprints)
        if row[0] == get_component_id(fingerprint)
    }
    assert normalize_rows(
        drop_near_duplicates(create_docs_df(spark, rows)).collect()
    ) == normalize_rows(expected_rows)
