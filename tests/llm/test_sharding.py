"""Test sharding against a reference best-fit decreasing that packs one group at a time."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, normalize_rows, create_docs_df, prose
from wardlight.llm.balanced_tree import BalancedTree
from wardlight.llm.sharding import (
    assign_shards,
    plan_by_capacity,
    plan_by_count,
    write_shards,
)


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    remaining_capacity, shards = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (remaining, shard)
            for shard, remaining in enumerate(remaining_capacity)
            if remaining >= size
        ]
        shards.append(min(candidates)[1] if candidates else len(remaining_capacity))
        if not candidates:
            remaining_capacity.append(capacity)
        remaining_capacity[shards[-1]] -= size
    return shards


def histogram(sizes: list[int]) -> list[np.ndarray]:
    return [
        values[::-1]
        for values in np.unique(np.array(sizes, np.int64), return_counts=True)
    ]


def shards_by_rank(plan, count: int) -> list[int]:
    return [
        plan.shards[bisect.bisect(plan.first_ranks, rank) - 1] for rank in range(count)
    ]


def test_tree_matches_sorted_list_and_stays_balanced(chance):
    tree, keys = BalancedTree(), list(range(2000))
    for key in keys:
        tree.add(key)
    assert tree.height <= 12
    for _ in range(5000):
        bound = chance.randrange(2200)
        index = bisect.bisect_left(keys, bound)
        assert tree.pop_at_least(bound) == (
            keys.pop(index) if index < len(keys) else None
        )
        tree.add(bound // 3)
        bisect.insort(keys, bound // 3)
    assert tree.height <= 1.45 * np.log2(len(keys) + 2)


@pytest.mark.parametrize("capacity", [1, 37, 100, 1000])
def test_plan_by_capacity_matches_reference_best_fit(chance, capacity):
    sizes = [chance.randint(1, 60) for _ in range(500)]
    plan = plan_by_capacity(*histogram(sizes), capacity)
    assert shards_by_rank(plan, len(sizes)) == reference_best_fit(sizes, capacity)


@pytest.mark.parametrize(
    "sizes, loads",
    [
        ([], []),
        ([5, 9], [5, 9]),
        ([900, *[1] * 30], [10, 10, 10, 900]),
        ([5, 5, 4, 4, 3, 3, 2, 2], [7, 7, 7, 7]),
        ([10] * 9, [20, 20, 20, 30]),
    ],
)
def test_plan_by_count_balances_shard_loads(sizes, loads):
    shards = shards_by_rank(plan_by_count(*histogram(sizes), 4), len(sizes))
    assert (
        sorted(np.bincount(np.array(shards, int), sorted(sizes, reverse=True))) == loads
    )


def test_oversized_group_is_isolated_and_other_shards_are_balanced(spark, chance):
    duplicate_text = prose(chance, 300)
    texts = [prose(chance, chance.randrange(1, 900)) for _ in range(300)] + [
        duplicate_text
    ] * 150
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    assignments = assign_shards(
        create_docs_df(spark, rows), shards=8, carry=["text"]
    ).collect()

    assert normalize_rows(
        (row.doc_id, row.text, row.size) for row in assignments
    ) == normalize_rows(
        (doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in assignments:
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.text, row.shard) for row in assignments}) == len(
        {text for _, text in rows}
    )
    assert loads.pop(0) == 150 * (len(duplicate_text) + 1) and sorted(loads) == list(
        range(1, 8)
    )
    assert max(loads.values()) < 1.002 * min(loads.values())


def test_written_shards_respect_capacity(spark, chance, tmp_path):
    rows = [(i, prose(chance, chance.randrange(5, 80))) for i in range(100)]
    write_shards(create_docs_df(spark, rows), str(tmp_path / "shards"), capacity=3000)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    loads = dict(written_df.groupBy("shard").sum("size").collect())

    assert normalize_rows(
        written_df.select("doc_id", "text").collect()
    ) == normalize_rows(rows)
    assert max(loads.values()) <= 3000
    assert len(loads) == len(
        set(reference_best_fit([len(text) + 1 for _, text in rows], 3000))
    )


@pytest.mark.parametrize("options", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_of_shards_or_capacity(spark, options):
    with pytest.raises(ValueError):
        assign_shards(create_docs_df(spark, []), **options)
