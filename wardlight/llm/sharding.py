"""Sharding by exact best-fit-decreasing bin packing over the whole corpus.

Documents with identical text form a group that is never split. In descending order of size, each
group goes to the shard with the least free space that still fits it, found with a balanced tree.

Groups of equal size are interchangeable, and a shard remains the best fit until it cannot hold
another one. The packing can therefore be planned from the size histogram, which has fewer than
``sqrt(2 * bytes)`` rows because the distinct sizes sum to at most the corpus size. The plan maps
rank ranges of the sorted groups to shards; Spark ranks the groups and applies it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    unhex,
)

from wardlight.llm.balanced_tree import BalancedTree
from wardlight.llm.columns import text_or_empty
from wardlight.operators.joins import broadcast_if_small, lookup_join
from wardlight.operators.numbering import with_row_number
from wardlight.session import materialize

# Step size of the capacity search for a given shard count, as a fraction of the mean shard size.
CAPACITY_STEP = 1e-5


@dataclass
class ShardPlan:
    """Maps group ranks to shards: the range starting at ``first_ranks[i]`` is in ``shards[i]``."""

    first_ranks: list[int] = field(default_factory=list)
    shards: list[int] = field(default_factory=list)
    shard_count: int = 0


def assign_shards(
    docs: DataFrame,
    *,
    shards: int | None = None,
    capacity: int | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, ``shard`` and consecutive 0-based ``slot`` in it.

    A document's size is its UTF-8 byte length plus 1. Pass either ``capacity``, to pack into few
    shards of that size, or ``shards``, to use the smallest capacity that fits in that many shards
    and so balance their sizes. A group larger than the capacity gets its own shard. With fewer
    groups than shards, the trailing shards are empty. Within a shard, groups are ordered by text
    hash. ``carry`` lists extra columns or expressions to pass through; other columns are dropped.

    Null and empty texts form one group. Groups of equal size are assigned in hash order. Every row
    gets its own slot, including duplicates and rows with a null id. Empty input returns no rows.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    size = (octet_length(text_or_empty()).cast("long") + 1).alias("size")
    rows = docs.select(
        unhex(sha2(text_or_empty(), 256)).alias("group"),
        monotonically_increasing_id().alias("tie_breaker"),
        struct("doc_id", size, *carry).alias("row"),
    )
    rows = materialize(rows, "sized-documents")
    groups = materialize(
        rows.groupBy("group").agg(F.sum("row.size").alias("size")), "text-groups"
    )

    histogram = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    planner = plan_by_count if shards else plan_by_capacity
    plan = planner(sizes, counts, shards or capacity)

    assigned = lookup_join(rows, _assign_shards(plan, groups), ["group"])
    numbered = with_row_number(
        assigned, ["shard", "group", "row.doc_id", "tie_breaker"], "number"
    )
    shard_starts = materialize(
        numbered.groupBy("shard").agg(F.min("number").alias("first")), "shard-starts"
    )
    slot = (col("number") - col("first")).alias("slot")
    return lookup_join(numbered, broadcast_if_small(shard_starts), ["shard"]).select(
        "row.*", "shard", slot
    )


def write_shards(
    docs: DataFrame,
    path: str,
    *,
    shards: int | None = None,
    capacity: int | None = None,
) -> None:
    """Write the documents as Parquet, partitioned by shard. ``path`` must not already exist."""
    assigned = assign_shards(docs, shards=shards, capacity=capacity, carry=["text"])
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def plan_by_capacity(
    sizes: np.ndarray, counts: np.ndarray, *capacities: int
) -> ShardPlan:
    """Plan a best-fit-decreasing packing from descending group ``sizes`` and their ``counts``.

    Shards use ``capacities`` in order, and the last value applies to all remaining shards.
    """
    plan = ShardPlan()
    open_shards = BalancedTree()
    rank = 0
    for size, remaining in zip(map(int, sizes), map(int, counts)):
        while remaining:
            capacity = capacities[min(plan.shard_count, len(capacities) - 1)]
            free_space, shard = open_shards.pop_at_least((size, 0)) or (
                max(capacity, size),
                plan.shard_count,
            )
            num_assigned = min(remaining, free_space // size)
            if free_space > num_assigned * size:
                open_shards.add((free_space - num_assigned * size, shard))
            if not plan.shards or plan.shards[-1] != shard:
                plan.first_ranks.append(rank)
                plan.shards.append(shard)
            plan.shard_count = max(plan.shard_count, shard + 1)
            rank = rank + num_assigned
            remaining = remaining - num_assigned
    return plan


def plan_by_count(sizes: np.ndarray, counts: np.ndarray, shards: int) -> ShardPlan:
    """Return the plan with the smallest capacity that needs at most ``shards`` shards.

    Only as many shards as necessary get that capacity; the rest get one step less. Otherwise
    large groups could fill the first shards and leave the last ones empty.
    """
    target_size = _target_shard_size(sizes, counts, shards)
    step = 1 + int(target_size * CAPACITY_STEP)

    @cache
    def build_plan(steps: int, num_larger: int) -> ShardPlan:
        capacity = target_size + steps * step
        return plan_by_capacity(
            sizes, counts, *[capacity] * num_larger, capacity - step
        )

    def fits(steps: int, num_larger: int = shards) -> bool:
        return build_plan(steps, num_larger).shard_count <= shards

    max_steps = 1
    while not fits(max_steps):
        max_steps *= 2
    steps = bisect_left(range(max_steps), True, lo=max_steps // 2, key=fits)
    return build_plan(
        steps,
        bisect_left(
            range(shards), True, key=lambda num_larger: fits(steps, num_larger)
        ),
    )


def _target_shard_size(sizes: np.ndarray, counts: np.ndarray, shards: int) -> int:
    """Return the mean shard size, excluding oversized groups and their dedicated shards."""
    total = int(sizes @ counts)
    for size, count in zip(map(int, sizes), map(int, counts)):
        if size * shards <= total or count >= shards:
            break
        total = total - size * count
        shards = shards - count
    return max(1, -(-total // shards))


def _assign_shards(plan: ShardPlan, groups: DataFrame) -> DataFrame:
    first_ranks = np.array(plan.first_ranks, np.int64)
    shards = np.array(plan.shards, np.int32)

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        return pa.array(
            shards[np.searchsorted(first_ranks, ranks.to_numpy(), side="right") - 1]
        )

    ranked = with_row_number(groups, [desc("size"), "group"], "rank")
    return ranked.select("group", lookup_shard("rank").alias("shard"))
