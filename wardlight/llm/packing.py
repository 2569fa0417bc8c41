"""Pack document pieces into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are finalized immediately. Underfilled bins are promoted up a tree as
indivisible items, where bins from several groups are merged and repacked until one root remains.
Each group promotes a bounded number of its least-filled bins, so task size does not grow with the
input and the tree depth is logarithmic. Only lengths are shuffled through the tree; token ids stay
in a materialized table.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlight.llm.tokenization import SEQUENCE_TOKENS, tokenize_into_pieces
from wardlight.session import ship_package, materialize

# A bin id encodes the group (high bits), the tree level and the bin's index within the group.
_LEVEL_BITS, _BIN_BITS = 6, 24


@dataclass(frozen=True)
class PackingTree:
    """Packing tree settings: group size, fan-in and the fill ratio at which a bin is full."""

    group_size: int = 16_384
    fan_in: int = 8
    full_share: float = 0.99

    def __post_init__(self):
        if not 2 <= self.fan_in <= self.group_size <= 2 ** (_BIN_BITS - 4):
            raise ValueError(
                "fan_in must lie from 2 to group_size, which may be a million at most"
            )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Run ``tokenize_into_pieces`` and assign each piece a ``sequence_id`` and ``offset``.

    Null or empty text yields a one-token piece, and long text is split without dropping tokens.
    Ties in length are broken by hash. Every row is packed, including duplicates and rows with a
    null id. Extra columns are ignored, and empty input returns no rows.
    """
    return pack_pieces(tokenize_into_pieces(docs, tokenizer_path, capacity), capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tree: PackingTree = PackingTree(),
) -> DataFrame:
    """Add a ``sequence_id`` and ``offset`` to each piece, leaving no gaps within a sequence.

    ``length`` must be between 1 and ``capacity``. Existing columns with the output names are
    replaced. The result is independent of input partitioning unless rows are heavily duplicated.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hash_cols = [
        pieces[name]
        for name, dtype in pieces.dtypes
        if dtype in ("int", "bigint", "string")
    ]
    indexed = pieces.select(
        monotonically_increasing_id().alias("item"),
        xxhash64("length", *hash_cols).alias("turn"),
        col("length").cast("long").alias("size"),
        struct("*").alias("row"),
    )
    indexed = materialize(indexed, "pieces")
    placements = _place(indexed.drop("row"), capacity, tree)
    # Build a hash join on the narrow side to avoid sorting the rows that carry token ids.
    placed = indexed.join(placements.hint("shuffle_hash"), "item")
    return placed.select("row.*", col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with ``doc_ids`` and ``lengths`` in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def best_fit(
    sizes: Sequence[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Pack items by best fit and return their bin indices, their offsets and each bin's fill."""
    bins, offsets, fills = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        if size is None or not 0 < size <= capacity:
            raise ValueError(f"A length of {size} does not lie from 1 to {capacity}")
        best_position = bisect_left(open_bins, (size, 0))
        if best_position < len(open_bins):
            _, bin_index = open_bins.pop(best_position)
        else:
            bin_index = len(fills)
            fills.append(0)
        bins.append(bin_index)
        offsets.append(fills[bin_index])
        fills[bin_index] += size
        if fills[bin_index] < capacity:
            insort(open_bins, (capacity - fills[bin_index], bin_index))
    return bins, offsets, fills


def _place(items: DataFrame, capacity: int, tree: PackingTree) -> DataFrame:
    """Return each ``item`` with its final ``bin`` and ``offset``. ``turn`` breaks ties in size."""
    num_groups = max(1, math.ceil(items.count() / tree.group_size))
    levels = [
        _pack_level(
            _assign_groups(items, num_groups, tree), 0, num_groups, capacity, tree
        )
    ]
    while num_groups > 1:
        num_groups = math.ceil(num_groups / tree.fan_in)
        promoted_bins = levels[-1].filter(col("goes_up") & (col("offset") == 0))
        items = promoted_bins.select(
            floor(col("group") / tree.fan_in).alias("group"),
            col("bin").alias("item"),
            col("bin").alias("turn"),
            col("fill").alias("size"),
        )
        levels.append(_pack_level(items, len(levels), num_groups, capacity, tree))
    return reduce(_resolve_promoted_bins, reversed(levels)).select(
        "item", "bin", "offset"
    )


def _assign_groups(items: DataFrame, num_groups: int, tree: PackingTree) -> DataFrame:
    """Group items by content hash, redistributing groups skewed by duplicates using the item id."""
    by_hash, by_item_id = (
        pmod(key, lit(num_groups)) for key in (col("turn"), xxhash64("item"))
    )
    group_sizes = items.groupBy(by_hash).count()
    skewed = [
        group
        for group, _ in group_sizes.filter(col("count") > 2 * tree.group_size).collect()
    ]
    return items.withColumn(
        "group", when(by_hash.isin(skewed), by_item_id).otherwise(by_hash)
    )


def _pack_level(
    items: DataFrame, level: int, num_groups: int, capacity: int, tree: PackingTree
) -> DataFrame:
    """Pack one level and materialize each item's ``bin``, ``offset``, ``fill`` and ``goes_up``."""
    max_promoted = tree.group_size // tree.fan_in if num_groups > 1 else 0

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("turn", "ascending")])
        bins, offsets, fills = map(
            np.array, best_fit(group["size"].to_pylist(), capacity)
        )
        is_promoted = np.zeros(len(fills), bool)
        is_promoted[np.argsort(fills, kind="stable")[:max_promoted]] = True
        is_promoted &= fills < tree.full_share * capacity
        first_bin_id = (group["group"][0].as_py() << _LEVEL_BITS | level) << _BIN_BITS
        return pa.table(
            {
                "group": group["group"],
                "item": group["item"],
                "bin": first_bin_id + bins,
                "offset": offsets,
                "fill": fills[bins],
                "goes_up": is_promoted[bins],
            }
        )

    ship_package(items.sparkSession)
    schema = "group long, item long, bin long, offset long, fill long, goes_up boolean"
    return materialize(
        items.groupBy("group").applyInArrow(pack_group, schema), "packed"
    )


def _resolve_promoted_bins(above: DataFrame, placed: DataFrame) -> DataFrame:
    """Remap items in promoted bins to their final bin and offset, using the parent level."""
    final_bins = above.select("item", "bin", "offset").toDF(
        "bin", "last_bin", "bin_offset"
    )
    updated_cols = {"bin": col("last_bin"), "offset": col("bin_offset") + col("offset")}
    remapped = (
        placed.filter("goes_up").join(final_bins, "bin").withColumns(updated_cols)
    )
    return placed.filter(~col("goes_up")).union(remapped.select(placed.columns))
