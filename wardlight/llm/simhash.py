"""Near-duplicate detection using SimHash and exact search in distributed vantage-point trees.

1. Fingerprint each text in a single scan. The search never touches the texts.
2. Aggregate identical fingerprints, so any number of duplicates becomes one point.
3. Build the upper levels of each tree iteratively. Hash-partition each oversized shard into blocks,
   build a subtree from one block, and route all blocks through it in parallel.
4. Once a shard fits in a task, finish its tree in memory and emit a spanning forest of its similar
   pairs instead of every pair. Connected components then merge the forests of overlapping shards.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardlight.llm import vantage_trees
from wardlight.llm.batches import TextBatch, make_text_udf
from wardlight.llm.columns import filter_by_row_keys, row_key
from wardlight.operators.graph import connected_components
from wardlight.operators.joins import lookup_join
from wardlight.session import ship_package, get_shuffle_partitions, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TREES = 2
# Fingerprints per block, which bounds how much of one shard a task holds in memory.
SHARD_SIZE = 100_000
# Target child shard size as a fraction of a block, and the approximate fan-out limit per pass.
TARGET_FILL, MAX_FAN_OUT = 0.75, 512

# Text chunk size, small enough that a chunk's word count fits in 16 bits.
_PART_BYTES = 100_000
_WORD_END = re.compile(rb"\s|\Z")
_MEMBER_SCHEMA = "tree int, shard string, fingerprint long"


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each ``doc_id`` and ``row_key`` with its 64-bit SimHash ``fingerprint`` as a long.

    A bit is set if it is set in more than half the XXH64 hashes of the text's shingles, counting
    duplicates. A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace, with
    A-Z lowercased, and joined by spaces. A shorter text is a single shingle, and a text without
    words has fingerprint 0.
    """

    def fingerprint_batch(texts: TextBatch) -> pa.Array:
        values = [_fingerprint(texts[i], shingle_words) for i in range(len(texts))]
        return pa.array(np.frombuffer(b"".join(values), "<i8"))

    fingerprint_udf = make_text_udf(docs.sparkSession, fingerprint_batch, pa.int64())
    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    return keyed.select(
        "doc_id", "row_key", fingerprint_udf("text").alias("fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the ``fingerprints`` of ``docs`` with their connected components of near-duplicates.

    ``component_id`` is the component's smallest ``doc_id``, and is null only if all its ids are.
    ``component_size`` is its row count. ``is_first`` marks the row with that id; if several texts
    share the id, the smallest ``row_key`` breaks the tie.

    Texts without words, including nulls, are duplicates of each other, and long texts are never
    truncated. Every input row produces an output row, and duplicate rows get identical results.
    Extra columns are ignored, and empty input returns no rows.
    """
    rows = materialize(fingerprints(docs, shingle_words), "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    points = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    points = materialize(points, "distinct-fingerprints")

    components = group_similar_fingerprints(points, max_distance, shard_size)
    points = points.join(components, "fingerprint", "left")
    points = materialize(
        points.withColumn("group", coalesce("group", "fingerprint")), "groups"
    )
    groups = points.groupBy("group").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    membership = lookup_join(points.select("fingerprint", "group"), groups, ["group"])
    return lookup_join(rows, membership, ["fingerprint"]).select(
        *rows.columns,
        col("first.doc_id").alias("component_id"),
        col("rows").alias("component_size"),
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the first row in each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = groups.filter(col("component_size") > 1).groupBy(
        "row_key", "doc_id", "is_first"
    )
    keys_to_drop = materialize(
        duplicates.count().filter(~col("is_first") | (col("count") > 1)), "surplus"
    )
    unique_docs = filter_by_row_keys(docs, keys_to_drop, keep=False)
    keys_to_restore = keys_to_drop.filter("is_first")
    if keys_to_restore.isEmpty():
        return unique_docs
    rows_to_restore = filter_by_row_keys(docs, keys_to_restore, keep=True).select(
        "doc_id", row_key().alias("row_key"), struct("*").alias("row")
    )
    return unique_docs.union(
        rows_to_restore.dropDuplicates(["doc_id", "row_key"]).select("row.*")
    )


def group_similar_fingerprints(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    trees: int = TREES,
) -> DataFrame:
    """Assign a ``group`` to each ``fingerprint`` with a neighbor within ``max_distance`` bits.

    ``points`` must hold distinct fingerprints. A group's id is its smallest member. ``shard_size``
    and ``trees`` only affect how the work is partitioned, never the result.
    """

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, members in _unpack_blocks(batches):
            metrics = vantage_trees.tree_metrics(block["tree"], trees, max_distance)
            roots = vantage_trees.find_local_roots(members, metrics, max_distance)
            has_neighbor = np.isin(roots, roots[roots != members])
            endpoints = [
                members[has_neighbor].view(np.int64),
                roots[has_neighbor].view(np.int64),
            ]
            yield pa.record_batch(endpoints, ["node", "link"])

    ship_package(points.sparkSession)
    shards = _build_overlapping_shards(points, max_distance, shard_size, trees)
    repartitioned = shards.repartition(
        get_shuffle_partitions(points.sparkSession), "tree", "shard"
    )
    components = connected_components(
        repartitioned.mapInArrow(build_spanning_forests, "node long, link long")
    )
    return components.select(
        col("node").alias("fingerprint"), col("component").alias("group")
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_votes = np.zeros(vantage_trees.BITS, np.int64)
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, vantage_trees.BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hashes
        )
    return np.packbits(bit_votes > 0).tobytes()


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in chunks to avoid holding all of its words in memory."""
    words: list[bytes] = []
    start = 0
    while start < len(text):
        end = _WORD_END.search(text, start + _PART_BYTES).start()
        if chunk_words := text[start:end].lower().split():
            words = words[max(len(words) - width + 1, 0) :] + chunk_words
            yield map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
        start = end
    if 0 < len(words) < width:
        yield [b" ".join(words)]


def _build_overlapping_shards(
    points: DataFrame, max_distance: int, shard_size: int, trees: int
) -> DataFrame:
    """Build single-block shards such that every similar pair shares at least one shard."""

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, sample in _unpack_blocks(batches):
            metrics = vantage_trees.tree_metrics(block["tree"], trees, max_distance)
            leaf_size = TARGET_FILL * len(sample) / min(block["blocks"], MAX_FAN_OUT)
            splits = pickle.dumps(vantage_trees.build_tree(sample, metrics, leaf_size))
            tree = pa.array([block["tree"]], pa.int32())
            yield pa.record_batch(
                [tree, [block["shard"]], [splits]], ["tree", "shard", "splits"]
            )

    tree = explode(sequence(lit(0), lit(trees - 1))).alias("tree")
    members = points.select(tree, lit("").alias("shard"), "fingerprint")
    leaf_shards = []
    while True:
        blocks = materialize(_split_into_blocks(members, shard_size), "shard-blocks")
        leaf_shards.append(blocks.filter(col("blocks") == 1))
        oversized = blocks.filter(col("blocks") > 1)
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaf_shards)
        samples = oversized.filter(col("block") == 0)
        subtrees = samples.mapInArrow(
            build_subtrees, "tree int, shard string, splits binary"
        )
        with_splits = lookup_join(
            oversized, materialize(subtrees, "subtrees"), ["tree", "shard"], "left"
        )
        members = materialize(
            with_splits.mapInArrow(_route_to_child_shards, _MEMBER_SCHEMA),
            "shard-members",
        )


def _split_into_blocks(members: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per ``block`` with its ``members`` and its shard's number of ``blocks``."""
    block_counts = members.groupBy("tree", "shard").agg(
        ceil(count("*") / shard_size).alias("blocks")
    )
    block = pmod(xxhash64("shard", "fingerprint"), col("blocks")).alias("block")
    return (
        lookup_join(members, block_counts, ["tree", "shard"])
        .groupBy("tree", "shard", "blocks", block)
        .agg(collect_list("fingerprint").alias("members"))
    )


def _route_to_child_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each block's fingerprints to the children of its shard."""
    for block, members in _unpack_blocks(batches):
        splits = pickle.loads(block["splits"]) if block["splits"] else {}
        children = (
            vantage_trees.route_to_leaves(members, splits)
            if splits
            else _split_by_hash(members, block)
        )
        for path, child_members in children:
            yield pa.record_batch(
                {
                    "tree": np.full(len(child_members), block["tree"], np.int32),
                    "shard": pa.repeat(f"{block['shard']}/{path}", len(child_members)),
                    "fingerprint": child_members.view(np.int64),
                }
            )


def _split_by_hash(
    members: np.ndarray, block: dict
) -> Iterator[tuple[str, np.ndarray]]:
    """Split a shard when no vantage point can. Each child excludes one of three hash buckets."""
    seed = xxhash.xxh32_intdigest(block["shard"])
    buckets = np.array(
        [xxhash.xxh32_intdigest(member.tobytes(), seed) % 3 for member in members]
    )
    for excluded_bucket in range(3):
        yield f"t{excluded_bucket}", members[buckets != excluded_bucket]


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each block's scalar fields and its members as a sorted uint64 array."""
    for batch in batches:
        for block, members in zip(
            batch.drop_columns("members").to_pylist(), batch["members"]
        ):
            yield block, np.sort(members.values.to_numpy().view(np.uint64))
