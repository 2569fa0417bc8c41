"""Vantage-point trees over 64-bit fingerprints, used by each task to search its shard.

Each node computes the Hamming distance from its fingerprints to a vantage point. By the triangle
inequality, two fingerprints within ``r`` bits of each other differ by at most ``r`` in that
distance. The inner child covers distances up to ``boundary + r`` and the outer child those above
``boundary``, so every close pair shares a child and no cross-child comparisons are needed.

The main cost is the overlap between children. It shrinks if each tree uses a subset of the bits: of
``n`` disjoint subsets, one contains at most ``r // n`` of a pair's differing bits. Two trees of
radius 1 therefore find all pairs within 3 bits and duplicate about 14% of a node's fingerprints,
compared with 29% for a single tree of radius 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BITS = 64
ALL_BITS = 2**BITS - 1

# Nodes up to this size are searched by brute force. Also the number of rows per comparison batch.
LEAF_SIZE = 256
VANTAGE_CANDIDATES = 8
SAMPLE_SIZE = 512
# Split a node only if its children retain at most this fraction of its candidate pairs.
MAX_PAIR_SHARE = 0.95


class Metric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with a search ``radius``."""

    mask: int
    radius: int


class Split(NamedTuple):
    """An internal tree node."""

    metric: Metric
    vantage: int
    boundary: int

    def children(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner and outer fingerprints; those in the overlap appear in both."""
        distances = _distances(points, np.uint64(self.vantage), self.metric)
        is_inner = distances <= self.boundary + self.metric.radius
        return points[is_inner], points[distances > self.boundary]


def tree_metrics(
    tree_index: int, num_trees: int, max_distance: int
) -> tuple[Metric, ...]:
    """Return the split metrics for one of ``num_trees`` trees, in order of preference.

    Fingerprints that match on the tree's bit subset can still be split using all bits.
    """
    mask = sum(1 << bit for bit in range(tree_index, BITS, num_trees))
    return Metric(mask, max_distance // num_trees), Metric(ALL_BITS, max_distance)


def choose_split(points: np.ndarray, metrics: tuple[Metric, ...]) -> Split | None:
    """Return the candidate split leaving the fewest pairs in a sample, or None if none helps."""
    rng = np.random.default_rng([len(points), int(points[0])])
    sample = points if len(points) <= SAMPLE_SIZE else rng.choice(points, SAMPLE_SIZE)
    # Vantage points drawn from the data isolate their own dense cluster; random ones split it.
    vantages = np.concatenate(
        [
            rng.choice(sample, 2),
            rng.integers(2**BITS, size=VANTAGE_CANDIDATES, dtype=np.uint64),
        ]
    )
    for metric in metrics:
        num_bins = BITS + 1 + metric.radius
        distances = _distances(sample, vantages[:, None], metric)
        counts = np.array([np.bincount(row, minlength=num_bins) for row in distances])
        cdf = counts.cumsum(axis=1) / len(sample)
        pair_share = cdf[:, metric.radius :] ** 2 + (1 - cdf[:, : BITS + 1]) ** 2
        best, boundary = np.unravel_index(pair_share.argmin(), pair_share.shape)
        if pair_share[best, boundary] <= MAX_PAIR_SHARE:
            return Split(metric, int(vantages[best]), int(boundary))
    return None


def build_tree(
    sample: np.ndarray, metrics: tuple[Metric, ...], leaf_size: float
) -> dict[str, Split]:
    """Build a tree from ``sample`` and return its splits keyed by path (0 = inner, 1 = outer)."""
    splits, stack = {}, [("", sample)]
    while stack:
        path, points = stack.pop()
        split = choose_split(points, metrics) if len(points) > leaf_size else None
        if split:
            splits[path] = split
            stack += zip([path + "0", path + "1"], split.children(points))
    return splits


def route_to_leaves(
    points: np.ndarray, splits: dict[str, Split]
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the path of each leaf in the tree with the fingerprints routed to it."""
    stack = [("", points)]
    while stack:
        path, node_points = stack.pop()
        if path in splits:
            stack += zip([path + "0", path + "1"], splits[path].children(node_points))
        else:
            yield path, node_points


def find_close_pairs(
    points: np.ndarray, metrics: tuple[Metric, ...], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs within ``max_distance``.

    Every pair within the radii of ``metrics`` is included, possibly more than once.
    """
    stack = [points]
    while stack:
        node = stack.pop()
        split = choose_split(node, metrics) if len(node) > LEAF_SIZE else None
        if split:
            stack += split.children(node)
            continue
        for start in range(0, len(node), LEAF_SIZE):
            batch = node[start : start + LEAF_SIZE]
            candidates = node[start:]
            i, j = np.nonzero(
                np.bitwise_count(batch[:, None] ^ candidates) <= max_distance
            )
            if len(i) > len(batch):
                yield batch[i[i < j]], candidates[j[i < j]]


def find_local_roots(
    points: np.ndarray, metrics: tuple[Metric, ...], max_distance: int
) -> np.ndarray:
    """Map each of the sorted ``points`` to the smallest point in its connected component.

    Union-find merges close pairs batch by batch to avoid materializing all pairs of a dense cluster.
    """
    parent = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while not np.array_equal(grandparents := parent[parent[nodes]], parent[nodes]):
            parent[nodes] = grandparents
        return grandparents

    for pairs in find_close_pairs(points, metrics, max_distance):
        left, right = (find_roots(np.searchsorted(points, side)) for side in pairs)
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            left, right = np.split(find_roots(np.concatenate([left, right])), 2)
    return points[find_roots(np.arange(len(points)))]


def _distances(points: np.ndarray, vantage: np.ndarray, metric: Metric) -> np.ndarray:
    return np.bitwise_count((points ^ vantage) & np.uint64(metric.mask))
