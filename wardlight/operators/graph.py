"""Graph connectivity for nodes connected by shared links, such as an address.

The input is a bipartite membership table with ``node`` and ``link`` columns. Nodes that share a link
are never expanded into pairs: values are aggregated per link and joined back, so the cost scales
with the number of memberships, even for high-degree links. Every step is checkpointed.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from wardlight.operators.joins import broadcast_if_small, lookup_join
from wardlight.session import checkpoint

# Hops between checkpoints of the visited nodes, to keep the query plan small on long chains.
STEPS_PER_PLAN = 16


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest node in it) and component ``size``.

    Null links create no edges. The graph is contracted iteratively, as in Boruvka's algorithm:
    nodes merge along hash-selected edges, which removes a constant fraction of them in expectation
    for both stars and chains. The number of iterations is therefore logarithmic, and each runs on
    a smaller graph than the last.
    """
    memberships = checkpoint(memberships.select("node", "link").distinct())
    linked = memberships.filter(col("link").isNotNull())
    hubs = linked.groupBy("link").agg(F.min("node").alias("other"))
    edges = _simplify_edges(lookup_join(linked, hubs, ["link"]))

    mappings = []
    while not edges.isEmpty():
        mappings.append(checkpoint(_contraction_labels(edges, seed=len(mappings))))
        edges = _simplify_edges(
            _relabel(_relabel(edges, "node", mappings[-1]), "other", mappings[-1])
        )

    labelled = memberships.select("node", col("node").alias("label")).distinct()
    if mappings:
        # Later mappings are smaller, so resolve them first.
        resolved = mappings.pop()
        for mapping in reversed(mappings):
            resolved = _relabel(mapping, "label", resolved)
        labelled = checkpoint(_relabel(labelled, "label", resolved))
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labelled, components, ["label"]).drop("label")


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Runs a multi-source breadth-first search, breaking ties by smallest source. Memberships are
    checkpointed up front, excluding single-node links. Each hop writes only the links and nodes it
    reaches, and avoids shuffling memberships while the frontier is small enough to broadcast.
    """
    frontier = checkpoint(
        sources.select("node", col("node").alias("source")).distinct()
    )
    memberships = checkpoint(memberships.select("node", "link").distinct())
    shared_links = memberships.groupBy("link").count().filter(col("count") > 1)
    memberships = checkpoint(
        lookup_join(memberships, shared_links, ["link"], "left_semi")
    )

    def expand_frontier(current: DataFrame, previous: DataFrame) -> DataFrame:
        """Advance one step. The graph is bipartite, so neighbours are new or in ``previous``."""
        (from_col, _), (to_col, _) = current.columns, previous.columns
        neighbours = lookup_join(memberships, broadcast_if_small(current), [from_col])
        min_sources = neighbours.groupBy(to_col).agg(F.min("source").alias("source"))
        return checkpoint(min_sources.join(previous, to_col, "left_anti"))

    links = memberships.join(frontier, "node").select("link", "source").limit(0)
    visited = frontier.withColumn("hops", lit(0))
    for hops in count(1):
        links = expand_frontier(frontier, links)
        frontier = expand_frontier(links, frontier)
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier.withColumn("hops", lit(hops)))
        if hops % STEPS_PER_PLAN == 0:
            visited = checkpoint(visited)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops, normalize edge direction and deduplicate."""
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return checkpoint(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )


def _contraction_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return the ``label`` that each non-isolated node is contracted into.

    Each node picks its lowest-hash neighbour, then follows that neighbour's own pick if its hash
    is lower still. This makes all nodes around a hub converge on one label.
    """

    def priority(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("name")
        )

    symmetric_edges = edges.union(edges.select("other", "node"))
    picks = symmetric_edges.groupBy("node").agg(
        min_by("other", priority("other")).alias("pick")
    )
    two_hop_picks = lookup_join(picks, picks.toDF("pick", "next_pick"), ["pick"])
    pick_if_lower = when(priority("pick") <= priority("next_pick"), col("pick"))
    return two_hop_picks.select(
        "node", pick_if_lower.otherwise(col("next_pick")).alias("label")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmapped nodes unchanged."""
    labels = mapping.select(col("node").alias(column), col("label").alias("_label"))
    joined = lookup_join(df, labels, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
