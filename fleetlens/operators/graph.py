"""Connected components by alternating star contractions.

Links are rewritten until each component is one star around its smallest node.
Every round, each node links its larger neighbours to its smallest neighbour,
then its smaller neighbours and itself to the smallest of them. A chain shrinks
by a factor each round, so the number of rounds grows with the logarithm of its
length. Rounds are written to the shared folder, which keeps the plan short and
lets a lost executor repeat only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node of ``links``; ``component`` is the
    smallest node reachable. Links with a NULL end are ignored; a node linked
    only with itself is left out."""
    edges = materialize(
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).filter("hi > lo").distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(smallest, "u").filter("v > u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(smallest, "hi").filter("lo > m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct())
        edges = materialize(small, "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of links and a sum of their hashes; equal only if nothing changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, key: str) -> DataFrame:
    """Return (node, component) where component is the smallest node id reachable.

    ``nodes`` holds one row per node id; ``edges`` holds (node, key) links: nodes
    that share a key belong together. Each key links its nodes to the smallest
    one, so a key shared by many nodes yields one link per node, not per pair.
    """
    edges = edges.select(node, key).dropna()
    first = edges.groupBy(key).agg(F.min(node).alias("_first"))
    links = edges.join(first, key).select(node, "_first")
    found = link_components(links, node, "_first").withColumnRenamed("node", node)
    return (nodes.select(node).join(found, node, "left")
            .select(node, F.coalesce("component", node).alias("component")))
