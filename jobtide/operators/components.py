"""Connected components of a large, possibly very skewed graph.

Alternating star contraction: the large-star step hangs every node's larger
neighbours on its smallest neighbour, the small-star step does so with the
smaller ones.  Components shrink to stars around their smallest node in a few
steps, however long their chains are, and the edge list never grows.

Both steps are a minimum per node, partial-aggregated before the shuffle, and a
join of the edges with those minima.  The minima are written to the shared
checkpoint folder first: joined with a stored table, the edges of a node with
very many neighbours are an ordinary skewed join, which adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour, or on itself."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    least = both.groupBy("node").agg(F.min(F.least("node", "other")).alias("least")).checkpoint()
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).checkpoint()
    smaller = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)``.

    ``component`` is the smallest node that links lead to.  Repeated edges and
    edges in both directions do no harm; an edge from a node to itself names it
    as a node; edges with a null end are no links.  Runs until nothing changes.
    """
    named = edges.where("src is not null and dst is not null")
    pairs = named.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint()
    links, alone = pairs.where("a <> b"), pairs.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    found = members.unionByName(roots).unionByName(alone)
    return found.groupBy("node").agg(F.min("component").alias("component"))
