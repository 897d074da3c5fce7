"""Connected components of a graph given as a table of edges.

Two steps alternate, and each keeps every component whole: a node links its larger
neighbours to its smallest one, then it hands its smaller neighbours to the smallest.
The edges shrink to one star per component in a number of rounds that grows with the
logarithm of the longest chain. A node's neighbours are never gathered in one place;
each round is stored, so that a node with very many of them can be split between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.store import stored


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with ``least``, the smallest of ``a`` and all its neighbours."""
    least = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest-neighbours")
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that can be reached, for all nodes with an edge.

    ``edges`` has two columns ``a`` and ``b`` of one type that can be ordered. Direction,
    repeats and edges from a node to itself don't matter; edges with a NULL are ignored.
    """
    known = edges.where("a is not null and b is not null")
    alone = known.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    down = stored(known.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        now = down.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = stored(down.union(down.select("b", "a")), "edges")
        up = stored(_with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "edges")
        joined = _with_smallest(up)
        down = stored(joined.select("a", F.col("least").alias("b")).union(joined.select("b", "least")).where("a <> b").distinct(), "edges")
    stars = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(down.select("b", "b")).union(alone).groupBy("node").agg(F.min("component").alias("component"))
