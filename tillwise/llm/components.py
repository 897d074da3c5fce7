"""Connected components of a graph given as a table of edges.

Alternates two steps that keep every component whole: each node links its larger
neighbours to its smallest one, then each node hands its smaller neighbours to the
smallest. The edges shrink to stars, in a number of rounds that grows with the
logarithm of the size. No node's neighbours are ever gathered in one place; each
round is stored in a folder that all executors share, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component): the smallest node reachable, for all nodes that have an edge.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats and loops
    do not matter, and rows with a null are ignored. No edges give no rows.
    """
    spark, n, before = edges.sparkSession, 0, None

    def stored(df: DataFrame) -> DataFrame:
        nonlocal n
        n += 1
        df.write.parquet(f"{folder}/round-{n}")
        return spark.read.schema("a bigint, b bigint").parquet(f"{folder}/round-{n}")

    down = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        now = down.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                down.select("b", "b").distinct())
        before = now
        both = down.union(down.select("b", "a"))
        up = both.where("b > a").join(smallest(both), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = stored(up.distinct())
        joined = up.join(smallest(up), "a")
        down = stored(joined.select("a", F.col("m").alias("b")).union(
            joined.select("b", "m")).where("a <> b").distinct())
