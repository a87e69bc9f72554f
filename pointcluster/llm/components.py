"""Connected components of a graph whose edges are spread over a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``: the smallest node it is connected with.

    Each round points every node at the smallest node in its reach, first from
    larger to smallest neighbours, then among smaller ones. The rounds end when
    the edges form stars; their number grows with the logarithm of the longest
    path. A hub's edges are summed up before the shuffle and joined by key, so
    no task gathers them.
    """
    links = stored(edges.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours go to the smallest neighbour.
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.filter("a <> b").distinct()
        # Of a node's smaller neighbours, the smallest takes the others and the node.
        smallest = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest)
        links = stored(small.filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
