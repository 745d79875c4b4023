"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``root``.

    ``links`` has integer columns ``a`` and ``b``; repeated links, links in
    both directions and links of a node to itself are fine.  Each round ties
    the larger neighbours of every node to its smallest one, then the smaller
    neighbours likewise, which leaves stars around the smallest nodes after
    few rounds, however long the chains.  Only sums and minima meet at a node,
    so a node with very many links is no bottleneck.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")
        ).select("e.a", "e.b")
        edges = stored(edges.where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
