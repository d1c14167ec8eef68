"""Connected components of a graph held as a DataFrame of edges.

Large-star and small-star steps alternate until nothing changes: the first links each
node's larger neighbours to the smallest one around it, the second its smaller neighbours
and itself. Every component ends as a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that an edge ``a, b`` touches.

    The component is its smallest node. Edges may repeat or point either way; those with a
    null end or from a node to itself link nothing. Edges stay in Spark; after each round only
    their number and a checksum reach the driver.
    """
    links = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state.n:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = cut_lineage(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(small.union(least).distinct())
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
