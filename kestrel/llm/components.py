"""Connected components of a graph given by its links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link; a component is named by its smallest node.

    Distributed union-find by alternating star steps: each node's neighbours are hung on its smallest
    neighbour, first those above the node, then those below it, until every component is one star.  The
    number of steps grows with the logarithm of the component size.  Minima are combined before the shuffle
    and joined back, so a node with very many links is never gathered in one place.  Links with a null end
    and links of a node to itself join nothing.
    """
    edges = cut_lineage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .filter(F.col(a) != F.col(b)).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(lowest, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(below, "u")
                 .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
                 .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
                 .filter(F.col("u") != F.col("v")).distinct())
        edges = cut_lineage(small)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
