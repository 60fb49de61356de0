"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, both long), where
    component is the smallest node that its edges lead to.

    Each round links every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones.  The rounds needed grow with the logarithm of the
    number of nodes.  Every round starts from a checkpoint.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        edges = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = (
            edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b")
            .unionByName(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
