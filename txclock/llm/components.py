"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txclock.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has long columns `a` and `b`; direction, repeats and self-links do
    not matter. Returns (node, component) for nodes with a link to another one;
    no links give an empty table. Links are rewired towards ever smaller nodes
    (large star, then small star) until each component is a star around its
    smallest node. A node's links meet only in joins and in minima, never in
    one group, so a node with very many links does not need a task of its own.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = stored(small.select("a", F.col("least").alias("b"))
                            .union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .where("a > b").distinct())
        roles = edges.select("a").union(edges.select("b").distinct())
        if roles.groupBy("a").count().where("count > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
