"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.corpus import stored


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has only that one, and no larger ones."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller")))).alias("e")).select("e.*")
    seen = ends.groupBy("node").agg(F.sum("smaller").alias("up"), F.min("smaller").alias("least"))
    return seen.where("up > 1 or (up = 1 and least = 0)").count() == 0


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between numbered nodes: node and component, the smallest node it is connected to.

    Large and small stars alternate: every node tells its neighbours the smallest number it knows,
    until all hang on the smallest of their component. That takes few rounds even for long chains,
    and each only joins and aggregates, so a node with any number of links is fine."""
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
