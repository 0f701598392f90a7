"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thalassa.session import checkpoint_root


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a, b``, in either direction) the smallest
    node it reaches: ``node, component``.

    Links are replaced by links to ever smaller nodes until each component is a
    star around its smallest node (large-star and small-star steps in turn).
    Their number never grows, and each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        """Link the larger neighbours of each node, or the others with the
        node itself, to the smallest of the node and its neighbours."""
        around = edges.union(edges.select("b", "a")) if larger else edges
        centre = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        moved = around.join(centre, "a")
        if larger:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select("b", "least").union(centre.select("a", "least")).toDF("a", "b")
        return moved.where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = edges.checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = star(star(edges, larger=True), larger=False).checkpoint()
        before, now = now, state(edges)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select("b", "b").distinct())
