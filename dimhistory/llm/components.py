"""Connected components of a graph that only Spark can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) can reach, as ``node``, ``root``.

    Alternates two steps until nothing changes: every node passes its smallest neighbour on
    to its larger neighbours, then to its smaller ones. Each round shortens all paths, so the
    rounds grow with the logarithm of the longest path. Every round is checkpointed. Only
    the smallest neighbour of a node is ever gathered, so a node may have any number of links.
    """
    def step(edges: DataFrame, towards_larger: bool) -> DataFrame:
        # edges run from the larger node a to the smaller node b
        both = edges if not towards_larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = both.join(least, "a")
        if towards_larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("a", F.col("least").alias("b")))
        return moved.where("a > b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    summary = None
    while True:
        edges = step(step(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == summary:
            break
        summary = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
