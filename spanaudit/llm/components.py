"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.storage import store


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Points the neighbours of each node at its smallest one, so that paths shorten to stars.

    larger: from all neighbours, move the larger ones; else, from the smaller
    neighbours, move all and the node itself.
    """
    pairs = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else edges
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = pairs.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node of edges a, b (longs).

    Alternates two kinds of star steps until nothing changes; each round is a
    few joins over the edges, whose number never grows. An edge from a node
    to itself says nothing and nulls are not nodes.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "graph-edges")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = store(_star(_star(edges, larger=True), larger=False), "graph-edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
