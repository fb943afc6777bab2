"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch.llm.texts import saved


def _lower_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node that it knows."""
    both = edges.union(edges.select("v", "u"))
    least = _lower_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = _lower_neighbour(edges)
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected to, for each node with an edge.

    ``edges`` has the columns ``u`` and ``v``; loops and repeats are ignored. Each round is written below
    ``folder``, so no lineage builds up. The number of rounds grows with the logarithm of the longest chain,
    and a hub only takes part through minima, which are combined before the shuffle.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = saved(edges, folder, "edges")
    state = None
    for step in count():
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(
                edges.select("v", "v").distinct())
        state = now
        edges = saved(_small_star(_large_star(edges)), folder, f"edges_{step}")
