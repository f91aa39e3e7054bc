"""Connected components of a graph that lives in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node (u) to the smaller (v), without loops."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v long) to (node, component): each node with the smallest node it can reach.

    Alternates two steps that point nodes at smaller ones: first every larger neighbour of a node
    at its smallest neighbour, then every smaller one.  Long chains halve in each round.  Nodes
    without edges to others don't appear; no edges give an empty result.
    """
    edges = checkpointed(_tidy(edges))
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = _tidy(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = checkpointed(_tidy(small.select("v", F.col("m").alias("u"))
                                   .unionByName(small.select(F.col("u").alias("v"), F.col("m").alias("u")))))
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
