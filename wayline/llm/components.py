"""Connected components of an edge table, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Each round first ties every node's larger neighbours to the smallest node it knows, then
    its smaller ones. The edge table never grows beyond its first size, and the number of rounds
    grows with the logarithm of the longest chain. Each round is checkpointed, so a lost executor costs one round.
    """
    edges = _directed(edges.select("a", "b")).checkpoint()
    state = _fingerprint(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = _directed(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        lower = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _directed(lower.unionByName(least.withColumnRenamed("least", "b"))).checkpoint()
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots)


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger node to its smaller one, without loops."""
    return (edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
