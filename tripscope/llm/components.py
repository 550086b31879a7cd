"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.common import stored


def _rank(name: str):
    """A repeatable random order of vertices: chains then shrink by a constant
    share in every round, whatever the order of their names."""
    return F.struct(F.xxhash64(name).alias("h"), F.col(name).alias("v"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked vertex: ``vertex`` and the ``component``'s chosen vertex.

    Every round joins each vertex to the first of its neighbours in a random
    order and keeps only the links between the merged groups, until none are left.
    The number of rounds grows with the logarithm of the longest chain. Minima are
    aggregated before the shuffle, so a vertex with very many links is no
    bottleneck. Null ends and links of a vertex to itself are ignored.
    """
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = stored(edges, "component-links")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(_rank("b")).alias("n"))
        parents = stored(
            first.select(F.col("a").alias("vertex"), F.least(_rank("a"), F.col("n"))["v"].alias("parent")),
            "component-parents",
        )
        rounds.append(parents)
        to_a = parents.select(F.col("vertex").alias("a"), F.col("parent").alias("pa"))
        to_b = parents.select(F.col("vertex").alias("b"), F.col("parent").alias("pb"))
        merged = edges.join(to_a, "a").join(to_b, "b").where("pa <> pb")
        edges = stored(
            merged.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "component-links",
        )
    if not rounds:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    found = rounds[0].select("vertex", F.col("parent").alias("component"))
    for parents in rounds[1:]:
        step = parents.select(F.col("vertex").alias("component"), "parent")
        found = found.join(step, "component", "left").select(
            "vertex", F.coalesce("parent", "component").alias("component")
        )
    return found
