"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.session import shared_work_root


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them.

    With ``larger_only`` just the neighbours above the node move, else just those below it and
    the node itself. The minimum is a partial aggregate, and a node with very many neighbours
    stands on the join's splittable side.
    """
    if larger_only:
        pairs = edges.union(edges.select("b", "a"))
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = pairs.where("b > a")
    else:
        pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        moved = pairs.union(pairs.select("a", "a").distinct())
    return (moved.join(least, "a").where("b <> least")
            .select(F.col("least").alias("a"), "b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns node and component.

    Takes edges a and b (null ends and loops are dropped); nodes without an edge are not listed.
    Alternating large-star and small-star steps leave a star per component after a number of
    rounds that grows with the logarithm of its width. Each round is written to the shared
    checkpoint folder, so a lost executor costs one round at most.
    """
    shared_work_root(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    before = _digest(edges)
    while before[0]:
        edges = _hook(_hook(edges, larger_only=True), larger_only=False).checkpoint()
        after = _digest(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .union(edges.select("a", "a").distinct()))
