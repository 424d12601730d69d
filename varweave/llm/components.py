"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varweave.session import materialize


def _followed(edges: DataFrame, turn: int) -> DataFrame:
    """(node, next): each node with the first of itself and its neighbours, by id or, every other turn, by a random order.

    By id, stars around a low id close at once; the random order halves long chains, whatever their ids.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    order = (lambda name: F.xxhash64(name, F.lit(turn))) if turn % 2 else F.col
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.min_by("b", order("b")).alias("next"))
    return nearest.select("node", F.when(order("next") < order("node"), F.col("next")).otherwise(F.col("node")).alias("next"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of the edges (a, b) with the smallest node that it can reach.

    Each turn merges nodes with a neighbour and keeps the edges between merged
    nodes, until none is left; the number of turns grows with the logarithm of
    the graph's size.  Turns are written to the shared folder, and only the
    question whether edges are left reaches Spark's driver.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    found, turn = None, 0
    while found is None or not edges.isEmpty():
        followed = materialize(_followed(edges, turn), "followed")
        ends = [followed.select(F.col("node").alias(x), F.col("next").alias(f"next_{x}")) for x in ("a", "b")]
        moved = edges.join(ends[0], "a").join(ends[1], "b").select(F.greatest("next_a", "next_b").alias("a"), F.least("next_a", "next_b").alias("b"))
        edges = materialize(moved.where("a > b").distinct(), "edges")
        if found is None:
            found = followed
        else:
            later = followed.select(F.col("node").alias("next"), F.col("next").alias("after"))
            found = found.join(later, "next", "left").select("node", F.coalesce("after", "next").alias("next"))
        turn += 1
    found = materialize(found, "merged") if turn > 1 else found
    lowest = found.groupBy("next").agg(F.min("node").alias("component"))
    return found.join(lowest, "next").select("node", "component")
