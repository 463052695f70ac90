"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstar.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``: the least node that it can reach.

    Each pass points every node at its least neighbour, follows the pointers to their
    ends by doubling, and merges what they join. At least half of the nodes that are
    left go in a pass, so even a long chain of links takes few passes. Minima combine
    before the shuffle, and joins have one row per node on one side, so that Spark can
    split a node with very many links. Every pass is checkpointed to the shared folder.
    Links from a node to itself count as a component of one; NULL ends are left out.
    """
    shared_dir(links.sparkSession)
    edges = links.select("a", "b").dropna().checkpoint()
    found = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b"))
        roots = _follow(least.select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
        found = roots if found is None else _then(found, roots).checkpoint()
        ends = roots.withColumnsRenamed({"node": "from", "root": "to"})
        edges = (edges.join(ends, edges.a == ends["from"]).select(F.col("to").alias("a"), "b")
                 .join(ends, F.col("b") == ends["from"]).select("a", F.col("to").alias("b"))
                 .filter("a != b").distinct().checkpoint())
        if edges.isEmpty():
            return found


def _then(first: DataFrame, second: DataFrame, *more: str) -> DataFrame:
    """Replace each root of ``first`` by what ``second`` gives for it, if anything."""
    next_ = second.select(F.col("node").alias("mid"), F.col("root").alias("end"))
    return (first.join(next_, first.root == next_.mid, "left")
            .select("node", F.coalesce("end", "root").alias("root"), *more))


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each pointer by the end of its chain, doubling the reach in each step."""
    pointers = pointers.checkpoint()
    while True:
        moved = _then(pointers.withColumn("old", F.col("root")), pointers.filter("node != root"), "old").checkpoint()
        pointers = moved.select("node", "root")
        if moved.filter("root != old").isEmpty():
            return pointers
