"""Connected components of a link table, computed by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyload.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links(a, b)``.

    Links are rewired to the smallest neighbour, alternately for larger and for smaller neighbours,
    until every node points at its component's smallest. The table never grows, and a node with very
    many links is reduced to one row per task before it is shuffled or joined as a splittable side.
    """
    shared_dir(links.sparkSession)
    edges = _ordered(links).checkpoint()
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select("b", F.col("least").alias("a"))
        edges = _ordered(larger)
        # every link now runs from a node to a smaller one; join each node's smaller neighbours
        least = edges.groupBy("b").agg(F.min("a").alias("least"))
        smaller = edges.join(least, "b")
        edges = _ordered(smaller.select("a", F.col("least").alias("b")).unionByName(
            least.select(F.col("b").alias("a"), F.col("least").alias("b")))).checkpoint()
    roots = edges.select(F.col("a").alias("node")).distinct()
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(roots.join(edges.select(F.col("b").alias("node")), "node", "left_anti")
                         .select("node", F.col("node").alias("component"))))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links between different nodes, with a < b."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
