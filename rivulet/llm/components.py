"""Connected components of an edge table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from rivulet.session import store



def _attach_to_least(edges: DataFrame, small: bool) -> DataFrame:
    """Link neighbours of each node to its least neighbour: the larger ones, or (``small``) the others."""
    if small:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        near = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = near.join(least, "a")
    moved = (joined if small else joined.where("b > a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    if small:
        moved = moved.union(joined.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the least node reachable, for every node of ``edges`` (a, b: long).

    Alternates the large-star and small-star steps until all edges point at
    roots. Each step only groups and joins by node, and its result is written,
    so a lost executor costs one step. No edges give an empty result.
    """
    edges = store(edges.select("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", F.col("b").alias("root")).distinct())
        seen = state
        edges = store(_attach_to_least(_attach_to_least(edges, small=False), small=True), "links")
