"""Property-graph analytics on a pair of DataFrames: vertices ``(id, ...)`` and
edges ``(src, dst, ...)``.

Parallel edges are kept: degrees, PageRank weights and path counts all count
them. Iterative algorithms run one join-and-aggregate per round and cut the
plan lineage with reliable checkpoints so long loops stay cheap to plan and
survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import cut_lineage


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, inDegree)`` for vertices with at least one incoming edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("inDegree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, outDegree)`` for vertices with at least one outgoing edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outDegree"))


def triplets(vertices: DataFrame, edges: DataFrame, cols=("name", "country")) -> DataFrame:
    """Every edge with selected attributes of both end vertices."""
    s = vertices.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in cols])
    d = vertices.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in cols])
    return edges.join(s, "src").join(d, "dst")


def pagerank(vertices: DataFrame, edges: DataFrame, reset: float = 0.1, iterations: int = 5,
             checkpoint_every: int = 1) -> DataFrame:
    """``(id, pagerank)`` by power iteration, rescaled so ranks sum to the vertex count.

    Each round: ``r'(v) = reset + (1 - reset) * sum over edges (s, v) of
    r(s) / outdeg(s)``. Rank of vertices without outgoing edges is lost, as
    in the classic formulation, and all vertices start at 1. Parallel edges
    are first collapsed into one weighted edge, so each round joins at most
    one row per connected vertex pair.
    """
    ids = vertices.select("id").distinct()
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
                .join(outdeg, "src")
                .select("src", "dst", (F.col("mult") / F.col("deg")).alias("w")))
    weighted = cut_lineage(weighted)
    ranks = cut_lineage(ids.select("id", F.lit(1.0).alias("pagerank")))
    for it in range(iterations):
        contrib = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id"))
                   .agg(F.sum(F.col("w") * F.col("pagerank")).alias("s")))
        ranks = (ids.join(contrib, "id", "left")
                 .select("id", (F.lit(reset) + F.lit(1 - reset) * F.coalesce("s", F.lit(0.0))).alias("pagerank")))
        if checkpoint_every and (it + 1) % checkpoint_every == 0:
            ranks = cut_lineage(ranks)
    n, t = ranks.agg(F.count(F.lit(1)), F.sum("pagerank")).first()
    scale = (n / t) if t else 0.0
    return ranks.select("id", (F.col("pagerank") * F.lit(scale)).alias("pagerank"))


def two_hop_paths(edges: DataFrame, first_leg=None, second_leg=None, carry=("airline",)) -> DataFrame:
    """``a -> b -> c`` edge pairs; optional Column filters on each leg.

    Vertices may repeat and parallel edges multiply the rows.
    """
    e1 = edges if first_leg is None else edges.where(first_leg)
    e2 = edges if second_leg is None else edges.where(second_leg)
    left = e1.select(F.col("src").alias("a"), F.col("dst").alias("b"), *[F.col(c).alias(f"{c}_ab") for c in carry])
    right = e2.select(F.col("src").alias("b"), F.col("dst").alias("c"), *[F.col(c).alias(f"{c}_bc") for c in carry])
    return left.join(right, "b")


def shortest_paths(edges: DataFrame, source, target, max_len: int = 20, edge_filter=None) -> DataFrame:
    """All shortest vertex paths from ``source`` to ``target`` with at most ``max_len`` edges.

    Returns ``(path array<bigint>, legs int, edge_choices long)``, where
    ``edge_choices`` is the product of parallel-edge counts along the path.
    The search first expands a frontier of vertices level by level (never
    paths), stopping at the first level that reaches the target; only then
    are paths listed, walking back through the levels so that only vertices
    on some shortest path take part. Empty when the target is unreachable
    within ``max_len`` or equals the source.
    """
    spark = edges.sparkSession
    schema = "path array<bigint>, legs int, edge_choices long"
    if edge_filter is not None:
        edges = edges.where(edge_filter)
    if source == target:
        return spark.createDataFrame([], schema)
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult")).where(F.col("src") != F.col("dst"))
    pairs = cut_lineage(pairs)
    levels = [spark.createDataFrame([(int(source),)], "v long")]
    visited = levels[0]
    found = False
    for depth in range(1, max_len + 1):
        nxt = cut_lineage(pairs.join(levels[-1].withColumnRenamed("v", "src"), "src")
                          .select(F.col("dst").alias("v")).distinct()
                          .join(visited, "v", "left_anti"))
        size, hits = nxt.agg(F.count(F.lit(1)), F.count(F.when(F.col("v") == int(target), 1))).first()
        if size == 0:
            break
        levels.append(nxt)
        # A union of checkpointed levels: its plan stays shallow without another checkpoint.
        visited = visited.unionByName(nxt)
        if hits:
            found = True
            break
    if not found:
        return spark.createDataFrame([], schema)
    d = len(levels) - 1
    # Walk back from the target keeping only vertices that lead to it.
    keep = [None] * (d + 1)
    keep[d] = spark.createDataFrame([(int(target),)], "v long")
    steps = [None] * d
    for k in range(d - 1, -1, -1):
        step = (pairs.join(levels[k].withColumnRenamed("v", "src"), "src")
                .join(keep[k + 1].withColumnRenamed("v", "dst"), "dst"))
        steps[k] = cut_lineage(step.select("src", "dst", "mult"))
        keep[k] = steps[k].select(F.col("src").alias("v")).distinct()
    # Each step table is checkpointed, so the chain of joins below stays a shallow plan.
    paths = steps[0].select(F.array("src", "dst").alias("path"), F.col("dst").alias("last"),
                            F.col("mult").alias("edge_choices"))
    for k in range(1, d):
        paths = (paths.join(steps[k].withColumnRenamed("src", "last"), "last")
                 .select(F.concat("path", F.array("dst")).alias("path"), F.col("dst").alias("last"),
                         (F.col("edge_choices") * F.col("mult")).alias("edge_choices")))
    return paths.select("path", F.lit(d).cast("int").alias("legs"), F.col("edge_choices").cast("long"))


def reachable(edges: DataFrame, source: int) -> DataFrame:
    """``(id, legs)``: every vertex that a directed path leads to, with the fewest edges; the source has 0."""
    pairs = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    level = edges.sparkSession.createDataFrame([(int(source), 0)], "id long, legs int")
    seen = level
    depth = 0
    while not level.isEmpty():
        depth += 1
        ahead = pairs.join(level, pairs["src"] == level["id"]).select(
            F.col("dst").alias("id"), (F.col("legs") + 1).alias("legs"))
        level = cut_lineage(ahead.distinct().join(seen, "id", "left_anti"))
        seen = seen.union(level)
        if depth % 20 == 0:  # keeps the union short on long paths
            seen = cut_lineage(seen.repartition("id"))
    return seen


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(id, out_dsts, in_srcs)``: sorted neighbour ids with duplicates; ``[]`` for a missing side."""
    out = edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("out_dsts"))
    inc = edges.groupBy(F.col("dst").alias("id")).agg(F.sort_array(F.collect_list("src")).alias("in_srcs"))
    empty = F.array().cast("array<bigint>")
    return (out.join(inc, "id", "full")
            .select("id", F.coalesce("out_dsts", empty).alias("out_dsts"),
                    F.coalesce("in_srcs", empty).alias("in_srcs")))
