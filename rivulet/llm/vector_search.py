"""Exact nearest vectors by integer inner product, for a stated set of queries.

Queries and candidates are cut into blocks of bounded size. Every pair of
blocks is one matrix product; each product keeps a short list per query, and the
lists are merged in a tree, so no task sees all candidates of a query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import ship_package, store
from rivulet.sources.files import read_table

#: Rows of a query block and of a candidate block.
QUERY_ROWS, SHARD_ROWS = 2048, 8192
#: Short lists merged at once in the tree.
FAN_IN = 16

LISTS = "query_id long, query_row long, shard long, vec_id long, score long"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Whole-number components ``floor(scale * x)``; null if a component is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, exact; those beyond the range of a long are set to its ends."""
    largest = [max(abs(int(m.max(initial=0))), abs(int(m.min(initial=0)))) for m in (queries, vectors)]
    bound = largest[0] * largest[1] * queries.shape[1]
    if bound < 1 << 53:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    if bound < 1 << 63:
        return queries @ vectors.T
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _block_lists(k: int):
    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column(5).combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(table.num_rows, -1) if table.num_rows else flat.reshape(0, 0)

    def lists(key, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: list[list] = [[], [], [], [], []]
        if queries.num_rows and vectors.num_rows:
            ids = vectors.column(3).to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, shard = ids[order], matrix(vectors)[order]
            query_ids, query_rows = queries.column(3).to_numpy(), queries.column(4).to_numpy()
            block = matrix(queries)
            for at in range(0, len(block), 256):
                scores = _scores(block[at:at + 256], shard)
                for i, row in enumerate(scores, at):
                    others = np.flatnonzero(ids != query_ids[i])
                    own = row[others]
                    if len(own) > k:
                        least = np.partition(own, -k)[-k]
                        near = np.flatnonzero(own >= least)
                        others, own = others[near], own[near]
                    best = np.lexsort((ids[others], -1 - own))[:k]  # -1 - x reverses the order without overflow
                    out[0] += [query_ids[i]] * len(best)
                    out[1] += [query_rows[i]] * len(best)
                    out[2] += [key[1].as_py()] * len(best)
                    out[3] += ids[others[best]].tolist()
                    out[4] += own[best].tolist()
        names = [c.split()[0] for c in LISTS.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in out], names=names)
    return lists


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` candidates with the highest scores for each query row of ``vectors`` (vec_id, embedding).

    Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go to the
    smaller vec_id. Every row is a candidate except those with the query's own
    id. Rows without id, without vector, or with null or non-finite components
    take no part; vectors of different lengths are never compared. Repeated
    candidate rows count each; repeated query rows each get their list.
    """
    ship_package(vectors.sparkSession)
    rows = store(vectors.select(F.col("vec_id").cast("long"), quantize(F.col("embedding"), scale).alias("ints"),
                                is_query.alias("is_query"))
                 .where("vec_id is not null and ints is not null and size(ints) > 0")
                 .withColumn("row", F.monotonically_increasing_id()).withColumn("width", F.size("ints")), "vectors")
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = -(-n_rows // SHARD_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    # Row numbers were written with the rows, so a block is the same in every attempt.
    spread = F.xxhash64("row")
    queries = (rows.where("is_query").withColumn("block", F.pmod(spread, F.lit(blocks)))
               .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    shard = (rows.withColumn("shard", F.pmod(spread, F.lit(shards)))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    key = ["block", "shard", "width"]
    sides = [df.select([F.col(c).alias(f"{side}_{c}") for c in [*key, "vec_id", "row", "ints"]])
             .groupBy([f"{side}_{c}" for c in key]) for side, df in (("q", queries), ("v", shard))]
    lists = (sides[0].cogroup(sides[1])
             .applyInArrow(_block_lists(k), LISTS))
    while True:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN) if shards > 1 else F.lit(0).cast("long"))
        best = Window.partitionBy("query_row", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if shards <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
