"""Choose the settings of a Bayes text classifier without fitting it once per candidate.

A multinomial Bayes model on TF-IDF weights follows from a few sums per term
bucket. These sums are counted once per fold and class. Subtracting a fold's
sums from the totals gives the model trained on all other folds, for every
smoothing value, so one pass of counting and one of scoring serve the whole grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import store


def _buckets(rows: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """One row per word and size: its hash bucket, and whether it is the message's first word in that bucket."""
    hashed = F.sort_array(F.transform("words", lambda w: F.pmod(F.hash(w), F.col("size"))))
    marked = F.transform(F.col("buckets"), lambda b, i: F.struct(
        b.alias("bucket"), ((i == 0) | (b != F.get("buckets", i - 1))).alias("first")))
    return (rows.withColumn("size", F.explode(F.array(*[F.lit(n) for n in sizes]))).withColumn("buckets", hashed)
            .select("id", "label", "fold", "size", F.explode_outer(marked).alias("word")).select("id", "label", "fold", "size", "word.*"))


def bayes_accuracies(rows: DataFrame, folds: int, sizes: Sequence[int], smoothings: Sequence[float]) -> dict[tuple[int, float], list[float]]:
    """Accuracy on each fold of the model trained on all other rows, by hashing size and smoothing.

    ``rows`` has ``label`` (0 or 1), ``words`` (array of strings) and ``fold``: rows of
    folds 0 to ``folds`` - 1 are predicted once each, rows of any other fold always train. A message
    without words gets the more frequent class. Folds without rows have accuracy NaN.
    """
    rows = store(rows.select(F.monotonically_increasing_id().alias("id"), "label", "words", "fold"), "bayes-rows")
    sizes, evaluated = list(sizes), range(folds)
    per_fold = [F.count(F.when((F.col("fold") == f) & (F.col("label") == c), 1)).alias(f"n{f}_{c}") for f in evaluated for c in (0, 1)]
    n = rows.agg(F.count(F.when(F.col("label") == 0, 1)).alias("n_0"), F.count(F.when(F.col("label") == 1, 1)).alias("n_1"), *per_fold).first()
    trained = [[n[f"n_{c}"] - n[f"n{f}_{c}"] for c in (0, 1)] for f in evaluated]  # rows by class, without each fold

    words = _buckets(rows, sizes)
    ones = lambda when: F.count(F.when(when, 1))
    sums = [ones(F.col("label") == c).alias(f"t_{c}") for c in (0, 1)] + [ones(F.col("first")).alias("d")]
    for f in evaluated:
        sums += [ones((F.col("fold") == f) & (F.col("label") == c)).alias(f"t{f}_{c}") for c in (0, 1)]
        sums.append(ones((F.col("fold") == f) & F.col("first")).alias(f"d{f}"))
    counts = store(words.where("bucket is not null").groupBy("size", "bucket").agg(*sums), "bayes-counts")

    def idf(f: int) -> Column:
        return F.log((F.lit(sum(trained[f])) + 1.0) / (F.col("d") - F.col(f"d{f}") + 1.0))

    def weight(f: int, c: int) -> Column:
        return idf(f) * (F.col(f"t_{c}") - F.col(f"t{f}_{c}"))

    # One row per size: the weight of all words of a class.
    totals = counts.groupBy("size").agg(*[F.sum(weight(f, c)).alias(f"z{f}_{c}") for f in evaluated for c in (0, 1)])

    def log_odds(f: int, smoothing: float) -> Column:
        """How much one occurrence of a word speaks for class 1."""
        share = [F.log(weight(f, c) + smoothing) - F.log(F.col(f"z{f}_{c}") + F.col("size") * smoothing) for c in (0, 1)]
        return idf(f) * (share[1] - share[0])
    odds = counts.join(F.broadcast(totals), "size").select("size", "bucket", F.array(
        *[F.array(*[log_odds(f, s) for s in smoothings]) for f in evaluated]).alias("odds"))

    own = words.where(F.col("fold").between(0, folds - 1)).join(odds, ["size", "bucket"], "left")
    spoken = own.groupBy("size", "fold", "id", "label").agg(*[
        F.coalesce(F.sum(F.get(F.get("odds", F.col("fold")), F.lit(i))), F.lit(0.0)).alias(f"s{i}") for i in range(len(smoothings))])
    prior = [F.array(*[F.log((F.lit(one) + s) / (F.lit(zero) + s)) for zero, one in trained]) for s in smoothings]
    right = [F.avg(((F.col(f"s{i}") + F.get(prior[i], F.col("fold")) > 0) == (F.col("label") == 1)).cast("double")).alias(f"a{i}")
             for i in range(len(smoothings))]
    found = {(r["size"], r["fold"]): r for r in spoken.groupBy("size", "fold").agg(*right).collect()}
    return {(size, s): [found[size, f][f"a{i}"] if (size, f) in found else float("nan") for f in evaluated]
            for size in sizes for i, s in enumerate(smoothings)}
