"""Review and rating analytics over JSON-lines review dumps and text lines.

Every aggregation here is a single hash aggregate: Spark combines partial
sums inside each map task before the shuffle, so shuffle volume follows the
number of distinct keys (products, words), not the number of lines. A hot
product holding a large share of the lines therefore costs one partial row
per map task, not a skewed reduce task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import words
from rivulet.functions.json_text import json_object, json_scalar_text, json_string
from rivulet.sources.reviews import CORRECT, STATUSES, correct_ratings, numeric_value, parse_review_lines, status_counts_exprs


def avg_rating_by_product(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(asin, avg_rating)``: unrounded mean rating per product over CORRECT lines."""
    return (correct_ratings(lines, value_col)
            .groupBy("asin")
            .agg(F.avg("rating").alias("avg_rating")))


def run_avg_rating_job(lines: DataFrame, output_path: str, value_col: str = "value",
                       mode: str = "overwrite") -> dict:
    """The average-rating batch job: write ``asin<TAB>mean`` lines and return side totals.

    One scan feeds one aggregate keyed by (status, product): CORRECT lines are
    summed per product, other lines per status only. That aggregate (one row
    per product plus one per bad status) is checkpointed; the text output and
    the status totals (CORRECT, MISSING_VALUE, INVALID_JSON) are both read
    from it, so the input is parsed once.
    """
    from rivulet.session import cut_lineage
    parsed = parse_review_lines(lines, ("asin", "overall"), value_col)
    ok = F.col("status") == CORRECT
    sums = cut_lineage(parsed.groupBy("status", F.when(ok, F.col("asin")).alias("asin"))
                       .agg(F.sum(F.when(ok, F.col("rating"))).alias("s"), F.count(F.lit(1)).alias("n")))
    means = sums.where(F.col("status") == CORRECT).select("asin", (F.col("s") / F.col("n")).alias("avg_rating"))
    (means.select(F.concat_ws("\t", "asin", F.col("avg_rating").cast("string")).alias("value"))
     .write.mode(mode).text(output_path))
    totals = {r.status: r.n for r in sums.groupBy("status").agg(F.sum("n").alias("n")).collect()}
    return {name: int(totals.get(name, 0)) for name in STATUSES}


def avg_rating_overall(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: mean rating over all reviews with a numeric rating, and their count.

    ``asin`` is not required, so reviews without a product still count.
    """
    rating = numeric_value(json_scalar_text(json_object(F.col(value_col), "overall variant")["overall"]))
    return (lines.select(rating.alias("rating"))
            .agg(F.avg("rating").alias("avg_rating"), F.count("rating").alias("count")))


def filter_by_rating(lines: DataFrame, threshold: float = 5.0, value_col: str = "value") -> DataFrame:
    """The original lines whose numeric rating is at least ``threshold``."""
    rating = numeric_value(json_scalar_text(json_object(F.col(value_col), "overall variant")["overall"]))
    return lines.where(rating >= F.lit(float(threshold))).select(F.col(value_col).alias("value"))


def record_quality_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(status, count)``: exactly one row per status, zero-filled."""
    counts = parse_review_lines(lines, ("asin", "overall"), value_col).agg(*status_counts_exprs())
    stack = ", ".join(f"'{s}', `{s}`" for s in STATUSES)
    return counts.select(F.expr(f"stack({len(STATUSES)}, {stack}) as (status, count)"))


RATING_BUCKETS = ("1", "2", "3", "4", "5")


def rating_bucket(rating, merge_3_4: bool = False):
    """Bucket label: <=1, (1,2], (2,3], (3,4], >4. ``merge_3_4`` files (3,4] under '3'."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(r <= 1, "1").when(r <= 2, "2").when(r <= 3, "3")
            .when(r <= 4, "3" if merge_3_4 else "4").otherwise("5"))


def rating_interval_counts(lines: DataFrame, merge_3_4: bool = False, value_col: str = "value") -> DataFrame:
    """Histogram of CORRECT ratings in five intervals, empty buckets included."""
    r = correct_ratings(lines, value_col)
    buckets = RATING_BUCKETS[:3] + RATING_BUCKETS[4:] if merge_3_4 else RATING_BUCKETS
    b = rating_bucket("rating", merge_3_4)
    counts = r.agg(*[F.count(F.when(b == k, 1)).alias(f"b{k}") for k in buckets])
    stack = ", ".join(f"'{k}', b{k}" for k in buckets)
    return counts.select(F.expr(f"stack({len(buckets)}, {stack}) as (bucket, count)"))


def rating_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(asin, rating, count)`` over CORRECT lines (unordered)."""
    return correct_ratings(lines, value_col).groupBy("asin", "rating").agg(F.count(F.lit(1)).alias("count"))


def rating_counts_sorted(lines: DataFrame, num_partitions: int | None = None,
                         value_col: str = "value") -> DataFrame:
    """``(asin, rating, count)`` sorted by product then rating.

    Range partitioning on ``asin`` alone keeps each product within one
    partition while the partitions themselves stay in product order, so
    writing the result gives globally sorted files without splitting a
    product across files.
    """
    counts = rating_counts(lines, value_col)
    n = num_partitions or counts.sparkSession.sparkContext.defaultParallelism
    return counts.repartitionByRange(n, "asin").sortWithinPartitions("asin", "rating")


def max_rating_and_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(asin, max_rating, count)`` over CORRECT lines."""
    return (correct_ratings(lines, value_col).groupBy("asin")
            .agg(F.max("rating").alias("max_rating"), F.count(F.lit(1)).alias("count")))


def word_count(lines: DataFrame, text_col: str = "value", mode: str = "whitespace") -> DataFrame:
    """``(word, count)`` over text lines; case and punctuation kept."""
    return (lines.select(F.explode(words(F.col(text_col), mode)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def review_word_count(lines: DataFrame, field: str = "reviewText", mode: str = "whitespace",
                      value_col: str = "value") -> DataFrame:
    """Word frequencies over one text field of a JSON-lines dump, most frequent first.

    Lines that are not JSON objects, or whose field is not a string, are skipped.
    Ties in frequency are ordered by word, so the order is total.
    """
    text = json_string(json_object(F.col(value_col), f"`{field}` variant")[field])
    counted = lines.select(text.alias("text")).where(F.col("text").isNotNull())
    return word_count(counted, "text", mode).orderBy(F.desc("count"), F.asc("word"))
