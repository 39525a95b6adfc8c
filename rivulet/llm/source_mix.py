"""Mix the sources of a corpus so that each contributes a chosen share of the words.

Documents get hash-random keys. Word totals per source and key range give
distributed prefix sums, which locate the key at which a source's budget is
used up. What each document contributes then follows from its own key and one
small row per source, so texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import BLANKS, word_total
from rivulet.session import store
from rivulet.sources.files import read_table

WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
#: Key ranges per source: the top 12 bits of a document's key.
RANGE_BITS = 12


def share_out(sizes: list[int], weights: list[float], max_passes: float = MAX_PASSES) -> list[float]:
    """Divide the sum of ``sizes`` by weight, none above ``max_passes`` times its own size.

    What a full source cannot take is shared again among the others, by weight.
    """
    targets = [0.0] * len(sizes)
    left, weight = float(sum(sizes)), float(sum(weights))
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        targets[i] = min(max_passes * sizes[i], left * weights[i] / weight if weight > 0 else 0.0)
        left, weight = left - targets[i], weight - weights[i]
    return targets


def _keyed(docs: DataFrame) -> DataFrame:
    """Add the word count and the hash-random key that fixes a document's place in its source."""
    return (docs.withColumn("_size", word_total(F.col("text")))
            .withColumn("_key", F.xxhash64("doc_id", "source", "_size", F.lit("mix"))))


def plan_mix(keyed: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: its size, target, number of whole passes and the cut of the last pass.

    ``keyed`` holds ``source``, ``_key`` and ``_size``. In the last pass
    documents with keys below ``cut_key`` are taken whole, the one at
    ``cut_key`` gives its first ``cut_words`` words, and later ones give none.
    The driver holds one row per source, never rows of documents.
    """
    spark = keyed.sparkSession
    part = F.shiftright("_key", 64 - RANGE_BITS)
    ranges = store(keyed.groupBy("source", part.alias("part")).agg(F.sum("_size").alias("words")), "mix-ranges")
    totals = [(r["source"], r["words"]) for r in ranges.groupBy("source").agg(F.sum("words").alias("words")).collect()]
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    targets = share_out([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], max_passes)
    rows = []
    for (source, size), target in zip(totals, targets, strict=True):
        budget = min(round(target), max_passes * size)
        passes = budget // size if size else 0
        rows.append((source, size, float(target), passes, budget - passes * size))
    plan = F.broadcast(spark.createDataFrame(
        rows, "source string, source_size long, target double, passes long, rest long"))

    by_part = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cut_part = (ranges.withColumn("before", F.coalesce(F.sum("words").over(by_part), F.lit(0)))
                .join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
                .where("before < rest and before + words >= rest").select("s", "part", "before", "rest"))
    by_key = Window.partitionBy("s").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (keyed.withColumn("_part", part).join(
                F.broadcast(cut_part), F.col("source").eqNullSafe(F.col("s")) & (F.col("_part") == F.col("part")))
            .groupBy("s", "_key", "before", "rest").agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("ties"))
            .withColumn("start", F.col("before") + F.coalesce(F.sum("words").over(by_key), F.lit(0)))
            .where("start < rest and start + words >= rest")
            .select("s", F.col("_key").alias("cut_key"), F.expr("(rest - start) div ties").alias("cut_words")).collect())
    cut_at = {r["s"]: (r["cut_key"], r["cut_words"]) for r in cuts}
    return spark.createDataFrame([(*r[:4], *cut_at.get(r[0], (None, 0))) for r in rows],
                                 "plan_source string, source_size long, target double, passes long, "
                                 "cut_key long, cut_words long")


def _with_takes(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.select([F.col(c).alias(f"_{c}") for c in plan.columns])
    last = (F.when(F.col("_key") < F.col("_cut_key"), F.col("_size"))
            .when(F.col("_key") == F.col("_cut_key"), F.least("_cut_words", "_size")).otherwise(F.lit(0)))
    return (keyed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_plan_source")), "left")
            .withColumn("_last", last.cast("long"))
            .withColumn("_taken", F.col("_passes") * F.col("_size") + F.col("_last")))


def mix_amounts(docs: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words that a weighted mix takes from every document of ``docs`` (doc_id, text, source).

    Sources in code-point order, the null source last, weigh ``weights`` in
    turn. A source's words come to its target within one word per document
    tied at the cut. Null and empty texts have size 0 and give nothing.
    Repeated rows share a key and are treated alike; an empty table gives an
    empty result. Other columns are ignored.
    """
    keyed = store(_keyed(docs.select("doc_id", "text", "source")).drop("text"), "mix-keys")
    return _with_takes(keyed, plan_mix(keyed, weights, max_passes)).select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        F.col("_taken").alias("taken"), "source", F.col("_passes").alias("passes"))


def mixed_documents(docs: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """The mix itself: one row per document and pass, with the columns of ``docs`` and ``pass_no``.

    The document at a source's cut keeps only the words that its budget still
    allows, joined by single spaces; ``n_chars``, if present, follows the text.
    """
    columns = docs.columns
    plan = plan_mix(store(_keyed(docs.select("doc_id", "text", "source")).drop("text"), "mix-keys"), weights, max_passes)
    times = F.col("_passes") + F.when(F.col("_last") > 0, 1).otherwise(0)
    cut = (F.col("_pass") > F.col("_passes")) & (F.col("_last") < F.col("_size"))
    words = F.split(F.btrim("text", F.lit(BLANKS)), "[ \\t-\\r]+")
    out = (_with_takes(_keyed(docs), plan).where("_taken > 0")
           .withColumn("_pass", F.explode(F.sequence(F.lit(1).cast("long"), times)))
           .withColumn("text", F.when(cut, F.array_join(F.slice(words, F.lit(1), F.col("_last").cast("int")), " "))
                       .otherwise(F.col("text"))))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*columns, F.col("_pass").alias("pass_no"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents with source weights 1, 2, 3, at most three passes over a source."""
    return mix_amounts(read_table(spark, data_dir, "documents"))
