"""Score the quality of documents with two classifiers that teach each other.

One classifier sees only the text, the other only what is known about the
document: its language, source and length. They start from labelled documents. In
each round either one labels every document that it is sure of for the other, which
learns from sums that Spark gathers over all of them. Both are then calibrated on
labelled rows they have not seen and combined.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.logistic import Logistic
from rivulet.session import ship_package, store
from rivulet.sources.files import read_table

#: Largest number of labelled documents that the classifiers learn from; all others take part without a label.
LABELLED = 20_000
#: Rounds of exchange, and the certainty that a label needs to be handed over.
ROUNDS, CERTAIN = 5, 0.95

_NOT_UPPER = bytes(c for c in range(256) if not 65 <= c <= 90)
_NOT_DIGIT = bytes(c for c in range(256) if not 48 <= c <= 57)
_NOT_SYMBOL = bytes(c for c in range(256) if c >= 128 or c in b".,;:'\"()-?\n\t\r " or chr(c).isalnum())
TEXT_FEATURES, LANGUAGES, SOURCES = 12, 16, 64


def text_features(text: str | None) -> list[float]:
    """Repetition, case, symbols and word shape of a whole text; zeros if it has no words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * TEXT_FEATURES
    data, n = text.encode("utf-8", "surrogatepass"), len(words)
    distinct = len(set(words))
    stuttered = sum(map(operator.eq, words, words[1:])) / n
    size = len(data)
    symbols = len(data.translate(None, _NOT_SYMBOL))
    upper = len(data.translate(None, _NOT_UPPER)) / size
    length = len(text) / n
    return [np.log1p(n), np.log1p(distinct) / np.log1p(n), distinct / n, stuttered, float(stuttered > 0.2), symbols / n,
            float(symbols > 0.3 * n), upper, float(upper > 0.3), len(data.translate(None, _NOT_DIGIT)) / size, length, length ** 2]


def _known(lang: str = "lang", source: str = "source", size: str = "n_chars") -> list[Column]:
    """What the metadata view starts from: length, and language and source as hashed categories."""
    code = lambda c, n: (F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))) % n).cast("int")
    return [F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).cast("double").alias("size"),
            code(lang, LANGUAGES).alias("lang"), code(source, SOURCES).alias("source")]


def metadata_features(sizes: np.ndarray, langs: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """One row per document: length, and a column for each category."""
    out, row = np.zeros((len(sizes), 2 + LANGUAGES + SOURCES)), np.arange(len(sizes))
    out[:, 0] = np.log1p(sizes)
    out[:, 1] = out[:, 0] ** 2
    out[row, 2 + langs] = 1
    out[row, 2 + LANGUAGES + sources] = 1
    return out


def _views(batch: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    """Features of both views from stored rows."""
    text = np.array(batch.column("view").to_pylist(), float).reshape(-1, TEXT_FEATURES)
    return [text, metadata_features(*(batch.column(c).to_numpy() for c in ("size", "lang", "source")))]


def _text_view(texts: pa.Array) -> pa.Array:
    rows = []
    for at in range(0, len(texts), 256):
        rows += [text_features(t) for t in texts.slice(at, 256).to_pylist()]
    return pa.array(rows, pa.list_(pa.float64()))


def _pseudo_sums(models: list[Logistic], certain: float):
    """Sums for each pupil (0: text, 1: metadata) and class over the rows that the other model is sure of."""
    def add_up(batches):
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            views = _views(batch)
            for pupil, teacher in ((0, 1), (1, 0)):
                chance = models[teacher].chance(views[teacher])
                for label, sure in ((0, chance <= 1 - certain), (1, chance >= certain)):
                    if sure.any():
                        total[pupil, label] = total.get((pupil, label), 0.0) + models[pupil].sums(views[pupil][sure], np.full(sure.sum(), label))
        for (pupil, label), sums in total.items():
            yield pa.record_batch([pa.array(np.full(len(sums), 2 * pupil + label)), pa.array(np.arange(len(sums))), pa.array(sums)],
                                  ["part", "place", "value"])
    return add_up


class QualityModel:
    """Two views of a document, trained in turn, calibrated and combined."""

    def __init__(self, text: np.ndarray, metadata: np.ndarray, labels: np.ndarray):
        """Start from labelled documents; every fourth is kept for calibration."""
        self.held = np.arange(len(labels)) % 4 == 0
        self.sample, self.labels = [text, metadata], labels
        self.views = [Logistic(v[~self.held], labels[~self.held]) for v in self.sample]
        self.calibrate()

    def teach(self, others: DataFrame, certain: float = CERTAIN) -> None:
        """One round: both models take a step on the labelled sample and on what the other is sure of among ``others``.

        Handed-over labels of a class weigh as much as its labelled documents at
        most, so their number does not drown these. Sums are added as decimals and
        so do not depend on the order of tasks.
        """
        rows = (others.mapInArrow(_pseudo_sums(self.views, certain), "part long, place long, value double")
                .groupBy("part", "place").agg(F.sum(F.col("value").cast("decimal(28,8)")).cast("double").alias("value"))
                .orderBy("part", "place").toPandas())
        improved = []
        for pupil, (model, view) in enumerate(zip(self.views, self.sample, strict=True)):
            total = 0.0
            for label in (0, 1):
                own = ~self.held & (self.labels == label)
                known = model.sums(view[own], self.labels[own])
                given = rows.loc[rows["part"] == 2 * pupil + label, "value"].to_numpy(float)
                total = total + known + (given * min(1.0, known[0] / given[0]) if len(given) else 0.0)
            improved.append(model.improved(total))
        self.views = improved

    def calibrate(self) -> None:
        """Fit chances of either view, and of both, to the labelled documents that were kept."""
        text, metadata = (v[self.held] for v in self.sample)
        labels = self.labels[self.held]
        self.calibrated = [Logistic(m.logit(v)[:, None], labels) for m, v in zip(self.views, (text, metadata), strict=True)]
        self.combined = Logistic(np.column_stack(self._logits(text, metadata)), labels)

    def _logits(self, text: np.ndarray, metadata: np.ndarray) -> list[np.ndarray]:
        return [c.logit(m.logit(v)[:, None]) for c, m, v in zip(self.calibrated, self.views, (text, metadata), strict=True)]

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Chance that a document is good by its text, by its metadata, and by both."""
        by_text, by_metadata = self._logits(text, metadata)
        both = self.combined.chance(np.column_stack([by_text, by_metadata]))
        return np.column_stack([1 / (1 + np.exp(-np.clip(by_text, -30, 30))), 1 / (1 + np.exp(-np.clip(by_metadata, -30, 30))), both])


def train_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> QualityModel:
    """Fit on at most ``labelled`` documents with a quality label, chosen by hash, and on all others without one."""
    order = F.xxhash64("doc_id", F.lit("quality"))
    marks = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("_label"))
             .orderBy(order, "doc_id").limit(labelled).withColumnRenamed("doc_id", "_marked"))
    rows = store(docs.select("doc_id", "text", "lang", "source", "n_chars")
                 .join(F.broadcast(marks), F.col("doc_id") == F.col("_marked"), "left")
                 .select(F.arrow_udf(_text_view, "array<double>")("text").alias("view"), *_known(), "_label",
                         order.alias("place"), F.xxhash64("text").alias("text_key")), "quality-features")
    sample = rows.where("_label is not null").orderBy("place", "text_key").limit(labelled).toArrow()
    model = QualityModel(*_views(sample), sample.column("_label").to_numpy().astype(np.int64))
    if len(set(model.labels[~model.held].tolist())) == 2:
        for _ in range(rounds):
            model.teach(rows.where("_label is null").select("view", "size", "lang", "source"))
        model.calibrate()
    model.sample = model.labels = model.held = None  # scoring needs the weights only
    return model


def with_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """``docs`` with a struct ``_quality``: chances ``by_text``, ``by_metadata`` and ``score`` of being good."""
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels, labelled))

    @F.arrow_udf("by_text double, by_metadata double, score double")
    def quality(texts: pa.Array, sizes: pa.Array, langs: pa.Array, sources: pa.Array) -> pa.Array:
        parts = [np.zeros((0, 3))]
        for at in range(0, len(texts), 256):
            text = np.array([text_features(t) for t in texts.slice(at, 256).to_pylist()])
            parts.append(model.value.score(text, metadata_features(*(c.slice(at, 256).to_numpy() for c in (sizes, langs, sources)))))
        scores = np.concatenate(parts)
        return pa.StructArray.from_arrays([pa.array(scores[:, i]) for i in range(3)], ["by_text", "by_metadata", "score"])
    return docs.withColumn("_quality", quality("text", *_known()))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` whose combined score is ``least`` or more. Rows with nulls or empty texts are judged like any other."""
    return with_quality(docs, labels).where(F.col("_quality.score") >= least).select(*docs.columns)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: both classifiers' calibrated chances, the combined one, and the decision.

    Null and empty texts are scored like any other; without labels all
    documents get the same score.
    """
    docs = read_table(spark, data_dir, "documents")
    return with_quality(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", "_quality.*", (F.col("_quality.score") >= 0.5).alias("keep"))
