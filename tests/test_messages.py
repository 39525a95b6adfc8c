"""Text-message jobs: DuckDB SQL, parsing cases and classifier quality bars."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from rivulet.models.bayes_search import bayes_accuracies
from rivulet.models.store import load_current, publish_model
from rivulet.plans import purchases


def test_auc_from_hard_predictions(spark):
    from rivulet.operators.metrics import binary_auc
    rows = [(1, 1), (1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]
    roc, pr = binary_auc(spark.createDataFrame(rows, "label int, prediction int"))
    assert roc == pytest.approx(0.708333, abs=1e-6) and pr == pytest.approx(0.626984, abs=1e-6)


def test_counted_models_equal_fitted_ones(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF
    from pyspark.ml.linalg import Vectors, VectorUDT
    rng = random.Random(5)
    rows = [(int(i % 3 == 0), [f"w{min(int(rng.expovariate(0.08)), 60) + (i % 3 == 0) * rng.randint(0, 4)}" for _ in range(rng.randint(0, 12))], i % 4)
            for i in range(240)]
    table = spark.createDataFrame(rows, "label int, words array<string>, fold int")
    sizes, smoothings = (17, 300), (0.1, 1.0)
    got = bayes_accuracies(table, 3, sizes, smoothings)  # fold 3 always trains
    for size in sizes:
        @F.udf(VectorUDT())
        def vector(buckets, size=size):
            return Vectors.sparse(size, {b: float(buckets.count(b)) for b in buckets})
        data = table.select(F.col("label").cast("double").alias("label"), "fold", vector(
            F.transform("words", lambda w: F.pmod(F.hash(w), F.lit(size)))).alias("tf")).cache()
        for fold in range(3):
            train, test = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
            idf = IDF(inputCol="tf", outputCol="features").fit(train)
            for smoothing in smoothings:
                model = NaiveBayes(smoothing=smoothing).fit(idf.transform(train))
                want = model.transform(idf.transform(test)).agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
                assert got[size, smoothing][fold] == pytest.approx(want), (size, smoothing, fold)


def test_store_versions_advance(spark, sf001, tmp_out):
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer
    store = os.path.join(tmp_out, "s2")
    m1 = Pipeline(stages=[SQLTransformer(statement="SELECT *, 1 AS v FROM __THIS__")]).fit(spark.range(1))
    m2 = Pipeline(stages=[SQLTransformer(statement="SELECT *, 2 AS v FROM __THIS__")]).fit(spark.range(1))
    assert publish_model(spark, m1, store) == 1 and publish_model(spark, m2, store) == 2
    v, loaded = load_current(spark, store)
    assert v == 2 and loaded.transform(spark.range(1)).first().v == 2
