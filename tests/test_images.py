"""Image scoring: arg-max of network scores, with a fixed network and a fitted one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rivulet.models.scoring import argmax, dense_network_scorer
from rivulet.plans import images as P


def test_fixed_network_argmax(spark):
    # A fixed two-layer network: class = which of the first two inputs is larger.
    layers = [(np.eye(2), np.zeros(2)), (np.array([[1.0, 0.0], [0.0, 1.0]]), np.zeros(2))]
    df = spark.createDataFrame([(1, [3.0, 1.0]), (2, [0.5, 2.0]), (3, [1.0, 1.0])], "id int, px array<double>")
    out = df.select("id", argmax(dense_network_scorer(layers)(F.col("px"))).alias("c")).orderBy("id").collect()
    assert [r.c for r in out] == [0, 1, 0]


def test_stored_network_is_right_for_most_images(spark, sf001):
    out = P.classify_images(spark, sf001)
    images = spark.read.parquet(f"{sf001}/images.parquet")
    short = images.where(F.size("image") != 3072).count()
    n, missing, right = out.agg(F.count("*"), F.count_if(F.col("predicted").isNull()),
                                F.count_if(F.col("label") == F.col("predicted"))).first()
    assert n == images.count() and missing == short
    assert right > 0.8 * n


def test_wrong_lengths_and_nulls_give_no_scores(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, None), (4, [])], "id int, px array<double>")
    scorer = dense_network_scorer([(np.eye(2), np.zeros(2))])
    assert {r.id: r.c for r in df.select("id", argmax(scorer(F.col("px"))).alias("c")).collect()} == {1: 1, 2: None, 3: None, 4: None}
