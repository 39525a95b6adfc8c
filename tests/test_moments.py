"""Co-moments and elastic-net regression against pandas, NumPy and MLlib."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rivulet.models import elastic_net
from rivulet.operators.relational import correlation_matrix


def test_correlations_with_nulls_and_large_offsets(spark):
    rng = np.random.default_rng(8)
    a = rng.normal(size=500)
    rows = pd.DataFrame({"a": a + 1e9, "b": 2 * a + rng.normal(size=500) - 1e10, "c": rng.normal(size=500), "same": 7.1, "none": np.nan})
    rows.loc[rng.random(500) < 0.4, "b"] = np.nan
    rows.loc[rng.random(500) < 0.4, "c"] = np.nan
    table = [tuple(None if pd.isna(v) else float(v) for v in r) for r in rows.itertuples(index=False)]
    df = spark.createDataFrame(table, "a double, b double, c double, same double, none double").repartition(4)
    got = {(r["x"], r["y"]): r["corr"] for r in correlation_matrix(df, df.columns).collect()}
    want = (rows - rows.mean().fillna(0)).corr()
    assert len(got) == 25
    for (x, y), value in got.items():
        if {"same", "none"} & {x, y}:
            assert value is None
        else:
            assert value == pytest.approx(want.loc[x, y], abs=1e-6)
    assert all(r["corr"] is None for r in correlation_matrix(df.limit(0), ["a", "b"]).collect())


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(600, 4)) * [1, 20, 0.1, 0] + [0, 1000, 0, 3]
    x[:, 2] += x[:, 0] / 20
    y = 5 * x[:, 0] - 0.3 * x[:, 1] + rng.normal(size=600) * 4 + 50
    table = [(*map(float, v), float(t), i % 3) for i, (v, t) in enumerate(zip(x, y, strict=True))]
    return spark.createDataFrame([*table, (None, 1.0, 1.0, 1.0, 1.0, 0)], "a double, b double, c double, d double, y double, fold int")


@pytest.mark.parametrize("reg,ratio", [(0.0, 0.0), (0.5, 0.0), (0.5, 0.5), (2.0, 1.0)])
def test_elastic_net_equals_iterative_fit(rows, reg, ratio):
    names = ["a", "b", "c", "d"]
    moments = elastic_net.moments_by_fold(rows.withColumn("fold", F.least("fold", F.lit(1))), names, "y", "fold")
    got = elastic_net.fit_elastic_net(moments[1], reg, ratio)
    data = rows.where("fold > 0").dropna().withColumn("v", array_to_vector(F.array(*names)))
    want = LinearRegression(featuresCol="v", labelCol="y", regParam=reg, elasticNetParam=ratio, solver="l-bfgs", maxIter=500, tol=1e-12).fit(data)
    assert got.coefficients == pytest.approx(want.coefficients.toArray(), rel=1e-3, abs=1e-3)
    assert got.intercept == pytest.approx(want.intercept, rel=1e-3)
    assert all(b <= a + 1e-12 for a, b in zip(got.objective_history, got.objective_history[1:], strict=False))


def test_cross_validation_equals_separate_fits(rows):
    names, grid = ["a", "b", "c", "d"], [(0.1, 0.0), (3.0, 1.0)]
    errors, models = elastic_net.cross_validate(rows, names, "y", "fold", grid)
    data = rows.dropna().toPandas()
    moments = elastic_net.moments_by_fold(rows, names, "y", "fold")
    for candidate, error in zip(grid, errors, strict=True):
        want = []
        for f in range(3):
            held = data[data["fold"] == f]
            others = elastic_net.moments_by_fold(rows.where(F.col("fold") != f).withColumn("fold", F.lit(0)), names, "y", "fold")[0]
            model = elastic_net.fit_elastic_net(others, *candidate)
            want.append(np.abs(held[names].to_numpy() @ model.coefficients + model.intercept - held["y"]).mean())
        assert error == pytest.approx(np.mean(want), rel=1e-6)
    assert len(models) == 2 and sum(m.n for m in moments.values()) == 600
