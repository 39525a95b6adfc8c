"""Purchase jobs: DuckDB SQL, least squares against NumPy, model quality bars."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.plans import purchases as P
from tests.compare import assert_same

CASES = [
    (P.purchase_category_shares, P.PURCHASE_CATEGORY_SHARES_SQL),
    (P.purchase_distinct_counts, P.PURCHASE_DISTINCT_COUNTS_SQL),
    (P.purchase_describe, P.PURCHASE_DESCRIBE_SQL),
    (P.purchase_correlations, P.PURCHASE_CORRELATIONS_SQL),
    (P.encode_purchase_features, P.ENCODE_PURCHASE_FEATURES_SQL),
    (P.index_purchase_categories, P.INDEX_PURCHASE_CATEGORIES_SQL),
    (P.purchase_one_hot, P.PURCHASE_ONE_HOT_SQL),
    (P.standardize_purchase_features, P.STANDARDIZE_PURCHASE_FEATURES_SQL),
    (P.purchase_mean_baseline, P.PURCHASE_MEAN_BASELINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql, digits=8)


def _baseline(spark, d):
    return P.purchase_mean_baseline(spark, d).first()


def test_least_squares_matches_numpy(spark, sf001):
    got = {r.term: r.coefficient for r in P.purchase_linear_regression(spark, sf001).collect()}
    rows = P.encode_purchase_features(spark, sf001).select("features", "Purchase").collect()
    x = np.array([[1.0] + list(r.features) for r in rows])
    y = np.array([float(r.Purchase) for r in rows])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    want = dict(zip(["intercept"] + P.FEATURES, beta))
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-4, abs=1e-3)


def test_tree_leaves_and_quality(spark, sf001):
    pred = P.purchase_tree_regression(spark, sf001)
    assert pred.select("prediction").distinct().count() <= 4
    rmse = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("Purchase")) ** 2))).first()[0]
    assert rmse <= _baseline(spark, sf001).rmse


def test_forest_importances_and_quality(spark, sf001):
    rows = P.purchase_forest(spark, sf001).collect()
    assert len(rows) == 9 and sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows)
    assert rows[0].test_rmse <= 0.95 * _baseline(spark, sf001).rmse


def test_boosted_quality(spark, sf001):
    pred = P.purchase_boosted_trees(spark, sf001)
    rmse = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("Purchase")) ** 2))).first()[0]
    assert rmse <= 0.95 * _baseline(spark, sf001).rmse


def test_elastic_net_grid_and_report(spark, sf001):
    rows = P.purchase_elastic_net_cv(spark, sf001).collect()
    assert len(rows) == 6 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.mean_mae == min(r.mean_mae for r in rows)
    # The linear model beats the mean on MAE only with enough rows; sf0.01 is too small.
    sf01 = os.path.join(os.path.dirname(sf001), "sf0.1")
    rep = P.elastic_net_report(spark, sf01)
    assert len(rep["coefficients"]) == 9 and rep["objective_history"]
    assert rep["test_mae"] < _baseline(spark, sf01).mae


def test_small_forest_grid(spark, sf001):
    rows = P.purchase_forest_grid_search(spark, sf001, trees=(5, 10), depths=(3, 5), folds=2).collect()
    assert len(rows) == 4 and sum(r.best for r in rows) == 1


def test_grid_search_holds_few_trees_and_scores_whole_forests(spark, sf001, monkeypatch):
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.tuning import CrossValidator
    train = P._train_test(spark, sf001)[0]
    forest = RandomForestRegressor(featuresCol="fv", labelCol="label", numTrees=12, maxDepth=6, seed=1)
    whole = CrossValidator(estimator=forest, estimatorParamMaps=[{}], numFolds=2, seed=7,
                           evaluator=RegressionEvaluator(metricName="mae")).fit(train).avgMetrics[0]
    nodes, fit = [], RandomForestRegressor.fit

    def counted(self, data):
        model = fit(self, data)
        nodes.append(model.totalNumNodes)
        return model
    monkeypatch.setattr(RandomForestRegressor, "fit", counted)
    monkeypatch.setattr(P, "NODES_HELD", 512)
    rows = P.purchase_forest_grid_search(spark, sf001, trees=(5, 12), depths=(6,), folds=2).collect()
    assert max(nodes) <= 512 and len(nodes) == 24
    assert [r.num_trees for r in rows] == [5, 12]
    assert -rows[1].mean_score == pytest.approx(whole, rel=0.15)  # other seeds alone change it by 7 %


def test_scoring_matches_model(spark, sf001):
    coef = {r.term: r.coefficient for r in P.purchase_linear_regression(spark, sf001).collect()}
    scored = P.score_with_fitted_model(spark, sf001).join(
        P.encode_purchase_features(spark, sf001).select("User_ID", "Product_ID", "features").dropDuplicates(
            ["User_ID", "Product_ID"]), ["User_ID", "Product_ID"]).limit(50).collect()
    for r in scored:
        want = coef["intercept"] + sum(coef[n] * v for n, v in zip(P.FEATURES, r.features))
        assert r.prediction == pytest.approx(want, rel=1e-9, abs=1e-6)


def test_polynomial_ridge_runs(spark, sf001):
    rows = P.polynomial_ridge_regression(spark, sf001).collect()
    assert len(rows) == 11 and rows[0].train_rmse > 0


def test_given_linear_model_is_applied_to_every_row(spark, odd_dir):
    got = P.score_with_fitted_model(spark, odd_dir, [0.0] * 7 + [2.0, 3.0], 1.0)
    want = P.encode_purchase_features(spark, odd_dir).select(
        "User_ID", "Product_ID", "Purchase", (F.col("cat2") * 2.0 + F.col("cat3") * 3.0 + 1.0).alias("prediction"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
