"""Logistic regression: fitted in memory, or by sums over any number of rows."""

from __future__ import annotations

import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Logistic:
    """L2-regularised model on standardised features, fitted by Newton steps."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 25):
        features = np.asarray(features, float)
        self.mean = features.mean(axis=0) if len(features) else np.zeros(features.shape[1])
        spread = features.std(axis=0) if len(features) else np.ones(features.shape[1])
        self.scale = np.where(spread > 1e-9, spread, 1.0)
        x = self._design(features)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.weights = np.zeros(x.shape[1])
        self.weights[0] = np.log(share / (1 - share))
        if len(set(labels.tolist())) < 2:
            return  # one class only: the smoothed share is all there is to learn
        ridge = np.full(x.shape[1], penalty)
        ridge[0] = 1e-6
        for _ in range(steps):
            p = sigmoid(x @ self.weights)
            gradient = x.T @ (p - labels) + ridge * self.weights
            hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
            step = np.linalg.solve(hessian, gradient)
            self.weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-6:
                break

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), np.clip((features - self.mean) / self.scale, -8, 8)])

    def logit(self, features: np.ndarray) -> np.ndarray:
        return self._design(np.asarray(features, float)) @ self.weights

    def chance(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logit(features))

    def sums(self, features: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Number of rows, gradient and curvature of the loss over some rows; such sums can be added up."""
        x = self._design(np.asarray(features, float))
        p = sigmoid(x @ self.weights)
        return np.concatenate([[len(x)], x.T @ (p - labels), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

    def improved(self, sums: np.ndarray, penalty: float = 1.0) -> Logistic:
        """The model after one Newton step on these sums."""
        n = len(self.weights)
        ridge = np.full(n, penalty)
        ridge[0] = 1e-6
        step = np.linalg.solve(sums[n + 1:].reshape(n, n) + np.diag(ridge), sums[1:n + 1] + ridge * self.weights)
        out = copy.copy(self)
        out.weights = self.weights - step * min(1.0, 1 / max(np.abs(step).max(), 1e-12))
        return out


def _all_sums(model: Logistic):
    def add_up(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + model.sums(np.array(batch.column(0).to_pylist()), batch.column(1).to_numpy())
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])
    return add_up


def fit_rows(rows: DataFrame, n_features: int, steps: int = 50) -> Logistic:
    """The model of all ``rows`` (features as array<double>, label 0 or 1), which never leave Spark.

    Every Newton step is one pass that gathers sums. They are added as decimals, so reruns agree.
    """
    x, y = (F.col(c) for c in rows.columns)
    found = rows.agg(F.count(y), F.coalesce(F.sum(y), F.lit(0)), *(f(x[i]) for f in (F.avg, F.stddev_pop) for i in range(n_features))).first()
    model = Logistic(np.zeros((0, n_features)), np.zeros(0))
    n, positive = found[:2]
    if n:
        spread = np.array(found[2 + n_features:])
        model.mean, model.scale = np.array(found[2:2 + n_features]), np.where(spread > 1e-9, spread, 1.0)
        model.weights[0] = np.log((positive + 1) / (n - positive + 1))
    if not 0 < positive < n:
        return model  # one class only: the smoothed share is all there is to learn
    for _ in range(steps):
        sums = (rows.mapInArrow(_all_sums(model), "place long, value double").groupBy("place")
                .agg(F.sum(F.col("value").cast("decimal(28,12)")).cast("double").alias("value")).orderBy("place").toPandas())
        before, model = model, model.improved(sums["value"].to_numpy(float))
        if np.abs(model.weights - before.weights).max() < 1e-6:
            break
    return model
