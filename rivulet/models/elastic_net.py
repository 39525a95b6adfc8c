"""Elastic-net regression from co-moments: one scan of the rows fits a whole grid on every fold.

The sums of a training set are the total less one fold's, and coordinate
descent needs nothing else. A second scan measures the error of all
candidates on the rows that each has not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.moments import co_moments, column_means
from rivulet.session import ship_package


@dataclass
class Moments:
    """Number of rows, sums and products of features and label (last), around ``means``."""
    n: float
    sums: np.ndarray
    products: np.ndarray
    means: np.ndarray

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.n - other.n, self.sums - other.sums, self.products - other.products, self.means)


@dataclass
class LinearModel:
    coefficients: np.ndarray
    intercept: float
    objective_history: list[float]


def moments_by_fold(rows: DataFrame, features: Sequence[str], label: str, fold: str) -> dict[int, Moments]:
    """Moments of the rows of each fold. Rows with a null or non-finite value are left out."""
    columns = [*features, label]
    k = len(columns)
    means = column_means(rows, columns)
    out = {}
    for r in co_moments(complete(rows, columns), columns, means, fold).collect():  # one row per fold and pair of columns
        m = out.setdefault(r["grp"], Moments(0.0, np.zeros(k), np.zeros((k, k)), np.array(means)))
        m.n, m.sums[r["x"]], m.products[r["x"], r["y"]] = r["n"], r["sx"], r["sxy"]
    return out


def complete(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a finite number in every column."""
    finite = F.lit(True)
    for c in columns:
        finite &= F.coalesce(F.abs(F.col(f"`{c}`").cast("double")) < F.lit(float("inf")), F.lit(False))
    return rows.where(finite)


def fit_elastic_net(m: Moments, reg: float, l1_ratio: float, sweeps: int = 10_000, tolerance: float = 1e-10) -> LinearModel:
    """Least squares with a penalty on standardised coefficients, by coordinate descent.

    Minimises half the mean squared error plus ``reg`` times ``l1_ratio`` of the
    absolute and the rest of half the squared coefficients, in units of the label. A
    constant feature gets 0; without rows or with a constant label all do.
    """
    k = len(m.sums) - 1
    if m.n < 2:
        return LinearModel(np.zeros(k), float(m.means[k] + (m.sums[k] / m.n if m.n else 0)), [0.0])
    centre = m.sums / m.n
    cov = m.products / m.n - np.outer(centre, centre)
    spread = np.sqrt(np.clip(np.diag(cov), 0, None) * m.n / (m.n - 1))
    moves = np.clip(np.diag(cov), 0, None) > 1e-12 * np.diag(m.products) / m.n
    used = np.flatnonzero(moves[:k]) if moves[k] else np.zeros(0, np.int64)
    scaled = cov / np.outer(np.where(moves, spread, 1), np.where(moves, spread, 1))
    gram, target = scaled[np.ix_(used, used)], scaled[used, k]
    absolute, squared = (reg / spread[k] * share if moves[k] else 0.0 for share in (l1_ratio, 1 - l1_ratio))
    w, history = np.zeros(len(used)), []
    for _ in range(sweeps):
        history.append(float(scaled[k, k] / 2 - w @ target + w @ gram @ w / 2 + absolute * np.abs(w).sum() + squared * (w @ w) / 2))
        before = w.copy()
        for j in range(len(w)):
            pull = target[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(pull) * max(abs(pull) - absolute, 0.0) / (gram[j, j] + squared)
        if np.abs(w - before).max(initial=0.0) < tolerance:
            break
    out = np.zeros(k)
    out[used] = w * spread[k] / spread[used]
    return LinearModel(out, float((m.means + centre)[k] - out @ (m.means + centre)[:k]), history)


def _errors(models: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    def errors(batches):
        total = {fold: np.zeros(len(b) + 1) for fold, (_, b) in models.items()}
        for batch in batches:
            x = np.column_stack([batch.column(i).to_numpy() for i in range(k)])
            label, fold = batch.column(k).to_numpy(), batch.column(k + 1).to_numpy()
            for f, (w, b) in models.items():
                own = fold == f
                total[f] += [*np.abs(x[own] @ w + b - label[own, None]).sum(axis=0), own.sum()]
        for f, sums in total.items():
            yield pa.record_batch([pa.array(np.full(len(sums), f)), pa.array(np.arange(len(sums))), pa.array(sums)], ["fold", "model", "error"])
    return errors


def cross_validate(rows: DataFrame, features: Sequence[str], label: str, fold: str,
                   grid: Sequence[tuple[float, float]]) -> tuple[list[float], list[LinearModel]]:
    """Mean absolute error of each (reg, l1_ratio) over the folds, and its model fitted to all rows."""
    ship_package(rows.sparkSession)
    by_fold = moments_by_fold(rows, features, label, fold)
    if not by_fold:
        raise ValueError("no complete rows to learn from")
    first, *others = by_fold.values()
    total = Moments(first.n + sum(m.n for m in others), sum((m.sums for m in others), first.sums),
                    sum((m.products for m in others), first.products), first.means)
    trained = {f: [fit_elastic_net(total - m, *candidate) for candidate in grid] for f, m in by_fold.items()}
    weights = {f: (np.column_stack([m.coefficients for m in models]), np.array([m.intercept for m in models])) for f, models in trained.items()}
    columns = [*features, label]
    numbers = complete(rows, columns).select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)],
                                             F.col(f"`{fold}`").cast("long").alias("fold")).where("fold is not null")
    sums = np.zeros((len(by_fold), len(grid) + 1))
    place = {f: i for i, f in enumerate(by_fold)}
    found = numbers.mapInArrow(_errors(weights, len(features)), "fold long, model long, error double").groupBy("fold", "model").agg(F.sum("error"))
    for f, model, error in found.collect():  # one row per fold and candidate
        sums[place[f], model] = error
    return (sums[:, :-1] / sums[:, -1:]).mean(axis=0).tolist(), [fit_elastic_net(total, *candidate) for candidate in grid]
