"""Scoring of models fitted elsewhere.

Linear models are column expressions. For networks, weights are small, fixed-size arrays captured in the UDF closure (shipped
once per task); rows reach Python in Arrow batches and are scored with NumPy,
so there is no per-row Python call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def linear_prediction(features: Column, coefficients, intercept: float) -> Column:
    """``x · w + b`` of a numeric array column."""
    terms = [features[i] * F.lit(float(w)) for i, w in enumerate(coefficients)]
    return sum(terms, F.lit(float(intercept)))


def dense_network_scorer(layers, relu: bool = True):
    """A pandas UDF applying a small dense network and returning class scores.

    ``layers`` is a list of ``(weights, bias)`` pairs; hidden layers use ReLU
    unless switched off, and the last layer a softmax. Returns ``array<double>``
    of class scores, null for an array of another length than the network takes.
    """
    params = [(np.asarray(w, dtype=float), np.asarray(b, dtype=float)) for w, b in layers]
    width = params[0][0].shape[0]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def score(pixels: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(pixels), dtype=object)
        fits = [i for i, v in enumerate(pixels) if v is not None and len(v) == width]
        if not fits:
            return out
        h = np.vstack([np.asarray(pixels.iloc[i], dtype=float) for i in fits])
        for k, (w, b) in enumerate(params):
            h = h @ w + b
            if relu and k < len(params) - 1:
                h = np.maximum(h, 0.0)
        h = np.exp(h - h.max(axis=1, keepdims=True))
        h = h / h.sum(axis=1, keepdims=True)
        for i, row in zip(fits, h):
            out.iat[i] = row
        return out

    return score


def argmax(scores: Column) -> Column:
    """Zero-based index of the first maximum of an array column."""
    return F.array_position(scores, F.array_max(scores)) - 1
