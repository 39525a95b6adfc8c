"""Co-moments of many numeric columns in one pass.

Every task multiplies its rows as a matrix and returns one small table of sums,
however many rows it reads. Sums are taken around the columns' means, so that
large offsets cost no precision.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package

SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def column_means(df: DataFrame, columns: Sequence[str]) -> list[float]:
    """Mean of the finite values of each column; 0 for a column without any."""
    finite = [F.when(F.abs(F.col(f"`{c}`").cast("double")) < F.lit(float("inf")), F.col(f"`{c}`").cast("double")) for c in columns]
    return [m or 0.0 for m in df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(finite)]).first()]


def _add_up(shift: np.ndarray):
    k = len(shift)

    def add_up(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            group = batch.column(k).to_numpy()
            rows = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(k)]).astype(float) - shift
            known = np.isfinite(rows)
            rows[~known] = 0.0
            for g in np.unique(group).tolist():
                x, there = rows[group == g], known[group == g].astype(float)
                sums, squares = x.T @ there, (x * x).T @ there
                total[g] = total.get(g, 0.0) + np.stack([there.T @ there, sums, sums.T, squares, squares.T, x.T @ x])
        at = np.indices((k, k)).reshape(2, -1)
        for g, sums in total.items():
            columns = [np.full(k * k, g), *at, *sums.reshape(len(SUMS), -1)]
            yield pa.record_batch([pa.array(c) for c in columns], ["grp", "x", "y", *SUMS])
    return add_up


def co_moments(df: DataFrame, columns: Sequence[str], means: Sequence[float], group: str | None = None) -> DataFrame:
    """Sums over every ordered pair of ``columns``, by positions ``x`` and ``y``, for each value of the integer column ``group``.

    A row counts for a pair if both its values are finite. ``n`` is the number of
    such rows; the others are sums of values less their ``means``, of squares and of products.
    """
    ship_package(df.sparkSession)
    numbers = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(columns)],
                        (F.lit(0) if group is None else F.col(f"`{group}`")).cast("long").alias("grp"))
    schema = "grp long, x long, y long, " + ", ".join(f"{s} double" for s in SUMS)
    return (numbers.where("grp is not null").mapInArrow(_add_up(np.array(means, float)), schema)
            .groupBy("grp", "x", "y").agg(*[F.sum(s).alias(s) for s in SUMS]))
