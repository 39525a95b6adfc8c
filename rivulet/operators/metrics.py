"""Evaluation metrics as single aggregations (one pass, nothing collected)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def regression_metrics(df: DataFrame, label="label", prediction="prediction") -> DataFrame:
    """One row: ``n, mse, rmse, mae, r2`` of predictions against labels.

    ``r2 = 1 - SSE / SST`` with SST around the mean of the labels; null when
    SST is 0.
    """
    y, p = _c(label).cast("double"), _c(prediction).cast("double")
    e = y - p
    agg = df.agg(F.count(F.lit(1)).alias("n"), F.sum(e * e).alias("sse"), F.sum(F.abs(e)).alias("sae"),
                 F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return agg.select(
        "n",
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"))


def accuracy(df: DataFrame, label="label", prediction="prediction") -> DataFrame:
    """One row: ``n`` and the share of rows where prediction equals label."""
    hit = (_c(label).cast("double") == _c(prediction).cast("double")).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def confusion_matrix(df: DataFrame, classes, label="label", prediction="prediction") -> DataFrame:
    """Zero-filled ``(label, prediction, count, share)`` over a known class list.

    ``share`` is the count divided by the rows of that true label (null when
    the label has no rows). The class grid is a literal of fixed size, so
    the counts are one grouped aggregate and the grid join is tiny.
    """
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label int, prediction int")
    counts = (df.select(_c(label).cast("int").alias("label"), _c(prediction).cast("int").alias("prediction"))
              .groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count")))
    from pyspark.sql import Window
    full = grid.join(counts, ["label", "prediction"], "left").fillna(0, ["count"])
    total = F.sum("count").over(Window.partitionBy("label"))
    return full.select("label", "prediction", "count",
                       F.when(total > 0, F.col("count") / total).alias("share"))


def binary_auc(df: DataFrame, label="label", score="prediction") -> tuple[float, float]:
    """Areas under the ROC and precision-recall curves (exact, no binning)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    d = df.select(_c(label).cast("double").alias("label"), _c(score).cast("double").alias("score"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    roc = ev.setMetricName("areaUnderROC").evaluate(d)
    pr = ev.setMetricName("areaUnderPR").evaluate(d)
    return roc, pr


def mean_baseline(train: DataFrame, test: DataFrame, label: str = "label") -> DataFrame:
    """Score the constant prediction of the train mean on the test side.

    The train mean is one number, read back and used as a literal, so the
    test side is scored in a single pass without joining a one-row table.
    """
    m = train.agg(F.avg(F.col(label).cast("double"))).first()[0]
    met = regression_metrics(test, label, F.lit(m))
    return met.select(F.lit(m).cast("double").alias("train_mean"), "mse", "rmse", "mae", "r2")


def constant_class_accuracy(test: DataFrame, label: str = "label", value=0) -> DataFrame:
    """Accuracy of always answering ``value``: the bar any classifier must beat."""
    return test.agg(F.count(F.lit(1)).alias("n_test"),
                    F.avg((F.col(label) == F.lit(value)).cast("double")).alias("accuracy"))
