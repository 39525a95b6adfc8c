"""Image scoring: flat pixel arrays through a trained network."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.models.scoring import argmax, dense_network_scorer
from rivulet.session import ship_package
from rivulet.sources.files import read_table


def network_layers(weights: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """``[(weights, bias), ...]`` from rows ``(layer, unit, input, weight)``; input -1 is the bias.

    A network has a fixed size, whatever the number of images, and fits on the driver.
    """
    w = weights.select("layer", "unit", "input", "weight").toPandas()
    layers = []
    for _, rows in w.sort_values("layer").groupby("layer"):
        matrix = np.zeros((rows["input"].max() + 2, rows["unit"].max() + 1))
        matrix[rows["input"] + 1, rows["unit"]] = rows["weight"]
        layers.append((matrix[1:], matrix[0]))
    return layers


def classify_images(spark: SparkSession, data_dir: str, layers=None) -> DataFrame:
    """Score every pixel array with a trained network and take the arg-max class.

    ``layers`` is a network as ``[(weights, bias), ...]``; by default the stored
    one, whose units are plain weighted sums. Returns ``(image_id, filename,
    label, predicted, score)`` with ``score`` the winning class probability; both
    are null for an image without the right number of pixels.
    """
    ship_package(spark)
    images = read_table(spark, data_dir, "images", ["image_id", "filename", "label", "image"])
    scorer = dense_network_scorer(layers or network_layers(read_table(spark, data_dir, "image_network")), relu=False)
    scored = images.select("image_id", "filename", "label", scorer(F.col("image")).alias("s"))
    return scored.select("image_id", "filename", "label", argmax(F.col("s")).cast("int").alias("predicted"),
                         F.array_max("s").alias("score"))
