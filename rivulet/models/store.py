"""A versioned model store on any Spark-supported file system.

Publishing writes the fitted model to a new version folder first and only
then appends that version to a pointer log. Readers take the highest version
in the log, so they always find a complete model and never an empty
"current" slot, and an interrupted publish leaves the previous version in
place. Appends are atomic per committed file on Hadoop-compatible stores.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rivulet.session import path_exists

POINTER = "_pointer"


def _versions_dir(store: str) -> str:
    return os.path.join(store, "versions")


def current_version(spark: SparkSession, store: str) -> int | None:
    """The highest published version, or None when nothing was published.

    A pointer that exists but can't be read is an error: taking it for an empty
    store would let the next publish overwrite a version in use.
    """
    pointer = os.path.join(store, POINTER)
    if not path_exists(spark, pointer):
        return None
    return spark.read.parquet(pointer).agg(F.max("version")).first()[0]


def version_path(store: str, version: int) -> str:
    return os.path.join(_versions_dir(store), f"{version:09d}")


def publish_model(spark: SparkSession, model, store: str) -> int:
    """Save an MLlib ``model`` as the next version, then mark it current. Returns the version."""
    return publish_with(spark, store, lambda path: model.write().overwrite().save(path))


def publish_with(spark: SparkSession, store: str, save) -> int:
    """Publish any model: ``save(path)`` writes it, then the version is marked current."""
    latest = current_version(spark, store)
    version = 1 if latest is None else latest + 1
    save(version_path(store, version))
    spark.createDataFrame([(version, time.time())], "version long, published_at double").coalesce(1) \
        .write.mode("append").parquet(os.path.join(store, POINTER))
    return version


def load_current(spark: SparkSession, store: str, loader=None):
    """Load the current version (a ``PipelineModel`` unless ``loader`` is given)."""
    version = current_version(spark, store)
    if version is None:
        raise FileNotFoundError(f"no model published in {store}")
    if loader is None:
        from pyspark.ml import PipelineModel
        loader = PipelineModel.load
    return version, loader(version_path(store, version))
