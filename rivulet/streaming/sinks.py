"""Idempotent streaming sinks built on ``foreachBatch``.

A micro-batch can be replayed after a failure. Every sink here writes a
batch's output under a folder named by its batch id with overwrite, so a
replay rewrites the same folder instead of adding rows twice. Readers
reconstruct the result from the batch folders:

- ``latest_per_key``: the newest row of each key (update-mode upserts);
- ``last_batch``: the newest complete snapshot (complete mode).

Versioned snapshots (leaderboards) are written to a new version folder
first and then announced in an append-only pointer log, so a reader never
sees an empty or half-written snapshot.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
POINTER = "_pointer"


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COL}={batch_id:012d}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder (overwrite, so replays are harmless)."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(path, batch_id))


def batch_folder_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function that stores each batch under its batch id."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, fmt)
    return write


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All stored batches with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).withColumn(BATCH_COL, F.col(BATCH_COL).cast("long"))


def latest_per_key(batches: DataFrame, keys) -> DataFrame:
    """The row of the newest batch for every key (an upsert table)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL))
    return batches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", BATCH_COL)


def last_batch(batches: DataFrame) -> DataFrame:
    """Rows of the newest stored batch (a complete-mode snapshot)."""
    newest = batches.agg(F.max(BATCH_COL)).first()[0]
    return batches.where(F.col(BATCH_COL) == F.lit(newest)).drop(BATCH_COL)


def publish_snapshot(df: DataFrame, path: str, version: int) -> None:
    """Write a snapshot to a folder of its own, then name that folder in the pointer log.

    A repeated version gets a new folder, so readers keep a complete snapshot
    while it is written.
    """
    folder = f"{version:012d}-{uuid.uuid4().hex}"
    df.write.parquet(os.path.join(path, "versions", folder))
    spark = df.sparkSession
    spark.createDataFrame([(version, time.time(), folder)], "version long, published_at double, folder string").coalesce(1) \
        .write.mode("append").parquet(os.path.join(path, POINTER))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest published snapshot."""
    log = spark.read.parquet(os.path.join(path, POINTER))
    folder = log.orderBy(F.desc("version"), F.desc("published_at")).first()["folder"]
    return spark.read.parquet(os.path.join(path, "versions", folder))


def run_available(query_writer, checkpoint: str, timeout: float | None = None):
    """Start a ``DataStreamWriter`` on everything available now and wait for it to finish."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout)
    if q.isActive:
        q.stop()
    if q.exception():
        raise q.exception()
    return q
