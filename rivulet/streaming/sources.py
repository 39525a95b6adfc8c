"""Streaming sources: replayed file tables, sockets and a message broker.

Every transform in ``rivulet.streaming`` takes a streaming DataFrame, so the
same job runs on a socket, a broker topic or files dropped into a folder.
"""

from __future__ import annotations

import math
import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import scratch_path

#: Most rows of one batch when a table is replayed in order, and the least number of batches.
BATCH_ROWS, LEAST_BATCHES = 100_000, 4
#: Rows of a batch that one partition of a stream's state takes.
STATE_ROWS = 10_000


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the Parquet files named ``<name>.parquet`` (or ``<name>/``) of a folder as a stream."""
    path = os.path.join(folder, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def ordered_stream(spark: SparkSession, folder: str, name: str, batch_rows: int = BATCH_ROWS,
                   least_batches: int = LEAST_BATCHES) -> DataFrame:
    """Replay a table in stored order (files by name, then rows), as one bounded batch after the other.

    A file source takes files whole and by the time of their arrival, so a stored backlog
    would come as one batch or out of order. Here one pass cuts the table into
    stretches of at most ``batch_rows`` rows, which then arrive one by one as files.
    """
    table = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    placed = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before, rows = [], 0
    for file, n in sorted((r["_file"], r["count"]) for r in placed.groupBy("_file").count().collect()):
        before.append((file, rows))
        rows += n
    size = max(1, min(batch_rows, -(-rows // least_batches)))
    offsets = F.broadcast(spark.createDataFrame(before, "_file string, _before long"))  # one row per file
    stretches, arrivals = scratch_path(spark, f"{name}-stretches"), scratch_path(spark, f"{name}-arrivals")
    batch = F.floor((F.col("_before") + F.col("_row")) / size)
    (placed.join(offsets, "_file").withColumn("_batch", batch).repartition("_batch").sortWithinPartitions("_batch", "_file", "_row")
     .drop("_file", "_before", "_row").write.partitionBy("_batch").parquet(stretches))
    for number in range(-(-rows // size)):
        (spark.read.schema(table.schema).parquet(os.path.join(stretches, f"_batch={number}")).coalesce(1)
         .write.mode("append").parquet(arrivals))
    if not rows:
        table.write.parquet(arrivals)
    return folder_stream(spark, arrivals, table.schema, max_files_per_trigger=1)


@contextmanager
def state_for_batches(spark: SparkSession, batch_rows: int = BATCH_ROWS):
    """Streams started inside keep their state in no more partitions than batches of ``batch_rows`` rows need.

    Every batch reads and writes each partition of the state, however few rows it has, so
    spare partitions cost time in every batch. A stream copies the session's settings
    when it starts; they are put back afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), math.ceil(batch_rows / STATE_ROWS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def folder_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """New files of a folder (and its subfolders with ``recursive``) as a stream, oldest first."""
    reader = spark.readStream.schema(schema).format(fmt)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def socket_lines(spark: SparkSession, host: str, port: int, include_timestamp: bool = True) -> DataFrame:
    """Newline-delimited text from a socket: ``value`` and, optionally, the arrival ``timestamp``."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", str(include_timestamp).lower()).load())


def kafka_records(spark: SparkSession, servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """Broker records with ``key`` and ``value`` as strings plus topic, partition, offset and timestamp."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topics).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition",
                      "offset", "timestamp", "timestampType")
