"""Running callers' own Python logic on the workers.

Built-in column expressions stay the fast path; these helpers are for logic
that has none: row functions through Arrow-backed UDFs, per-partition
functions with one-time setup, user-defined two-phase aggregates and
mapper/reducer pairs.
"""

from __future__ import annotations

import copy

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package


def python_udf(fn, return_type):
    """A row-at-a-time Python function as a column function (Arrow-batched transfer)."""
    return F.udf(fn, return_type, useArrow=True)


def vectorized_udf(fn, return_type):
    """A pandas Series -> Series function as a column function."""
    return F.pandas_udf(fn, return_type)


def jvm_udf(spark, name: str, class_name: str, return_type=None) -> None:
    """Register a Java ``UDF1..22`` class for use in SQL; the jar must be on the classpath."""
    spark.udf.registerJavaFunction(name, class_name, return_type)


def map_partitions(df: DataFrame, fn, schema: str, setup=None) -> DataFrame:
    """Apply ``fn(pdf, state) -> pdf`` to every Arrow batch, with ``setup()`` run once per partition."""
    ship_package(df.sparkSession)

    def run(batches):
        state = setup() if setup else None
        for pdf in batches:
            out = fn(pdf, state)
            if out is not None and len(out):
                yield out
    return df.mapInPandas(run, schema)


def _streaming_fold(reducer, schema: str, key_col: str = "key", value_col: str = "value"):
    """A ``mapInPandas`` function folding every key's values as batches stream by.

    Each key keeps one running value, so memory follows the number of keys in
    the partition, never the number of values of a key.
    """
    def fold(batches):
        acc: dict = {}
        for pdf in batches:
            for k, v in zip(pdf[key_col], pdf[value_col]):
                acc[k] = reducer(k, [acc[k], v]) if k in acc else v
        if acc:
            yield pd.DataFrame({key_col: list(acc), value_col: list(acc.values())})
    return fold


def map_then_reduce(df: DataFrame, mapper, reducer, input_col: str = "value", key_type: str = "string",
                    value_type: str = "long", salt_buckets: int = 64) -> DataFrame:
    """Run a caller's mapper and reducer over text rows, like a streaming MapReduce job.

    ``mapper(line)`` yields ``(key, value)`` pairs; ``reducer(key, values)``
    folds values into one. The reducer also serves as the combiner, so it
    must be associative and commutative (as a MapReduce combiner must be):

    1. map and combine inside each Arrow batch on the workers;
    2. shuffle partials by (key, salt) and fold them as they stream in — a
       hot key is spread over ``salt_buckets`` tasks;
    3. shuffle the at most ``salt_buckets`` partials per key and fold again.

    Every fold keeps one running value per key, so no task ever holds all
    values of a key.
    """
    schema = f"key {key_type}, value {value_type}"
    ship_package(df.sparkSession)

    def map_and_combine(batches):
        for pdf in batches:
            acc: dict = {}
            for line in pdf[input_col]:
                for k, v in mapper(line):
                    acc[k] = reducer(k, [acc[k], v]) if k in acc else v
            if acc:
                yield pd.DataFrame({"key": list(acc), "value": list(acc.values())})

    fold = _streaming_fold(reducer, schema)
    partial = df.select(input_col).mapInPandas(map_and_combine, schema)
    # Partials of one map partition share a salt; a hot key spreads over partitions.
    salted = partial.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salt_buckets)))
    level1 = salted.repartition("key", "salt").drop("salt").mapInPandas(fold, schema)
    return level1.repartition("key").mapInPandas(fold, schema)


def custom_aggregate(df: DataFrame, keys, value_col: str, zero, add, merge, result_type: str = "double") -> DataFrame:
    """A user-defined two-phase aggregate: ``add`` folds values into partials, ``merge`` joins partials.

    Partials are built per Arrow batch on the workers and then merged per key
    through a salted two-level fold, so no group holds the raw values of a key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, acc {result_type}"
    ship_package(df.sparkSession)

    def partials(batches):
        for pdf in batches:
            out = []
            for key, grp in pdf.groupby(keys, sort=False, dropna=False):
                acc = copy.deepcopy(zero)
                for v in grp[value_col]:
                    acc = add(acc, v)
                key = key if isinstance(key, tuple) else (key,)
                out.append((*key, acc))
            if out:
                yield pd.DataFrame(out, columns=keys + ["acc"])

    def merge_group(pdf):
        acc = copy.deepcopy(zero)
        for v in pdf["acc"]:
            acc = merge(acc, v)
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row["acc"] = [acc]
        return pd.DataFrame(row)

    part = df.select(*keys, value_col).mapInPandas(partials, schema)
    salted = part.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(64)))
    level1 = salted.groupBy(*keys, "_salt").applyInPandas(lambda pdf: merge_group(pdf.drop(columns=["_salt"])), schema)
    return level1.groupBy(*keys).applyInPandas(merge_group, schema)
