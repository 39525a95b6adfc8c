"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes
every stage's result to the shared scratch folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm.decontaminate import drop_contaminated
from rivulet.llm.line_dedup import drop_repeated_lines
from rivulet.llm.quality import keep_good
from rivulet.llm.simhash import keep_first_of_groups
from rivulet.llm.source_mix import mixed_documents
from rivulet.session import store
from rivulet.sources.files import read_table


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of several lines that an earlier one holds."""
    return drop_repeated_lines(docs).drop("n_lines", "n_removed")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return keep_first_of_groups(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, with the number of the pass."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, on the whole table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
