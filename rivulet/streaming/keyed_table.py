"""A table that keeps the newest row of every key while a stream runs.

Every batch adds a small folder of changed rows. After some batches these are
merged into the base, which is divided into buckets by key: only buckets with
changes are written again. One line of a log names the folders of the base and
the last batch that it holds, so readers always see a whole table, and a
batch that is replayed after a failure, also in the middle of a merge, changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import path_exists
from rivulet.streaming.sinks import BATCH_COL, batch_folder

LOG = "generation long, last_batch long, folders map<int,string>"
BUCKET = "_bucket"


class KeyedTable:
    """The newest row per ``keys`` of all batches given to ``upsert``.

    ``buckets`` divides the base; choose it so that one bucket suits one task.
    Folders of earlier generations stay for readers that still use them;
    what the newest line of the log doesn't name can be removed later.
    """

    def __init__(self, path: str, keys: str | list[str], buckets: int = 32, merge_every: int = 20):
        self.path, self.keys = path, [keys] if isinstance(keys, str) else list(keys)
        self.buckets, self.merge_every = buckets, merge_every

    def _current(self, spark: SparkSession) -> tuple[int, int, dict[int, str]]:
        """Number of the generation, the last batch in its base, and the base's folder per bucket."""
        log = os.path.join(self.path, "log")
        if not path_exists(spark, log):
            return 0, -1, {}
        return tuple(spark.read.schema(LOG).parquet(log).orderBy(F.desc("generation")).first())

    def _changes(self, generation: int) -> str:
        return os.path.join(self.path, "changes", f"generation-{generation:09d}")

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The row of the latest batch per key; rows are combined within tasks first."""
        others = [c for c in rows.columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), BATCH_COL).alias("row"))
        return newest.select(*[F.col(c) if c in self.keys else F.col("row")[c].alias(c) for c in rows.columns if c != BATCH_COL])

    def _rows(self, spark: SparkSession, generation: int, folders: list[str]) -> DataFrame | None:
        """Rows of some folders of the base and of all changes since, with their batch; the base counts as batch -1."""
        parts = []
        if path_exists(spark, self._changes(generation)):
            parts.append(spark.read.parquet(self._changes(generation)).withColumn(BATCH_COL, F.col(BATCH_COL).cast("long")))
        if folders:
            parts.append(spark.read.parquet(*folders).withColumn(BATCH_COL, F.lit(-1).cast("long")))
        return parts[0].unionByName(parts[-1]) if len(parts) == 2 else parts[0] if parts else None

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Take the rows of a batch; a key should occur once in it. Batches come in rising order or are repeated."""
        spark = rows.sparkSession
        generation, last_batch, folders = self._current(spark)
        if batch_id <= last_batch:
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows.withColumn(BUCKET, bucket).write.mode("overwrite").parquet(batch_folder(self._changes(generation), batch_id))
        if (batch_id + 1) % self.merge_every == 0:
            self._merge(spark, generation, batch_id, folders)

    def _merge(self, spark: SparkSession, generation: int, batch_id: int, folders: dict[int, str]) -> None:
        changed = [r[0] for r in spark.read.parquet(self._changes(generation)).select(BUCKET).distinct().collect()]
        new = os.path.join(self.path, "base", f"{generation + 1:09d}-{uuid.uuid4().hex}")
        rows = self._rows(spark, generation, [folders[b] for b in changed if b in folders])
        (self._newest(rows).withColumn("_folder", F.col(BUCKET)).repartition("_folder").write.partitionBy("_folder").parquet(new))
        folders = folders | {b: os.path.join(new, f"_folder={b}") for b in changed}
        spark.createDataFrame([(generation + 1, batch_id, folders)], LOG).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "log"))

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest row of every key."""
        generation, _, folders = self._current(spark)
        rows = self._rows(spark, generation, list(folders.values()))
        if rows is None:
            raise FileNotFoundError(f"no batch was written to {self.path}")
        return self._newest(rows).drop(BUCKET)
