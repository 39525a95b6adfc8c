"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rivulet", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The jobs expect UTC as the session time zone and adaptive execution on,
    so that shuffle partitions are coalesced and skewed joins are split at
    run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path (HDFS, S3, ...).
    When the setting is missing, a fresh local folder is created and
    registered; that fallback is meant for local runs and tests only.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; name a shared folder for the cluster")
        path = tempfile.mkdtemp(prefix="rivulet-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Truncate the plan of ``df`` with a reliable checkpoint.

    Reliable checkpoints are written to the shared checkpoint folder, so a
    lost executor does not force recomputation from the start of an
    iterative job.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Later steps read the files instead of repeating the work, also after the
    loss of executors, and Spark knows their size when it plans joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``rivulet`` importable in Python workers (once per context).

    Jobs that run Python on the executors (pandas UDFs, ``mapInPandas``,
    ``applyInPandas``) need the package there. When it is not installed on
    the cluster, a zip of the package is built on the driver and distributed
    with ``addPyFile``.
    """
    import shutil

    import rivulet
    sc = spark.sparkContext
    if getattr(sc, "_rivulet_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(rivulet.__file__))
    build = tempfile.mkdtemp(prefix="rivulet-pyfiles-")
    archive = shutil.make_archive(os.path.join(build, "rivulet"), "zip", os.path.dirname(pkg_dir), "rivulet")
    sc.addPyFile(archive)
    sc._rivulet_shipped = True
