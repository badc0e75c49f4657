"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Times are UTC; JSON objects with a repeated key keep the
# last value (as common JSON readers do); adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time. Python tasks get rows in batches of two
# megabytes: several are under way at once, on both sides, and workers keep the memory they had.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "wattledger") -> SparkSession:
    """A local session for tests and single-machine runs (the web UI stays off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("WATTLEDGER_DRIVER_MEMORY", "4g"))
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh temporary folder; on a cluster the setting must be present, because a folder on
    one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="wattledger-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), "wattledger", *parts, uuid.uuid4().hex])


def spread_rows(df):
    """Spread rows over all cores when the input has fewer splits than cores.

    CPU-heavy per-row work (JSON parsing, regular expressions) on a small input held in one
    file would otherwise run in a single task. Large inputs already have many splits and are
    left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def materialize(df, label: str):
    """Save ``df`` once as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single time and keeps
    the columnar layout. Later steps read the saved table, so a lost executor never re-runs
    the work before it.
    """
    path = work_path(df.sparkSession, "saved", label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
