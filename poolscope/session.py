"""Session settings and the shared work folder of jobs that write tables."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC days, ANSI arithmetic (overflow raises
# instead of silently wrapping), adaptive execution for skew and small
# shuffles, and a RocksDB state store for streams, whose deduplication and
# first-seen state grows with the number of distinct keys and must live on
# disk rather than in executor memory.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "poolscope", **extra: str) -> SparkSession:
    """Create or reuse a session configured for the jobs of this package."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**SESSION_SETTINGS, "spark.ui.enabled": "false", **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    session in local mode, where every task runs on this machine, may fall back
    to a fresh folder of its own; a cluster without the setting is an error.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="poolscope-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the cluster's shared checkpoint folder and read back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as (row, doc): a number of its own for each row, which later reads give again, and its columns."""
    return written(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of DataFrames that are gone, which it does when the driver's JVM collects garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
