"""Session settings and the shared working folder of jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the report jobs are tuned for.  Adaptive execution coalesces the
# small shuffles of the aggregates and splits skewed join partitions.  The
# library's own streams keep no state; that of others in the same session lives
# in RocksDB, off the JVM heap and spilling to local disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wafscope",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that persist state (streams, merges, the report) write below it, so
    every executor and a restarted driver see the same files.  It is read from
    ``spark.checkpoint.dir`` or the context's checkpoint directory.  A local
    session (one machine) without one gets a new temporary folder; on a
    cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root:
        root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir (or "
                "SparkContext.setCheckpointDir) to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="wafscope-checkpoints-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def staged(table: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it from there.

    Later steps then read the written rows instead of computing them again,
    also after executors are lost.
    """
    path = fresh_work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
