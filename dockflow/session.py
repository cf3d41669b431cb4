"""Session helpers: a tuned SparkSession for jobs and tests, and the shared
checkpoint folder used to cut lineage.

Jobs never change a session they are handed.  These helpers are for the
command line and for tests, which own their session.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# partition counts from real shuffle sizes, splits skewed join partitions and
# converts joins to broadcast only when a side turns out small at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming aggregation state (the 15-minute groups, kept without a
    # watermark so late readings are never dropped) lives in RocksDB on
    # local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# On a shared cluster, also set
#   spark.sql.adaptive.coalescePartitions.parallelismFirst=false
#   spark.sql.adaptive.advisoryPartitionSizeInBytes=128m
#   spark.sql.shuffle.partitions=<a few per core>
# so that adaptive execution coalesces shuffles to a target size; on one
# machine the defaults keep every core busy instead.


def build_session(master: str | None = None, app_name: str = "dockflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; when that is unset, a
    local session gets a fresh scratch folder, and a cluster, whose machines
    could not share one, an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="dockflow-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local
