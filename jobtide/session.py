"""Session settings and the shared working folder.

Jobs that write tables, topics or checkpoints put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never on a local disk of
one machine.  The library reads that setting and never invents one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings for running the jobs; shuffle partitions scale with the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after adaptive coalescing; with a
    # generous spark.sql.shuffle.partitions, small stages shrink to fit.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Listing pages are tens of kilobytes each; 1,000 per Arrow batch keeps a
    # page-reading Python worker to tens of megabytes of HTML at a time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "jobtide", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` is for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a shared folder for "
            "tables, topics and checkpoints"
        )
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return os.path.join(shared_dir(spark), "jobtide", f"{name}-{uuid.uuid4().hex[:12]}")
