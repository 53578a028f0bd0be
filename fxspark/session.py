"""Session construction and the shared work folder.

Jobs that persist intermediate tables (the raw zone, run ledgers, history
tables, streaming checkpoints) write under the folder that the cluster names
in ``spark.checkpoint.dir``. On a cluster that folder must be shared storage
(HDFS, S3, ABFS, ...), so a lost executor never loses a written table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "fxspark", **conf: str) -> SparkSession:
    """Return a session configured for the library's jobs.

    AQE stays on so that joins against small dimension tables turn into
    broadcast joins only after the runtime size of that side is measured, and
    so that skewed shuffle partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or one set with
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh private folder; a cluster session without one is an error,
    because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for job state"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fxspark-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
