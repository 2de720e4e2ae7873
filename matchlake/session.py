"""Where jobs keep files they write, read from the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints place them
    under this folder so that every executor can reach them and they survive
    the loss of any one machine. When the session names no such folder, a
    folder inside the catalog's warehouse directory (shared storage on a
    cluster) is used and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_matchlake_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's checkpoint folder."""
    return "/".join([checkpoint_root(spark), "matchlake", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the checkpoint folder for one run of a job."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex}")
