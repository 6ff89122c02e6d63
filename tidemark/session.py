"""Session helpers: UTC pinning and the shared folder jobs write under."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC.

    Feature windows count whole days and stream windows start at UTC
    midnight; a session in another zone would shift both.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors that the cluster names for checkpoints.

    ``spark.checkpoint.dir`` is read from the session.  Where it is unset, the
    warehouse folder serves a session on one machine; on a cluster that folder
    may be a local disk of each executor, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{shared_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame's rows, computed once and kept in the shared checkpoint folder.

    Later reads survive lost executors, and Spark's cleaner removes the files
    once nothing refers to the frame (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/tidemark/checkpoints")
    return df.checkpoint()
