"""Session settings the library relies on, and where jobs keep their files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every time in this domain is UTC; month, year and day boundaries are UTC.
UTC = "UTC"

# Rows of numbers take ten times the memory and more in a sort or a grouping than
# in a shuffle, and a step can hold several such copies.
TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MOST_A_TASK = "8m"


def use_small_tasks(spark: SparkSession) -> None:
    """Let larger inputs give more tasks after a shuffle instead of larger ones; a size that the session sets stays."""
    if spark.conf.get(TASK_SIZE, None) is None:
        spark.conf.set(TASK_SIZE, MOST_A_TASK)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so calendar parts are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session. Only where a local session names none is a
    fresh local folder set as the checkpoint directory; on a cluster its
    executors could not share one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tradelens-checkpoint-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    path = f"{base}/tradelens/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
