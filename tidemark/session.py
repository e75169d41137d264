"""Session helpers: where scratch tables go and the adaptive-execution settings jobs rely on."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """A cluster session has no ``spark.checkpoint.dir`` to write shared state into."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and scratch tables.

    It is read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). Only a local-mode session without one gets a fresh temporary
    folder, since there the driver is the only machine.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_root(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one job's tables under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/tidemark/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def enable_adaptive(spark: SparkSession) -> None:
    """Turn on adaptive execution: runtime broadcast of small join sides, skew splits, coalescing.

    When the session sets no initial shuffle partition count, shuffles start with
    four partitions per core of the cluster and adaptive execution coalesces them
    to its advisory size. A whole-table key shuffle on a large cluster then gets
    partitions that fit in memory instead of ``spark.sql.shuffle.partitions``
    huge ones, while small inputs still end up in a few partitions.
    """
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.adaptive.coalescePartitions.enabled"):
        spark.conf.set(key, "true")
    if spark.conf.get(INITIAL_PARTITIONS, None) is None:
        per_core = 4 * spark.sparkContext.defaultParallelism
        spark.conf.set(INITIAL_PARTITIONS, str(max(per_core, int(spark.conf.get("spark.sql.shuffle.partitions")))))
