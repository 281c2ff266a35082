"""Session helpers: local sessions for tests and tools, and shared work folders.

Jobs that cut lineage or persist models need a folder every executor can
reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
these helpers read it from the session and only create a private folder when
the session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "enginesense") -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting one if needed.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext). Only a local-mode session without one gets a fresh private
    folder; a cluster session without one is an error, because a folder on the
    driver's disk is not reachable from executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        try:
            configured = spark.conf.get(_CHECKPOINT_KEY)
        except Exception:
            configured = None
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all "
                "executors before running jobs that checkpoint")
        configured = tempfile.mkdtemp(prefix="enginesense-checkpoint-")
    sc.setCheckpointDir(configured)
    current = sc._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's files."""
    base = checkpoint_dir(spark)
    path = _join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared checkpoint folder (not created)."""
    return _join(checkpoint_dir(spark), *parts)


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
