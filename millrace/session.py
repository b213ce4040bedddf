"""Session helpers: building a session for command-line use and finding the
shared folder where jobs keep their intermediate tables and outputs."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession


def build_session(app_name: str = "millrace", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` and ``shuffle_partitions`` unset and let the
    cluster configuration decide; adaptive execution coalesces small shuffle
    partitions and splits skewed ones at run time.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if spark.sparkContext.master.startswith("local"):
        shared_dir(spark)       # so that checkpoints have a folder
    return spark


@lru_cache(maxsize=1)
def _local_dir() -> str:
    """This process's temporary folder for sessions in local mode."""
    return tempfile.mkdtemp(prefix="millrace-")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write staged files, keyed tables and checkpoints below it, so every
    executor can read what another wrote. When the setting is absent and the
    session runs in local mode (tests, a laptop), one temporary folder per
    process takes its place; on a cluster the setting is
    required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = _local_dir()
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def work_area(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/millrace/{name}-{uuid.uuid4().hex[:12]}"
