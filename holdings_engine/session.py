"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is designed and tested with.  Adaptive execution
# re-plans joins from measured sizes, coalesces small shuffle partitions and
# splits skewed ones (one city can hold a tenth or more of all holdings).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # HotSpot leaves methods over 8000 bytes of bytecode interpreted.  A fused
    # stage that large (several number labels side by side) then runs about
    # four times slower than per-operator generated code, so Spark is told to
    # fall back for such a stage.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "holdings-engine", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since every executor has to
    reach the folder.  Only a local-mode session without it gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdings-engine-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint folder for one run's tables."""
    return os.path.join(checkpoint_dir(spark), f"{label}-{uuid.uuid4().hex}")
