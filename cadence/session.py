"""Spark session helpers.

The library never reads the wall clock and never stores anything outside the
shared checkpoint folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session time, adaptive execution with
#: skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "cadence", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables and checkpoints.

    ``spark.checkpoint.dir`` is used as is. Where it is unset, a local session
    gets a private temporary folder; a cluster session is refused, because its
    executors could not see the driver's local files.
    """
    context = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(current)
        return current
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cadence-ckpt-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def let_workers_import(spark: SparkSession) -> None:
    """Let Python workers import this library from the folder it runs from.

    This serves sessions whose workers see the driver's files. Elsewhere,
    install the library on every machine or submit it with ``--py-files``.
    """
    folder, environment = str(Path(__file__).resolve().parent.parent), spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if folder not in known:
        environment["PYTHONPATH"] = os.pathsep.join([folder, *filter(None, known)])
